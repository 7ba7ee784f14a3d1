import math
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from churnlens.plans import knowledge as jobs
from churnlens.queries.knowledge import knowledge_ann, knowledge_index_cells
from churnlens.sources.files import read_table
from churnlens.tables import CELL_CENTROIDS, DOCUMENTS, KNOWLEDGE_BASE, SEARCH_REQUESTS
from tests import brute_force
from tests.helpers import to_multiset, index_by, collect_rows, stop_before_writing


def create_vector_df(spark, vectors):
    columns = {
        "id": list(vectors),
        "embedding": pa.array(list(vectors.values()), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def assert_matches_exact_search(hits, queries, documents):
    expected = {
        (query_id, rank, distance, doc_id): 1
        for query_id, query in queries.items()
        for rank, (distance, doc_id) in enumerate(
            brute_force.nearest(query, documents), 1
        )
    }
    assert to_multiset(hits, "query_id", "hit_rank", "distance", "doc_id") == expected


def matrices(max_rows):
    elements = st.sampled_from([0.0, 1.0, 1.0 + 2**-23]) | st.floats(
        width=32, allow_nan=False, allow_infinity=False
    )
    return arrays(
        np.float64, st.tuples(st.integers(1, max_rows), st.just(3)), elements=elements
    )


@pytest.mark.parametrize("export", ["large_dir", "odd_dir"])
def test_ann_search_recall_is_at_least_90_percent(spark, request, export):
    data_dir = request.getfixturevalue(export)

    def load_nonzero_vectors(table, key):
        valid_vectors = brute_force.get_valid_vectors(
            collect_rows(read_table(spark, data_dir, table)), key
        )
        return {
            vector_id: vector
            for vector_id, vector in valid_vectors.items()
            if vector.any()
        }

    queries = load_nonzero_vectors(SEARCH_REQUESTS, "search_id")
    documents = load_nonzero_vectors(KNOWLEDGE_BASE, "id")
    hits_by_search = defaultdict(list)
    for hit in sorted(
        collect_rows(knowledge_ann(spark, data_dir)), key=lambda hit: hit["hit_rank"]
    ):
        hits_by_search[hit["search_id"]].append(hit)
    assert hits_by_search.keys() == queries.keys()

    true_positives = 0
    for search_id, hits in hits_by_search.items():
        similarities = {
            doc_id: brute_force.cosine(queries[search_id], vector)
            for doc_id, vector in documents.items()
        }
        sort_keys = [(-hit["cosine_similarity"], hit["doc_id"]) for hit in hits]
        assert sort_keys == sorted(
            {(-similarities[hit["doc_id"]], hit["doc_id"]) for hit in hits}
        )
        assert [hit["hit_rank"] for hit in hits] == [1, 2, 3, 4, 5][: len(hits)]
        true_positives += sum(
            hit["cosine_similarity"] >= sorted(similarities.values())[-5]
            for hit in hits
        )
    assert true_positives >= 0.9 * 5 * len(queries)


def test_subsequent_searches_reuse_index(odd_store):
    queries_df = odd_store.read(SEARCH_REQUESTS).withColumnRenamed("search_id", "id")
    initial_hits = to_multiset(jobs.search_index(odd_store, queries_df))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.delattr(jobs, "fit_cells")
        assert (
            to_multiset(jobs.search_index(odd_store, queries_df.repartition(3)))
            == initial_hits
        )
        single_query_hits = to_multiset(
            jobs.search_index(odd_store, queries_df.filter("id = 29"))
        )
        assert single_query_hits and single_query_hits.keys() == {
            hit for hit in initial_hits if hit[0] == 29
        }


def test_index_retains_duplicate_vectors(spark, store):
    duplicates_df = create_vector_df(spark, dict.fromkeys(range(150), (1.0, 2.0)))
    store.replace(KNOWLEDGE_BASE, duplicates_df)
    hits_df = jobs.search_index(store, duplicates_df.limit(1), k=120, dimension=2)
    assert sorted(index_by("doc_id", hits_df)) == list(range(120))


def test_partially_written_index_is_not_published(odd_store):
    with stop_before_writing(CELL_CENTROIDS):
        jobs.build_search_index(odd_store)
    assert odd_store.latest_release(jobs.SEARCH_INDEX) is None


@pytest.mark.parametrize("export", ["large_dir", "odd_dir"])
def test_cell_assignments_converge_to_nearest_centroid(spark, request, export):
    data_dir = request.getfixturevalue(export)
    documents = brute_force.get_valid_vectors(
        collect_rows(read_table(spark, data_dir, KNOWLEDGE_BASE)), "id"
    )
    assignments = index_by("doc_id", knowledge_index_cells(spark, data_dir))
    assert assignments.keys() == documents.keys()

    vectors_by_cell = defaultdict(list)
    for doc_id, row in assignments.items():
        vectors_by_cell[row["cell_id"]].append(documents[doc_id])
    max_cells = math.ceil(math.sqrt(len(documents)))
    assert (
        set(vectors_by_cell) <= set(range(max_cells))
        and len(vectors_by_cell) >= max_cells / 2
    )

    centroids = {
        cell_id: np.mean(vectors, axis=0)
        for cell_id, vectors in vectors_by_cell.items()
    }
    converged_count, cell_by_vector = 0, {}
    for doc_id, row in assignments.items():
        distances = {
            cell_id: np.linalg.norm(documents[doc_id] - centroid)
            for cell_id, centroid in centroids.items()
        }
        assert row["centre_distance"] == pytest.approx(
            distances[row["cell_id"]], abs=1e-6
        )
        assert (
            cell_by_vector.setdefault(documents[doc_id].tobytes(), row["cell_id"])
            == row["cell_id"]
        )
        converged_count += distances[row["cell_id"]] == min(distances.values())
    assert converged_count >= 0.98 * len(documents)
