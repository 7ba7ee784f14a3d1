"""Load, re-embed and index knowledge base documents."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.vectors import is_valid_vector, require_valid_vector
from churnlens.models.embedding import EmbeddingModel
from churnlens.operators import interventions, knowledge, neighbours
from churnlens.operators.cells import Cells, assign_cells, fit_cells, max_cells
from churnlens.operators.inference import embed
from churnlens.session import run_concurrently, get_parallelism
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERTS,
    CELL_CENTROIDS,
    CELL_ASSIGNMENTS,
    CUSTOMERS,
    EMBEDDING_DIMENSION,
    INDEX_STATE,
    INTERVENTIONS,
    KNOWLEDGE_BASE,
)

logger = logging.getLogger(__name__)

TOPIC_CELLS = "knowledge_cells"
SEARCH_INDEX = "knowledge_index"


@dataclass(frozen=True)
class IndexSettings:
    """Build settings for the approximate nearest neighbour (IVF) index.

    Cells are fitted with ``passes`` k-means iterations and need not converge, since a search probes several. The probe
    count is tuned to reach ``recall`` against an exact search for ``trial_documents`` sample documents, and is at least
    ``min_visits``. The index is rebuilt once the table exceeds ``max_growth`` times the size it was fitted on.
    """

    passes: int = 2
    recall: float = 0.98
    trial_documents: int = 512
    min_visits: int = 8
    max_growth: float = 2.0


def add_documents(
    store: Store, texts: DataFrame, category: str, embedding: Column, as_of: datetime
) -> None:
    """Append the ``texts`` (``source_id``, ``content``) not already in the category, with their embeddings."""
    existing_df = store.read(KNOWLEDGE_BASE)
    free_ids = store.free_ids(KNOWLEDGE_BASE)
    store.append(
        KNOWLEDGE_BASE,
        knowledge.new_documents(
            existing_df, texts, category, embedding, free_ids, as_of
        ),
    )


def seed_knowledge(
    store: Store,
    corpus: DataFrame,
    category: str,
    model: EmbeddingModel,
    as_of: datetime,
) -> None:
    """Embed and load a corpus of whole documents (``doc_id``, ``text``)."""
    texts_df = corpus.selectExpr("doc_id AS source_id", "text AS content")
    add_documents(store, texts_df, category, embed(F.col("content"), model), as_of)


def load_embedded(
    store: Store,
    corpus: DataFrame,
    category: str,
    as_of: datetime,
    dimension: int = EMBEDDING_DIMENSION,
) -> None:
    """Load documents (``doc_id``, ``text``, ``embedding``) with precomputed embeddings."""
    texts_df = corpus.selectExpr("doc_id AS source_id", "text AS content", "embedding")
    add_documents(
        store,
        texts_df,
        category,
        require_valid_vector(F.col("embedding"), dimension),
        as_of,
    )


def add_outcomes_as_past_cases(
    store: Store, model: EmbeddingModel, as_of: datetime
) -> None:
    """Add completed interventions as past cases, so that later recommendations can retrieve them."""
    history_df = interventions.build_intervention_history(
        store.read(INTERVENTIONS), store.read(ALERTS), store.read(CUSTOMERS)
    )
    add_documents(
        store,
        knowledge.past_cases(history_df),
        knowledge.PAST_CASE,
        embed(F.col("content"), model),
        as_of,
    )


def reembed_knowledge(store: Store, model: EmbeddingModel) -> None:
    """Recompute all embeddings after a model change. Readers never see a mix of old and new embeddings."""
    documents_df = store.read(KNOWLEDGE_BASE).drop("embedding")
    repartitioned_df = documents_df.repartition(get_parallelism(documents_df), "id")
    store.replace(
        KNOWLEDGE_BASE,
        repartitioned_df.withColumn("embedding", embed(F.col("content"), model)),
    )


def cluster_documents(store: Store, dimension: int = EMBEDDING_DIMENSION) -> Store:
    """Publish well-converged k-means clusters of similar documents for per-topic processing."""
    documents_df = _read_embeddings(store)
    cells = fit_cells(documents_df, _cell_count(documents_df, dimension), dimension)
    with store.new_release(TOPIC_CELLS) as release:
        _write_cells(release, cells, documents_df)
    return release


def build_search_index(
    store: Store,
    dimension: int = EMBEDDING_DIMENSION,
    settings: IndexSettings = IndexSettings(),
) -> Store:
    """Publish an index of all valid documents for ``search_index``, with the number of cells to probe."""
    version = store.version(KNOWLEDGE_BASE)
    documents_df = _read_embeddings(store)
    num_cells = min(_cell_count(documents_df, dimension), max_cells(dimension))
    cells = fit_cells(
        documents_df, num_cells, dimension, unit=True, passes=settings.passes
    )
    with store.new_release(SEARCH_INDEX) as index:
        _write_cells(index, cells, documents_df)
        tuning_args = (
            neighbours.NEAREST_DOCUMENTS,
            settings.recall,
            settings.trial_documents,
        )
        num_probes = max(
            neighbours.cells_needed(index.read(CELL_ASSIGNMENTS), cells, *tuning_args),
            settings.min_visits,
        )
        _write_index_state(index, version, documents_df.count(), num_probes)
    logger.info(
        "each search will visit up to %d of %d cells", num_probes, len(cells.anchors)
    )
    return index


def refresh_search_index(
    store: Store,
    dimension: int = EMBEDDING_DIMENSION,
    settings: IndexSettings = IndexSettings(),
) -> Store:
    """Sync the latest index with the knowledge base and return it.

    New documents are assigned to their nearest cells. A changed or deleted embedding triggers a full rebuild.
    """
    index = store.latest_release(SEARCH_INDEX)
    version = store.version(KNOWLEDGE_BASE)
    state = index and index.read(INDEX_STATE).first()
    if not state:
        return build_search_index(store, dimension, settings)
    if state.table_version == version:
        return index
    documents_df = _read_embeddings(store)
    assignments_df = index.read(CELL_ASSIGNMENTS)
    indexed_hashes_df, current_hashes_df = (
        df.select("id", F.xxhash64("embedding"))
        for df in (assignments_df, documents_df)
    )
    needs_rebuild = (
        assignments_df.isEmpty()
        or documents_df.count() > settings.max_growth * state.fitted_documents
    )
    if needs_rebuild or not indexed_hashes_df.subtract(current_hashes_df).isEmpty():
        return build_search_index(store, dimension, settings)
    index.append(
        CELL_ASSIGNMENTS,
        assign_cells(
            documents_df.join(assignments_df, "id", "left_anti"),
            _read_cells(index, dimension),
        ),
    )
    _write_index_state(index, version, state.fitted_documents, state.visits)
    return index


def search_index(
    store: Store,
    queries: DataFrame,
    k: int = neighbours.NEAREST_DOCUMENTS,
    dimension: int = EMBEDDING_DIMENSION,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` documents by cosine similarity for each query (``id``, ``embedding``).

    Calls ``refresh_search_index`` first. A query's results depend only on the index, not on the other queries.
    """
    index = refresh_search_index(store, dimension, settings)
    num_probes = index.read(INDEX_STATE).first().visits
    return neighbours.approximate_nearest(
        queries,
        index.read(CELL_ASSIGNMENTS),
        _read_cells(index, dimension),
        num_probes,
        k,
    )


def _read_embeddings(store: Store) -> DataFrame:
    return store.read(KNOWLEDGE_BASE).select("id", "category", "embedding")


def _cell_count(documents: DataFrame, dimension: int) -> int:
    """Return the number of cells to fit: the square root of the valid embedding count, rounded up."""
    return math.ceil(
        math.sqrt(
            documents.filter(is_valid_vector(F.col("embedding"), dimension)).count()
        )
    )


def _write_index_state(index: Store, *values: str | int | None) -> None:
    index.replace(
        INDEX_STATE,
        index.spark.range(0, 1, 1, 1)
        .select(*map(F.lit, values))
        .toDF(*INDEX_STATE.columns),
    )


def _write_cells(release: Store, cells: Cells, documents: DataFrame) -> None:
    vector_type = pa.list_(pa.float64())
    centroids_table = pa.table(
        {
            "cell_id": pa.array(range(len(cells.centres)), pa.int32()),
            "centre": pa.array(list(cells.centres), vector_type),
            "anchor": pa.array(list(cells.anchors), vector_type),
        }
    )
    run_concurrently(
        release.spark,
        lambda: release.replace(CELL_ASSIGNMENTS, assign_cells(documents, cells)),
        lambda: release.replace(
            CELL_CENTROIDS, release.spark.createDataFrame(centroids_table)
        ),
    )


def _read_cells(index: Store, dimension: int) -> Cells:
    """Collect the centroids to the driver. There is one row per cell, and ``fit_cells`` bounds the cell count."""
    centroids_table = index.read(CELL_CENTROIDS).toArrow().sort_by("cell_id")
    anchors, centroids = (
        pc.list_flatten(centroids_table[name]).to_numpy().reshape(-1, dimension)
        for name in ("anchor", "centre")
    )
    return Cells(anchors, centroids, unit=True)
