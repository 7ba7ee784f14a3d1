"""The prompts, responses and API key in these tests are synthetic."""

import io
import json
import sys
import urllib.error
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pytest
from churnlens.plans import knowledge as jobs
from churnlens.queries.knowledge import knowledge_reembed, knowledge_seed, text_embed
from churnlens.tables import DOCUMENTS, KNOWLEDGE_BASE
from tests.brute_force import assert_embedding_matches
from tests.helpers import NOW, index_by, create_df, collect_rows


@dataclass
class ConstantEmbedder:
    """Stub embedder that returns vectors of length ``actual``, regardless of the declared ``dimension``."""

    dimension: int
    actual: int

    def load(self):
        return lambda texts: np.ones((len(texts), self.actual))


def test_seeding_deduplicates_documents_by_text(spark, odd, odd_dir):
    doc_id_by_text = {
        row["text"]: row["doc_id"]
        for row in odd["documents"]
        if row["text"] is not None
    }
    stored_docs = index_by("doc_id", knowledge_seed(spark, odd_dir))
    assert stored_docs.keys() == set(doc_id_by_text.values())
    for text, doc_id in doc_id_by_text.items():
        assert (
            stored_docs[doc_id]["category"],
            stored_docs[doc_id]["content_chars"],
        ) == ("product_doc", len(text))
        assert_embedding_matches(stored_docs[doc_id]["embedding"], text)


def test_embeddings_with_wrong_dimension_are_not_stored(spark, store):
    with pytest.raises(Exception, match="vectors of 384 numbers"):
        jobs.seed_knowledge(
            store,
            create_df(spark, DOCUMENTS, [{"doc_id": 1, "text": "a"}]),
            "x",
            ConstantEmbedder(384, 383),
            NOW,
        )
    assert not store.exists(KNOWLEDGE_BASE)


def test_precomputed_embeddings_are_validated_and_stored_unchanged(spark, store):
    corpus_df = spark.sql(
        "SELECT 1L AS doc_id, 'text' AS text, array(3F, 4F) AS embedding"
    )
    with pytest.raises(Exception, match="must have 3 finite numbers"):
        jobs.load_embedded(store, corpus_df, "playbook", NOW, dimension=3)
    jobs.load_embedded(store, corpus_df, "playbook", NOW, dimension=2)
    assert [row["embedding"] for row in collect_rows(store.read(KNOWLEDGE_BASE))] == [
        [3, 4]
    ]


def test_reembedding_replaces_every_vector(spark, odd, odd_dir):
    stored_docs = index_by("doc_id", knowledge_reembed(spark, odd_dir))
    assert len(stored_docs) == len(odd["knowledge_base"])
    for document in odd["knowledge_base"]:
        assert_embedding_matches(
            stored_docs[document["id"]]["embedding"], document["content"]
        )


@pytest.fixture
def endpoint(monkeypatch):
    """Mock ``urlopen`` to raise an HTTP error for each queued status code, then return a successful response."""
    state = SimpleNamespace(codes=[], requests=[])

    def fake_urlopen(request, timeout):
        state.requests.append(request)
        if state.codes:
            raise urllib.error.HTTPError(
                request.full_url, state.codes.pop(0), "refused", {}, None
            )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "Hi"}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return state
