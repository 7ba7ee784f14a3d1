"""Queries that populate and search the knowledge base."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import prompts
from churnlens.functions.scoring import round_metric
from churnlens.functions.text import preview
from churnlens.functions.vectors import is_valid_vector
from churnlens.models.embedding import STAND_IN_EMBEDDER, EmbeddingModel
from churnlens.operators import knowledge
from churnlens.operators.accounts import with_customer
from churnlens.operators.inference import EMBEDDING_BATCH_SIZE, embed
from churnlens.operators.interventions import with_alert
from churnlens.operators.neighbours import ExactSearch
from churnlens.plans import knowledge as jobs
from churnlens.queries import SNAPSHOT_TIME
from churnlens.queries.interventions import ENRICHED_INTERVENTIONS_SQL
from churnlens.sources.files import read_table, read_tables
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERTS,
    CELL_ASSIGNMENTS,
    CUSTOMERS,
    DOCUMENTS,
    EMBEDDING_DIMENSION,
    KNOWLEDGE_BASE,
    SEARCH_REQUESTS,
)


def text_embed(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel = STAND_IN_EMBEDDER,
    batch_size: int = EMBEDDING_BATCH_SIZE,
) -> DataFrame:
    """Compute a unit-length embedding of the query text of each search request."""
    embedding = embed(F.col("query_text"), model, batch_size)
    return read_table(spark, data_dir, SEARCH_REQUESTS, spread=True).select(
        "search_id", embedding.alias("embedding")
    )


def knowledge_seed(
    spark: SparkSession,
    data_dir: str,
    category: str = "product_doc",
    model: EmbeddingModel = STAND_IN_EMBEDDER,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Seed a new knowledge base table with deduplicated corpus documents and their embeddings."""
    store = Store.trial(spark)
    jobs.seed_knowledge(
        store, read_table(spark, data_dir, DOCUMENTS), category, model, as_of
    )
    return store.read(KNOWLEDGE_BASE).selectExpr(
        "source_id AS doc_id",
        "category",
        "bigint(length(content)) AS content_chars",
        "embedding",
    )


def knowledge_feedback(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel = STAND_IN_EMBEDDER,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Add completed interventions to the knowledge base as past cases and return the new rows."""
    store = Store.trial(spark, data_dir)
    jobs.add_outcomes_as_past_cases(store, model, as_of)
    new_cases = store.read(KNOWLEDGE_BASE).filter("source_id IS NOT NULL")
    return new_cases.selectExpr("source_id AS intervention_id", "category", "content")


NEW_PAST_CASES_SQL = f"""
SELECT min(id) AS intervention_id, 'past_case' AS category,
       'Case: ' || alert_type || ', ' || severity || ', ' || plan || ' plan. Outcome: ' || outcome || '.' || chr(10)
           || action AS content
FROM ({ENRICHED_INTERVENTIONS_SQL})
WHERE outcome IS NOT NULL AND content NOT IN (SELECT k.content FROM knowledge_base k WHERE k.category = 'past_case')
GROUP BY content
"""


def knowledge_reembed(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = STAND_IN_EMBEDDER
) -> DataFrame:
    """Recompute all knowledge base embeddings, for example after a model change."""
    store = Store.trial(spark, data_dir)
    jobs.reembed_knowledge(store, model)
    return store.read(KNOWLEDGE_BASE).selectExpr(
        "id AS doc_id", "category", "embedding"
    )


def _read_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEARCH_REQUESTS, spread=True).selectExpr(
        "search_id AS id", "embedding"
    )


def _find_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExactSearch(read_table(spark, data_dir, KNOWLEDGE_BASE)).nearest(
        _read_search_queries(spark, data_dir)
    )


def knowledge_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top five documents for each search request using exact nearest-neighbour search."""
    hits = knowledge.describe_hits(
        _find_nearest_documents(spark, data_dir),
        read_table(spark, data_dir, KNOWLEDGE_BASE),
        "category",
    )
    return hits.selectExpr(
        "query_id AS search_id",
        "hit_rank",
        "doc_id",
        "category",
        "similarity",
        "cosine_similarity",
    )


VALID_EMBEDDING_SQL = (
    "len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384"
)
NEAREST_DOCUMENTS_SQL = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, doc_id)::INT AS hit_rank, doc_id,
       category, round(1 - distance, 6) AS similarity,
       round(list_dot_product(q, d) / nullif(sqrt(list_dot_product(q, q) * list_dot_product(d, d)), 0), 6)
           AS cosine_similarity
FROM (SELECT search_id, embedding::DOUBLE[] AS q FROM search_requests WHERE {VALID_EMBEDDING_SQL}), LATERAL (
    SELECT id AS doc_id, category, embedding::DOUBLE[] AS d, round(list_distance(q, d), 6) AS distance
    FROM knowledge_base WHERE {VALID_EMBEDDING_SQL} ORDER BY distance, id LIMIT 5
)
"""


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest documents for the latest search request with a valid embedding."""
    requests, documents = read_tables(spark, data_dir, SEARCH_REQUESTS, KNOWLEDGE_BASE)
    valid = requests.filter(is_valid_vector(F.col("embedding"), EMBEDDING_DIMENSION))
    query_embedding = (
        valid.orderBy(F.desc("requested_at"), F.desc("search_id"))
        .limit(1)
        .select("embedding")
        .scalar()
    )
    hits = knowledge.nearest_to(documents, query_embedding)
    return hits.selectExpr(
        "hit_rank",
        "id AS doc_id",
        "category",
        "content",
        "similarity",
        "cosine_similarity",
    )


LATEST_SEARCH_SQL = f"""
SELECT hit_rank, doc_id, h.category, content, similarity, cosine_similarity
FROM ({NEAREST_DOCUMENTS_SQL}) h JOIN knowledge_base ON id = doc_id
WHERE search_id = (
    SELECT search_id FROM search_requests WHERE {VALID_EMBEDDING_SQL} ORDER BY requested_at DESC, search_id DESC LIMIT 1
)
"""


def knowledge_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retrievals per document, to identify frequently used and unused documents."""
    return knowledge.usage(
        read_table(spark, data_dir, KNOWLEDGE_BASE),
        _find_nearest_documents(spark, data_dir),
    )


DOCUMENT_USAGE_SQL = f"""
SELECT id AS doc_id, k.category, count(hit_rank) AS times_retrieved, count(*) FILTER (hit_rank = 1) AS times_first,
       max(similarity) AS best_similarity
FROM knowledge_base k LEFT JOIN ({NEAREST_DOCUMENTS_SQL}) h ON h.doc_id = id GROUP BY id, k.category
"""


def _get_alert_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search requests for existing alerts, with alert and customer details and their ``hits``."""
    requests, alerts, customers, documents = read_tables(
        spark, data_dir, SEARCH_REQUESTS, ALERTS, CUSTOMERS, KNOWLEDGE_BASE
    )
    searches = with_customer(with_alert(requests.drop("embedding"), alerts), customers)
    queries = _read_search_queries(spark, data_dir).join(
        searches.selectExpr("search_id AS id"), "id", "left_semi"
    )
    return knowledge.with_hits(
        searches, ExactSearch(documents).nearest(queries), documents, "search_id"
    )


def retrieval_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit note for each alert search, recording its context and the retrieved documents."""
    query_text = F.col("query_text")
    hits = F.col("hits")
    return _get_alert_search_results(spark, data_dir).select(
        "search_id",
        "alert_id",
        F.size(hits).alias("docs_found"),
        F.array_join(
            F.slice("hits.category", 1, prompts.HITS_IN_AUDIT_NOTE), ","
        ).alias("top_categories"),
        preview(query_text, prompts.QUERY_PREVIEW_CHARACTERS).alias("query_preview"),
        prompts.audit_note(query_text, hits).alias("audit_text"),
    )


def recommendation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a recommendation prompt for each alert search, grounded in the retrieved documents."""
    return _get_alert_search_results(spark, data_dir).select(
        "search_id",
        "alert_id",
        F.size("hits").alias("docs_used"),
        "knowledge_context",
        prompts.recommendation_prompt(F.col("knowledge_context")).alias("prompt"),
    )


def knowledge_ann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the approximate top five documents by cosine similarity for each search, using a stored ANN index."""
    hits = jobs.search_index(
        Store.trial(spark, data_dir), _read_search_queries(spark, data_dir)
    )
    similarity = round_metric(F.col("cosine")).alias("cosine_similarity")
    return hits.select(
        F.col("query_id").alias("search_id"), "doc_id", "hit_rank", similarity
    )


def knowledge_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into index cells and return each document's cell and distance to its centroid."""
    assignments = jobs.cluster_documents(Store.trial(spark, data_dir)).read(
        CELL_ASSIGNMENTS
    )
    distance = round_metric(F.col("centre_distance")).alias("centre_distance")
    return assignments.select(
        F.col("id").alias("doc_id"), "category", "cell_id", distance
    )
