"""Corpus table definitions and DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.files import (
    SMALL_TABLE_BYTES_PER_CORE,
    read_table,
    size_in_bytes,
    table_path,
)
from churnlens.sources.scratch import materialize, new_scratch_path
from churnlens.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 500_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is small enough to be read by a single task."""
    is_small = (
        size_in_bytes(spark, table_path(data_dir, DOCUMENTS))
        < SMALL_TABLE_BYTES_PER_CORE
    )
    return read_table(spark, data_dir, DOCUMENTS, spread=is_small)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``labels(doc_id, label)`` and materialize their distinct ``(text, label)`` pairs.

    Rows are sampled by id hash, so the sample does not depend on partitioning. Labels other than 0 and 1, and labels
    with no matching document, are ignored. The limit bounds the broadcast size, so the corpus needs no shuffle.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(limit)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return materialize(examples.select(sanitized_text(), "label").distinct())


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be joined to the corpus.

    Small results get a broadcast hint to avoid shuffling the text. Larger ones use a regular shuffle join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "findings")
    df.write.parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    can_broadcast = (
        size_in_bytes(spark, path) <= MAX_BROADCAST_BYTES
        and materialized.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(materialized) if can_broadcast else materialized
