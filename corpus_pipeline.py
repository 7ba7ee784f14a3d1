"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the export directory, which also contains the labels
and the benchmark. All stages but the last return the ``documents`` schema and drop other columns. Null and empty texts
are rejected by the first stage, and pass through later stages unchanged. Empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py EXPORT OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe
from churnlens.llm.corpus import DOCUMENTS, read_documents
from churnlens.llm.decontamination import drop_leaks
from churnlens.llm.near_duplicates import MinHash, drop_near_duplicates
from churnlens.llm.quality_rules import filter_by_quality
from churnlens.llm.queries import (
    train_line_model,
    read_test_items,
    load_default_vocabulary,
)
from churnlens.llm.secret_scan import redact_secrets
from churnlens.session import build_session
from churnlens.sources.scratch import materialize_with_stats


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return filter_by_quality(DOCUMENTS.conform(docs), train_line_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the first document of each cluster."""
    return drop_near_duplicates(
        DOCUMENTS.conform(docs), MinHash(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(DOCUMENTS.conform(docs), read_test_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for modified documents."""
    redacted_df = redact_secrets(
        DOCUMENTS.conform(docs).withColumn("original", F.col("text"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return DOCUMENTS.conform(redacted_df.withColumn("n_chars", n_chars))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token ids and the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(docs, load_default_vocabulary(), round_trip=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on an export's documents, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_stats(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("export", help="folder of NAME.parquet tables")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.export).write.parquet(options.output)
