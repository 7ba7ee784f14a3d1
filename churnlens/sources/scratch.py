"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.files import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="churnlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that its values and partitioning stay stable."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet to give the planner accurate size statistics for a join to a large table.

    If the result is small enough it is broadcast, which avoids shuffling the large table.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "rows"), compression)


def iter_batches(df: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Materialize a DataFrame and return batches of at most ``max_rows`` rows. Each batch scans only its own files."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession, "slices")
    rows_per_file = max(1, max_rows // spark.sparkContext.defaultParallelism)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        scratch_dir, compression="zstd"
    )
    file_row_counts = (
        spark.read.schema(df.schema)
        .parquet(scratch_dir)
        .groupBy("_metadata.file_name")
        .count()
    )
    batches, remaining_capacity = [], 0
    for file_name, row_count in sorted(file_row_counts.collect()):
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = max_rows
        batches[-1].append(f"{scratch_dir}/{file_name}")
        remaining_capacity -= row_count
    return (spark.read.schema(df.schema).parquet(*paths) for paths in batches)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_with_stats` for large intermediate results, deleting its files on exit."""
    with temporary_folder(spark, shared_folder(spark)) as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
