"""SparkSession setup for the CLI, and helpers for parallelism and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# RocksDB keeps streaming state off-heap, and changelog checkpointing uploads only each micro-batch's changes.
RECOMMENDED_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "churnlens") -> SparkSession:
    """Get or create a SparkSession and apply any recommended settings that are not already configured."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_parallelism(df: DataFrame) -> int:
    """Return the partition count for a stage that is expensive relative to its data size, such as model inference.

    Without an explicit count, adaptive query execution would coalesce a million such rows into one partition.
    """
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
