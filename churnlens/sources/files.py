"""File utilities and Parquet table readers for any Hadoop-compatible file system."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnlens.tables import Table

# A table below this many bytes per core may have too few row groups to use every core.
SMALL_TABLE_BYTES_PER_CORE = 16 << 20
REPARTITION_BYTES_PER_TASK = 128 << 10


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(
    spark: SparkSession, base_dir: str, pattern: str, reverse: bool = False
) -> Iterator[str]:
    """Return the paths under ``base_dir`` that match a glob pattern, sorted by name and fetched lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    matches = file_system.globStatus(hadoop_path) or ()
    return (
        status.getPath().toString()
        for status in (reversed(matches) if reverse else matches)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(
        hadoop_path,
        _resolve_hadoop_path(spark, f"{target_dir}/{hadoop_path.getName()}")[1],
    ):
        raise OSError(f"could not move {path} into {target_dir}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Large tables don't need the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, math.ceil(size_bytes / REPARTITION_BYTES_PER_TASK))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def read_path(
    spark: SparkSession, path: str, table: Table, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory using the table's declared schema."""
    df = spark.read.schema(table.ddl).parquet(path)
    return repartition_if_small(df, size_in_bytes(spark, path)) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, table: Table, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet`` using the table's declared schema."""
    return read_path(spark, table_path(data_dir, table), table, spread=spread)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
