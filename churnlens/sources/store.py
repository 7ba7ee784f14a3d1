"""A versioned, merge-on-read store for the Parquet tables that the jobs maintain.

Parquet files are immutable, so every write goes to a new numbered directory::

    <root>/alerts/write=0000000001-replace-.../
    <root>/alerts/write=0000000002-upsert-.../

A write is committed once Spark adds its ``_SUCCESS`` marker, so a failed job leaves the table
unchanged. A table consists of its latest ``replace`` plus all later writes. Files are never
overwritten or deleted. Only one application may write to a table at a time.
"""

from __future__ import annotations

import dataclasses
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.keys import (
    latest_per_key,
    find_unused_id_range,
    get_used_id_ranges,
)
from churnlens.sources import files, scratch
from churnlens.tables import Table

# Incremental writes are compacted into one once a table has more than this many. Older data is not rewritten.
MAX_PENDING_WRITES = 100

_COMPACTED_PREFIX = "folded_"


class _Write(NamedTuple):
    number: int
    kind: str
    path: str

    @property
    def revises(self) -> bool:
        return self.kind.endswith("upsert")

    @property
    def is_pending(self) -> bool:
        return self.kind in ("append", "upsert")


class Store:
    """A collection of versioned Parquet tables under ``root``.

    A table that has not been written yet is read from ``<origin>/<name>.parquet`` if that exists,
    and is copied into the store on first write. ``only`` restricts this fallback to the given
    tables. The origin is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        origin: str | None = None,
        only: Sequence[Table] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.origin = origin
        self.only = only
        # Streams that share a table hold this lock for the whole read-modify-write cycle.
        self.lock = threading.Lock()
        self._finished: dict[str, list[_Write]] = {}
        self._used_ids: dict[
            tuple[str, str], tuple[set[str], list[tuple[int, int]]]
        ] = {}

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        origin: str | None = None,
        only: Sequence[Table] | None = None,
    ) -> Store:
        """Create a scratch store in the shared checkpoint directory, to run a job without modifying live tables."""
        return cls(spark, scratch.new_scratch_path(spark, "store"), origin, only)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, table: Table) -> bool:
        return bool(
            self._last_write(table.name)
            or self._origin_path(table)
            or self._is_streamed(table)
        )

    def read(
        self,
        table: Table,
        *,
        where: Column | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist.

        ``where`` and ``keys`` (joined by column name) filter the rows before their versions are
        merged, so they may only reference immutable columns. Partitions in ``table.folders`` are
        pruned to those containing the keys; ``where`` may also reference these partition columns.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        writes = self._current_writes(table)
        if not writes:
            path = (
                self.path(table.name)
                if self._is_streamed(table)
                else self._origin_path(table)
            )
            df = (
                files.read_path(self.spark, path, table)
                if path
                else table.empty(self.spark)
            )
            return apply_filters(table.with_folders(df)).select(*table.columns)

        partition_filter = _build_partition_filter(table, keys)
        base_writes = list(takewhile(lambda write: not write.revises, writes))
        delta_writes = writes[len(base_writes) :]
        df = apply_filters(
            self._scan(table, base_writes).filter(partition_filter)
        ).select(*table.columns)
        if not delta_writes:
            return df
        updates_df = apply_filters(
            self._scan(table, delta_writes).filter(partition_filter)
        )
        latest_df = (
            updates_df
            if len(delta_writes) == 1
            else latest_per_key(updates_df, table.key, ["write"])
        )
        return _exclude_keys(table, df, updates_df).union(
            latest_df.select(*table.columns)
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            # Without partitioning, Spark writes one file containing the schema even though there are no rows.
            self._write(
                dataclasses.replace(table, partition_by=(), folders=()),
                table.empty(self.spark),
                "create",
            )

    def version(self, table: Table) -> str | None:
        """Return a version identifier that changes with every write to the table."""
        last_write = self._last_write(table.name)
        return last_write.path if last_write else self._origin_path(table)

    def replace(self, table: Table, df: DataFrame, token: str | None = None) -> None:
        self._write(table, df, "replace", token)

    def append(self, table: Table, df: DataFrame, token: str | None = None) -> None:
        """Append rows, whose keys must be new to the table. ``token`` is an idempotency token for ``was_written``."""
        if self._current_writes(table):
            self._write(table, df, "append", token)
        elif self._origin_path(table):
            self._write(
                table, self.read(table).unionByName(table.conform(df)), "replace", token
            )
        else:
            self._write(table, df, "replace", token)

    def was_written(self, table: Table, token: str) -> bool:
        return any(
            write.path.endswith(f"-{token}")
            for write in self._finished_writes(table.name)
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Idempotently insert or update rows. The input must have one row per key."""
        if self._current_writes(table):
            self._revise(table, df)
        elif self._origin_path(table):
            updates_df = scratch.materialize(table.conform(df))
            self.replace(
                table,
                _exclude_keys(table, self.read(table), updates_df).union(updates_df),
            )
        else:
            self.replace(table, df)

    def update(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the table. It must only update or insert rows with the given keys."""
        if self._current_writes(table):
            self._revise(table, transform(self.read(table, keys=keys.distinct())))
        else:
            self.replace(table, transform(self.read(table)))

    def compact(self, table: Table) -> None:
        """Compact a table's writes into one, making reads cheaper and letting other tools read it as plain Parquet."""
        if len(self._current_writes(table)) > 1:
            self.replace(table, self.read(table).hint("rebalance"))

    def fold(self, table: Table) -> None:
        """Compact pending writes into one once there are more than ``MAX_PENDING_WRITES``.

        Do not use this on a table that is consumed as a log, as its readers would see the rows twice.
        """
        pending_writes = [
            write for write in self._current_writes(table) if write.is_pending
        ]
        if len(pending_writes) > MAX_PENDING_WRITES:
            df = self._scan(table, pending_writes)
            write_mode = "append"
            if any(write.revises for write in pending_writes):
                df = latest_per_key(df, table.key, ["write"])
                write_mode = "upsert"
            self._write(table, df.hint("rebalance"), _COMPACTED_PREFIX + write_mode)

    def free_ids(
        self, table: Table, id_column: str = "id", avoiding: DataFrame | None = None
    ) -> range:
        """Return a range of IDs unused by the table or ``avoiding``, scanning only files new to this instance."""
        scanned_paths, used_ranges = self._used_ids.get(
            (table.name, id_column), (set(), [])
        )
        paths = {write.path for write in self._current_writes(table)} or {
            self._origin_path(table)
        }
        if new_paths := paths - scanned_paths - {None}:
            ids_df = (
                self.spark.read.schema(f"{id_column} bigint")
                .option("recursiveFileLookup", True)
                .parquet(*new_paths)
            )
            used_ranges = used_ranges + get_used_id_ranges(ids_df)
            self._used_ids[table.name, id_column] = (paths, used_ranges)
        return find_unused_id_range(
            used_ranges
            if avoiding is None
            else used_ranges + get_used_id_ranges(avoiding)
        )

    @contextmanager
    def new_release(self, name: str) -> Iterator[Store]:
        """Yield a store for related tables, which atomically replace the previous release on successful exit."""
        release = Store(self.spark, self._next_path(name, "replace"))
        yield release
        files.touch(self.spark, release.path("_SUCCESS"))

    def latest_release(self, name: str) -> Store | None:
        last_write = self._last_write(name)
        return Store(self.spark, last_write.path) if last_write else None

    def _origin_path(self, table: Table) -> str | None:
        if self.origin is None or (self.only is not None and table not in self.only):
            return None
        path = files.table_path(self.origin, table)
        return path if files.exists(self.spark, path) else None

    def _is_streamed(self, table: Table) -> bool:
        """Return whether the table's directory is managed by Spark's streaming file sink."""
        return files.exists(self.spark, self.path(f"{table.name}/_spark_metadata"))

    def _finished_writes(self, name: str) -> list[_Write]:
        """Return committed writes, newest first. Only directories newer than the cached writes are checked."""
        cached_writes = self._finished.get(name, [])
        writes = []
        write_dirs = files.glob(self.spark, self.path(name), "write=*", reverse=True)
        for path in takewhile(
            lambda write_dir: not cached_writes or write_dir != cached_writes[0].path,
            write_dirs,
        ):
            if files.exists(self.spark, f"{path}/_SUCCESS"):
                sequence_number, write_mode, _ = path.rpartition("write=")[2].split(
                    "-", 2
                )
                writes.append(_Write(int(sequence_number), write_mode, path))
        self._finished[name] = writes = writes + cached_writes
        return writes

    def _last_write(self, name: str) -> _Write | None:
        return next(iter(self._finished_writes(name)), None)

    def _current_writes(self, table: Table) -> list[_Write]:
        """Return the latest ``replace`` and any later writes not superseded by compaction, oldest first."""
        writes, seen_compaction = [], False
        for write in self._finished_writes(table.name):
            seen_compaction |= write.kind.startswith(_COMPACTED_PREFIX)
            if not (seen_compaction and write.is_pending):
                writes.append(write)
            if write.kind == "replace":
                return writes[::-1]
        return []

    def _next_path(self, name: str, write_mode: str, token: str | None = None) -> str:
        """Return the next write path. Its random part stops a retry from colliding with a failed attempt's output."""
        last_write = self._last_write(name)
        sequence_number = last_write.number + 1 if last_write else 1
        return self.path(
            f"{name}/write={sequence_number:010d}-{write_mode}-{uuid.uuid4().hex[:8]}-{token or 'job'}"
        )

    def _scan(self, table: Table, writes: list[_Write]) -> DataFrame:
        schema = ", ".join(
            [
                table.ddl,
                "write string",
                *(f"{partition.name} int" for partition in table.folders),
            ]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.path(table.name)
        )
        return reader.parquet(*(write.path for write in writes))

    def _revise(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "upsert")
        self.fold(table)

    def _write(
        self, table: Table, df: DataFrame, write_mode: str, token: str | None = None
    ) -> None:
        writer = table.with_folders(table.conform(df)).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        partition_columns = [
            *table.partition_by,
            *(partition.name for partition in table.folders),
        ]
        writer.parquet(
            self._next_path(table.name, write_mode, token),
            partitionBy=partition_columns or None,
        )


def _build_partition_filter(table: Table, keys: DataFrame | None) -> Column:
    """Build a partition pruning predicate for the given keys. Each partition column has bounded cardinality."""
    predicate = F.lit(True)
    for partition in table.folders:
        if keys is not None and partition.column in keys.columns:
            predicate &= F.col(partition.name).isin(
                keys.agg(F.collect_set(partition.of(F.col(partition.column)))).first()[
                    0
                ]
            )
    return predicate


def _exclude_keys(table: Table, df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``updates_df``, using a null-safe anti join."""
    updated_keys = updates_df.selectExpr(
        *(f"{name} AS _revised_{name}" for name in table.key)
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _revised_{name}" for name in table.key)
    )
    return df.join(updated_keys, join_condition, "left_anti")
