"""Start streaming queries that write to a store, and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.times import from_instant, to_instant
from churnlens.operators.rules import ALLOWED_LATENESS, filter_attributable_events
from churnlens.sources.store import Store
from churnlens.tables import Table

# For queries that emit nothing when the watermark advances: state eviction can wait for the next batch with data.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# The initial watermark is the Unix epoch, which would drop all events before 1970. Event times are shifted forward
# by at least this offset, which puts even year 1 after the epoch.
_EVENT_TIME_OFFSET = timedelta(days=2000 * 365)

BatchSink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    If ``trigger_seconds`` is None, the query processes the available data and stops. ``state_partitions``
    defaults to the session's shuffle partitions and is fixed by the first checkpoint.
    """

    trigger_seconds: float | None = 30
    state_partitions: int | None = None


LIVE = StreamOptions()


def with_watermark(
    events: DataFrame,
    slide: timedelta = timedelta(seconds=1),
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Filter to events with a customer and a timestamp, and add a shifted, watermarked ``event_time`` column.

    The offset is a multiple of ``slide``, so windows with that slide duration keep their boundaries.
    """
    shifted_df = filter_attributable_events(events).withColumn(
        "event_time", to_instant(F.col("event_ts") + _aligned_time_offset(slide))
    )
    return shifted_df.withWatermark("event_time", f"{lateness.total_seconds()} seconds")


def restore_event_time(shifted_time: Column, slide: timedelta) -> Column:
    """Convert a timestamp shifted by `with_watermark` back to the original UTC time."""
    return from_instant(shifted_time) - _aligned_time_offset(slide)


def _aligned_time_offset(slide: timedelta) -> Column:
    return F.expr(
        f"INTERVAL '{(_EVENT_TIME_OFFSET // slide + 1) * slide // timedelta(seconds=1)}' SECOND"
    )


def deduplicate_keys(
    rows: DataFrame, key_columns: Sequence[str], salt: Column, num_buckets: int = 16
) -> DataFrame:
    """Return the distinct keys of a stream, deduplicating within salt buckets first to reduce skew from hot keys."""
    salted_df = rows.select(
        *key_columns, F.pmod(F.xxhash64(salt), F.lit(num_buckets)).alias("share")
    )
    return salted_df.dropDuplicates().drop("share").dropDuplicates()


def start_stream(
    rows: DataFrame,
    sink: Table | BatchSink,
    store: Store,
    checkpoint_name: str,
    options: StreamOptions,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the store under ``checkpoint_name``.

    If ``sink`` is a table, rows are appended with Spark's exactly-once file sink. If it is a function, it receives
    each micro-batch and its batch id, and must be idempotent because a batch can be replayed after a restart.
    """
    if isinstance(sink, Table):
        writer = (
            sink.conform(rows)
            .writeStream.format("parquet")
            .option("path", store.path(sink.name))
        )
        writer = writer.partitionBy(*sink.partition_by)
    else:
        writer = rows.writeStream.foreachBatch(
            lambda batch, batch_id: sink(
                _rebind_to_session(store.spark, batch), batch_id
            )
        )
    if options.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.trigger_seconds:.3f} seconds")

    settings = dict(settings or {})
    if options.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A query copies the session config at startup, so the overrides can be reverted afterwards.
    with _temporary_settings(rows.sparkSession, settings):
        return (
            writer.outputMode(output_mode)
            .option("checkpointLocation", store.path(f"checkpoints/{checkpoint_name}"))
            .start()
        )


def write_once(
    write: Callable, store: Store, table: Table, rows: DataFrame, batch_number: int
) -> None:
    """Write a micro-batch idempotently with ``Store.append`` or ``Store.replace``.

    This stream must be the table's only writer.
    """
    token = f"batch{batch_number}"
    if store.was_written(table, token):
        # A stateful query commits its state only if the batch is fully evaluated.
        rows.write.format("noop").mode("append").save()
    else:
        write(store, table, rows, token)


append_once = partial(write_once, Store.append)
replace_once = partial(write_once, Store.replace)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def prepare_downstream_options(
    upstream: Sequence[StreamingQuery], options: StreamOptions
) -> StreamOptions:
    """Return the options for a query that reads the output of the ``upstream`` queries.

    An ``availableNow`` run first waits for them to finish. A processing-time run uses a shorter
    trigger interval than they do, to keep the added latency low.
    """
    if options.trigger_seconds is None:
        await_all(upstream)
        return options
    return replace(options, trigger_seconds=options.trigger_seconds / 6)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch across several actions. Lineage is preserved, so it can be recomputed if an executor is lost."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the given session.

    A stateful query's own session disables adaptive query execution, and with it skew join handling.
    """
    return spark.range(1).select().limit(0).unionByName(batch, allowMissingColumns=True)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
