"""Append-only streaming jobs: message archiving, event deduplication, urgent signals and inactivity signals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.scoring import HIGH_VALUE_MRR, URGENT_SEVERITIES
from churnlens.functions.times import utc_literal, month_label
from churnlens.operators.messages import (
    accepted_events,
    decode_messages,
    events_mentioning,
)
from churnlens.operators.rules import ALLOWED_LATENESS, filter_attributable_events
from churnlens.operators.signals import WEEK, urgent_signals
from churnlens.sources.store import Store
from churnlens.streaming.running import (
    LIVE,
    NO_EMPTY_BATCHES,
    StreamOptions,
    append_once,
    cached,
    replace_once,
    start_stream,
    with_watermark,
)
from churnlens.tables import (
    CUSTOMERS,
    EVENT_LOG,
    INACTIVITY_SIGNALS,
    TIME,
    DEDUPLICATED_EVENTS,
    URGENT_SIGNALS,
    PENDING_INACTIVITY_SIGNALS,
)

# The two top-level partitions of the event log.
LOGGED = "logged"
QUARANTINED = "set_aside"

# Merge session windows within each partition before the shuffle to limit skew from high-volume customers.
_MERGE_SESSIONS_MAP_SIDE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def archive_messages(
    messages: DataFrame, options: StreamOptions = LIVE, *, store: Store
) -> list[StreamingQuery]:
    """Archive every raw message, partitioned by arrival month.

    Messages with a customer and an event type go to the ``logged`` partition, and the rest to the
    ``set_aside`` partition with a rejection reason. One sink writes both, so the topic is read once.
    """
    rejection_reason = F.when(
        ~F.col("fault").isin("no_time", "bad_time"), F.col("fault")
    )
    log_columns = {
        "id": F.col("message_id"),
        "reason": rejection_reason,
        "shelf": F.when(rejection_reason.isNull(), LOGGED).otherwise(QUARANTINED),
        "log_month": month_label(F.col("received_at")),
    }
    log_df = decode_messages(messages, ["severity"]).withColumns(log_columns)
    return [start_stream(log_df, EVENT_LOG, store, "archive", options)]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream for update mode, emitting each event only in the micro-batch where it first appears.

    Events without an ID are never deduplicated.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task. An aggregation combines
    them map-side, and an event is new if the first and last micro-batch containing it are the same.
    A micro-batch is identified by its checkpointed timestamp, which is unaffected by restarts or clock rollbacks.
    """
    dedup_keys = ("event_id", "customer_id", "event_type")
    value_struct = F.struct(
        *(name for name in DEDUPLICATED_EVENTS.columns if name not in dedup_keys)
    )
    return (
        with_watermark(events)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "event_time",
            *dedup_keys,
            F.when(F.isnull("event_id"), F.col("message_id")).alias("anonymous"),
        )
        .agg(
            F.min_by(value_struct, "message_id").alias("copy"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*dedup_keys, "copy.*")
    )


def remove_copies(
    messages: DataFrame, options: StreamOptions = LIVE, *, store: Store
) -> list[StreamingQuery]:
    """Store one full record per event, dropping duplicates redelivered within the allowed lateness."""
    deduplicated_df = deduplicate_events(accepted_events(decode_messages(messages)))
    sink = partial(append_once, store, DEDUPLICATED_EVENTS)
    return [
        start_stream(
            deduplicated_df,
            sink,
            store,
            "unique-events",
            options,
            "update",
            NO_EMPTY_BATCHES,
        )
    ]


def push_urgent_events(
    messages: DataFrame,
    options: StreamOptions = LIVE,
    *,
    store: Store,
    min_mrr: int = HIGH_VALUE_MRR,
) -> list[StreamingQuery]:
    """Store critical errors and overdue severe tickets as they arrive, with the account's MRR at processing time."""

    def write_signals(batch_df: DataFrame, batch_id: int) -> None:
        events = events_mentioning(
            batch_df, URGENT_SEVERITIES, ["severity", "open_hours"]
        )
        append_once(
            store,
            URGENT_SIGNALS,
            urgent_signals(events, store.read(CUSTOMERS), min_mrr),
            batch_id,
        )

    return [start_stream(messages, write_signals, store, "urgent-events", options)]


def signal_silences(
    events: DataFrame,
    options: StreamOptions = LIVE,
    *,
    store: Store,
    silence: timedelta = WEEK,
) -> list[StreamingQuery]:
    """Store a signal each time a customer is inactive for ``silence``, once other events advance event time enough.

    Watermarks have millisecond precision, so session windows are closed one millisecond early, and each stays
    pending until the maximum event time is the full allowed lateness past it. That maximum is passed to the sink,
    and persisted between micro-batches, as a sentinel row with a null customer ID.
    """

    def write_signals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            candidates_df = cached_df.union(store.read(PENDING_INACTIVITY_SIGNALS))
            max_event_time = candidates_df.agg(F.max("last_seen")).first()[0]
            stream_time = (
                F.lit(None).cast(TIME)
                if max_event_time is None
                else utc_literal(max_event_time)
            )
            is_due = F.col("silent_at") + F.lit(ALLOWED_LATENESS) <= stream_time
            append_once(
                store, INACTIVITY_SIGNALS, candidates_df.filter(is_due), batch_id
            )
            pending_df = candidates_df.filter(~is_due).union(
                INACTIVITY_SIGNALS.conform(
                    store.spark.range(1).select(stream_time.alias("last_seen"))
                )
            )
            replace_once(store, PENDING_INACTIVITY_SIGNALS, pending_df, batch_id)
        store.fold(INACTIVITY_SIGNALS)

    # Spark merges adjacent session windows, but a gap of exactly `silence` must close the session.
    gap_duration = f"{silence // timedelta(microseconds=1) - 1} microseconds"
    sessions_df = (
        with_watermark(events, lateness=ALLOWED_LATENESS - timedelta(milliseconds=1))
        .groupBy("customer_id", F.session_window("event_time", gap_duration))
        .agg(F.max("event_ts").alias("last_seen"))
        .withColumn("silent_at", F.col("last_seen") + F.lit(silence))
    )
    event_times_df = filter_attributable_events(events).select(
        F.col("event_ts").alias("last_seen")
    )
    combined_df = INACTIVITY_SIGNALS.conform(sessions_df).union(
        INACTIVITY_SIGNALS.conform(event_times_df)
    )
    return [
        start_stream(
            combined_df,
            write_signals,
            store,
            "silences",
            options,
            settings=_MERGE_SESSIONS_MAP_SIDE,
        )
    ]
