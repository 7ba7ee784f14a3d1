"""Event delivery jobs: publish events to the topic, buffer failed sends and apply retry results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.times import format_iso, utc_literal
from churnlens.operators import retries
from churnlens.operators.keys import nth_free_id
from churnlens.operators.messages import (
    decode_messages,
    encode_event,
    rejected_messages,
)
from churnlens.operators.ordering import with_row_number
from churnlens.session import run_concurrently
from churnlens.sources.scratch import materialize, materialize_with_stats
from churnlens.sources.store import Store
from churnlens.sources.topics import KafkaTopic
from churnlens.tables import (
    EVENT_BUFFER,
    DEFAULT_PARTITION,
    PUBLISHED_MESSAGES,
    QUARANTINED_MESSAGES,
    BUFFER_ID_PARTITION,
    UNADDRESSED_EVENTS,
)

TOPIC_PARTITIONS = 3


def quarantine_messages(store: Store, messages: DataFrame) -> None:
    """Upsert messages that no rule can use into the quarantine table, with their rejection reason."""
    store.upsert(
        QUARANTINED_MESSAGES, rejected_messages(decode_messages(messages, fields=()))
    )


def publish_events(
    store: Store,
    events: DataFrame,
    reports: DataFrame,
    as_of: datetime,
    num_partitions: int = TOPIC_PARTITIONS,
    topic: KafkaTopic | None = None,
    load: str | None = None,
) -> None:
    """Publish events as JSON keyed by customer, to ``topic`` if given or else to the published messages table.

    Failed sends are routed to the retry buffer, and events without a customer id to the unaddressed events
    table. Each input row goes to exactly one of the three, regardless of existing data in the store.
    Pass an alphanumeric ``load`` id to make reruns skip any table that already contains that load.
    """
    keyed_events_df = events.filter("customer_id IS NOT NULL")
    failures_df = retries.get_initial_send_failures(reports)

    def publish() -> None:
        delivered_df = keyed_events_df.join(
            materialize_with_stats(failures_df.select("event_id")),
            "event_id",
            "left_anti",
        )
        if topic is None:
            content_cols = {
                "payload": encode_event(),
                "wire_time": format_iso(F.col("event_ts")),
            }
            _append_messages(
                store, delivered_df, content_cols, as_of, num_partitions, load
            )
        else:
            topic.send(
                delivered_df.select(
                    F.col("customer_id").alias("msg_key"),
                    encode_event().alias("payload"),
                )
            )

    steps = (
        (PUBLISHED_MESSAGES, publish),
        (
            EVENT_BUFFER,
            lambda: _append_to_buffer(
                store, retries.build_buffer_rows(keyed_events_df, failures_df), load
            ),
        ),
        (
            UNADDRESSED_EVENTS,
            lambda: store.append(
                UNADDRESSED_EVENTS, events.filter("customer_id IS NULL"), load
            ),
        ),
    )
    if load is not None and not load.isalnum():
        raise ValueError("the name of a load may hold only letters and digits")
    run_concurrently(
        store.spark,
        *(
            step
            for table, step in steps
            if load is None or not store.was_written(table, load)
        ),
    )


def capture_failed_sends(store: Store, events: DataFrame, reports: DataFrame) -> None:
    """Append events whose initial send failed to the retry buffer, skipping copies that are already buffered."""
    keyed_events_df = events.filter("customer_id IS NOT NULL")
    _append_to_buffer(
        store,
        retries.build_buffer_rows(
            keyed_events_df,
            retries.get_initial_send_failures(reports),
            store.read(EVENT_BUFFER),
        ),
    )


def _append_to_buffer(store: Store, df: DataFrame, load: str | None = None) -> None:
    # Delivery reports reference buffer rows by id, so the id of a delivered row must never be reused.
    free_ids = store.free_ids(EVENT_BUFFER, avoiding=_read_resent_ids(store))
    numbered_df = with_row_number(df, "number")
    store.append(
        EVENT_BUFFER,
        numbered_df.withColumn("id", nth_free_id(free_ids, F.col("number") - 1)),
        load,
    )


def drain_buffer(
    store: Store,
    reports: DataFrame,
    as_of: datetime,
    max_attempts: int = retries.MAX_ATTEMPTS,
    num_partitions: int = TOPIC_PARTITIONS,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Apply retry results, publish delivered rows as messages and remove them from the buffer.

    Returns every row's final state. Messages are sent to ``topic``, if given, then written to the published
    messages table with their buffer id, and only then removed from the buffer. Delivery is at-least-once:
    a crash never loses a message, and can only duplicate one if it occurs between the send and the write.
    """
    updated_df = materialize(
        retries.apply_delivery_reports(store.read(EVENT_BUFFER), reports, max_attempts)
    )
    is_delivered = F.col("status").eqNullSafe("delivered") & F.isnotnull(
        "last_report_id"
    )
    published_ids_df = _read_resent_ids(store)
    unpublished_df = (
        updated_df.filter(is_delivered)
        .withColumnRenamed("id", "buffer_id")
        .join(published_ids_df, "buffer_id", "left_anti")
    )
    if topic is not None and not unpublished_df.isEmpty():
        topic.send(
            unpublished_df.selectExpr("customer_id AS msg_key", "event_json AS payload")
        )
    _append_messages(
        store, unpublished_df, {"payload": F.col("event_json")}, as_of, num_partitions
    )
    store.replace(EVENT_BUFFER, updated_df.filter(~is_delivered))
    return updated_df


def _read_resent_ids(store: Store) -> DataFrame:
    """Read the ids of buffer rows already published. Partition pruning skips messages that were never buffered."""
    return store.read(
        PUBLISHED_MESSAGES, where=F.col(BUFFER_ID_PARTITION.name) != DEFAULT_PARTITION
    ).select("buffer_id")


def _append_messages(
    store: Store,
    df: DataFrame,
    content_cols: dict[str, Column],
    as_of: datetime,
    num_partitions: int,
    load: str | None = None,
) -> None:
    """Append messages clustered by customer, with each customer in a single topic partition.

    Rebalancing, unlike repartitioning, lets a skewed customer key be written to several files in parallel.
    """
    message_cols = {
        "message_id": nth_free_id(
            store.free_ids(PUBLISHED_MESSAGES, "message_id"), F.col("place")
        ),
        "msg_key": F.col("customer_id"),
        **content_cols,
        "received_at": utc_literal(as_of),
    }
    clustered_df = (
        df.hint("rebalance", "customer_id")
        .withColumn(
            "topic_partition", F.pmod(F.hash("customer_id"), F.lit(num_partitions))
        )
        .sortWithinPartitions("topic_partition", "customer_id")
        .withColumn("place", F.monotonically_increasing_id())
    )
    store.append(PUBLISHED_MESSAGES, clustered_df.withColumns(message_cols), load)
