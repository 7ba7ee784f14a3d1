"""Queries for publishing events to the topic and consuming them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import messages, retries, signals
from churnlens.plans import delivery
from churnlens.queries import SNAPSHOT_TIME
from churnlens.sources.files import read_table, read_tables
from churnlens.sources.store import Store
from churnlens.tables import (
    CUSTOMER_EVENTS,
    DELIVERY_REPORTS,
    EVENT_BUFFER,
    EVENT_FIELDS,
    EVENT_MESSAGES,
    PUBLISHED_MESSAGES,
    QUARANTINED_MESSAGES,
)

# Decodes the column `payload` of a relation named `raw`.
DECODED_PAYLOADS_SQL = r"""
SELECT *,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN wire_time IS NULL THEN 'no_time'
            WHEN event_ts IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT *, j ->> 'event_id' AS event_id, j ->> 'customer_id' AS customer_id,
           j ->> 'customer_name' AS customer_name, j ->> 'plan' AS plan, j ->> 'industry' AS industry,
           j ->> 'event_type' AS event_type, j ->> 'severity' AS severity, j ->> 'error_type' AS error_type,
           j ->> 'ticket_subject' AS ticket_subject, j ->> 'timestamp' AS wire_time,
           try_cast((j -> 'mrr')::VARCHAR AS DOUBLE) AS mrr,
           try_cast(regexp_extract(j -> 'error_count', '^-?\d+$') AS INT) AS error_count,
           try_cast(regexp_extract(j -> 'open_hours', '^-?\d+$') AS INT) AS open_hours,
           try_cast(regexp_extract(j -> 'session_duration_min', '^-?\d+$') AS INT) AS session_duration_min,
           try_cast(regexp_extract(j -> 'features_used', '^-?\d+$') AS INT) AS features_used,
           regexp_extract(wire_time, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
                          ['clock', 'sign', 'hours', 'minutes']) AS t,
           try_cast(t['clock'] AS TIMESTAMP) - to_minutes(if(t['sign'] = '-', -1, 1) * (
               coalesce(try_cast(t['hours'] AS INT), 0) * 60 + coalesce(try_cast(t['minutes'] AS INT), 0))) AS event_ts
    FROM (SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS j FROM raw)
)
"""
DECODED_MESSAGES_SQL = f"WITH raw AS (FROM event_messages) {DECODED_PAYLOADS_SQL}"


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages and return the valid ones as typed events."""
    decoded_df = messages.decode_messages(
        read_table(spark, data_dir, EVENT_MESSAGES, spread=True)
    )
    return messages.accepted_events(decoded_df).select("message_id", *EVENT_FIELDS)


PARSED_EVENTS_SQL = f"SELECT message_id, {', '.join(EVENT_FIELDS)} FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with their rejection reason, preserving the raw message so it can be repaired."""
    store = Store.trial(spark)
    delivery.quarantine_messages(
        store, read_table(spark, data_dir, EVENT_MESSAGES, spread=True)
    )
    return store.read(QUARANTINED_MESSAGES)


QUARANTINED_MESSAGES_SQL = f"""
SELECT message_id, reason, msg_key, payload, received_at FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""


def event_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish customer events as JSON messages and return each with its destination: the topic or the retry buffer."""
    store = Store.trial(spark)
    delivery.publish_events(
        store, *read_tables(spark, data_dir, CUSTOMER_EVENTS, DELIVERY_REPORTS), as_of
    )
    published_df = store.read(PUBLISHED_MESSAGES).select(
        "event_id", "msg_key", "wire_time", "payload"
    )
    wire_time = F.get_json_object("event_json", f"$.{messages.TIME_MEMBER}")
    buffered_df = store.read(EVENT_BUFFER).select(
        "event_id", "customer_id", wire_time, "event_json"
    )
    return published_df.withColumn("route", F.lit("topic")).union(
        buffered_df.withColumn("route", F.lit("buffer"))
    )


def retry_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to the retry buffer for events whose first delivery attempt failed."""
    store = Store.trial(spark, data_dir)
    existing_ids_df = store.read(EVENT_BUFFER).select("id")
    delivery.capture_failed_sends(
        store, store.read(CUSTOMER_EVENTS), store.read(DELIVERY_REPORTS)
    )
    inserted_df = (
        store.read(EVENT_BUFFER)
        .filter("event_id IS NOT NULL")
        .join(existing_ids_df, "id", "left_anti")
    )
    state_columns = ("buffered_at", "attempts", "status", "last_error")
    return inserted_df.select(
        "id", "event_id", "customer_id", "event_json", *state_columns
    )


def retry_batch(
    spark: SparkSession, data_dir: str, batch_size: int = retries.RETRY_BATCH_SIZE
) -> DataFrame:
    """Return the next batch of buffered events to retry, oldest first."""
    batch_df = retries.get_next_retry_batch(
        read_table(spark, data_dir, EVENT_BUFFER), batch_size
    )
    return batch_df.select("id", "send_order", "customer_id", "event_json", "attempts")


NEXT_RETRY_BATCH_SQL = """
SELECT id, row_number() OVER (ORDER BY id)::INT AS send_order, customer_id, event_json, attempts
FROM event_buffer WHERE status = 'pending' AND attempts < 20 QUALIFY send_order <= 200
"""


def retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the retry buffer by status."""
    return retries.count_by_status(read_table(spark, data_dir, EVENT_BUFFER))


BUFFER_STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS row_count FROM event_buffer GROUP BY ALL"
)


def retry_buffer_drain(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Drain the retry buffer and return each event's status: delivered, permanently failed or still pending."""
    store = Store.trial(spark, data_dir)
    updated_buffer_df = delivery.drain_buffer(
        store, store.read(DELIVERY_REPORTS), as_of
    )
    return updated_buffer_df.select(
        "id", "customer_id", "status", "attempts", "last_error"
    )


BUFFER_AFTER_RETRIES_SQL = """
WITH sends AS (
    SELECT *, row_number() OVER (PARTITION BY buffer_id ORDER BY reported_at, report_id) AS place
    FROM (SELECT DISTINCT * FROM delivery_reports)
), used AS (
    SELECT s.* FROM sends s JOIN event_buffer b ON b.id = s.buffer_id
    WHERE b.status = 'pending' AND b.attempts + s.place <= 20
      AND NOT EXISTS (FROM sends p WHERE p.buffer_id = s.buffer_id AND p.place < s.place AND p.delivered)
), results AS (
    SELECT buffer_id AS id, bool_or(delivered) AS delivered, count(*) FILTER (NOT delivered) AS failures,
           last(error ORDER BY place) FILTER (NOT delivered) AS error
    FROM used GROUP BY ALL
)
SELECT id, customer_id,
       CASE WHEN delivered THEN 'delivered' WHEN b.attempts + failures = 20 THEN 'failed_permanent'
            ELSE b.status END AS status,
       (b.attempts + coalesce(failures, 0))::INT AS attempts, if(failures > 0, error, b.last_error) AS last_error
FROM event_buffer b LEFT JOIN results USING (id)
"""


def broker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer broker outage periods from failed sends and count the events affected by each."""
    return retries.detect_outages(read_table(spark, data_dir, EVENT_BUFFER))


BROKER_OUTAGES_SQL = """
WITH hours AS (
    SELECT date_trunc('hour', buffered_at) AS hour, count(*) AS failures FROM event_buffer GROUP BY ALL
), background AS (
    SELECT greatest(date_diff('hour', min(hour), max(hour)) + 1, 168) // 2 + 1 AS middle,
           coalesce(list(failures ORDER BY failures DESC)[middle], 0) / 60 AS rate,
           floor(rate + 4 * sqrt(rate) + 1.6) AS failing
    FROM hours
), marked AS (
    SELECT *, date_diff('minute', lag(buffered_at) OVER (ORDER BY buffered_at), buffered_at) > 5 AS opens
    FROM (FROM event_buffer, background
          QUALIFY count(*) OVER (PARTITION BY date_trunc('minute', buffered_at)) >= failing)
)
SELECT min(buffered_at) AS first_failure, max(buffered_at) AS last_failure, count(*) AS failed_sends,
       count(*) FILTER (status = 'failed_permanent') AS given_up
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY buffered_at) AS outage FROM marked)
GROUP BY outage, failing HAVING failed_sends >= 5 * failing
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that arrived behind the streaming watermark and may have been dropped, by arrival date and type."""
    return signals.lateness_by_day(read_table(spark, data_dir, CUSTOMER_EVENTS))


LATENESS_BY_DAY_SQL = """
SELECT received_at::DATE AS received_date, event_type, count(*) AS event_count,
       count(*) FILTER (micros > 300000000) AS late_events, max(micros) // 1000000 AS max_lag_seconds
FROM (
    SELECT *, greatest(0, max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts)) AS micros
    FROM customer_events WHERE event_ts IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY ALL
"""
