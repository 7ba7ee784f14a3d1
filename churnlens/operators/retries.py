"""Retry buffer operations. Failed sends are buffered until they are delivered or exhaust their retries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.times import epoch_seconds
from churnlens.operators.messages import encode_event
from churnlens.operators.ordering import rank_top_n
from churnlens.sources.scratch import materialize_with_stats

# After this many failed retries, a row stays in the buffer with the permanent failure status.
MAX_ATTEMPTS = 20
PERMANENT_FAILURE_STATUS = "failed_permanent"

RETRY_BATCH_SIZE = 200

# At a zero baseline failure rate: the minimum failed sends in an outage, and the failure-free minutes that end it.
OUTAGE_MIN_FAILURES = 5
OUTAGE_GAP_MINUTES = 5
# Minimum period for estimating the baseline failure rate, so that an outage alone never determines it.
BASELINE_HOURS = 7 * 24


def is_retryable(max_attempts: int = MAX_ATTEMPTS) -> Column:
    return (F.col("status") == "pending") & (F.col("attempts") < max_attempts)


def get_initial_send_failures(reports: DataFrame) -> DataFrame:
    """Return the earliest failure report, as a ``failure`` struct, for each ``event_id`` whose initial send failed."""
    return (
        reports.filter("NOT delivered AND event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.min(F.struct("reported_at", "report_id", "error")).alias("failure"))
    )


def build_buffer_rows(
    events: DataFrame, failures: DataFrame, existing_buffer: DataFrame | None = None
) -> DataFrame:
    """Build a pending buffer row, without an id, for each event row matched by ``get_initial_send_failures``.

    Each row of ``existing_buffer`` excludes one copy of an identical event; a matching event id is not enough.
    """
    failures = materialize_with_stats(failures)
    event_json = encode_event().alias("event_json")
    failed_df = events.join(failures, "event_id").select(
        "event_id", "customer_id", event_json, "failure"
    )
    if existing_buffer is not None:
        failed_df = failed_df.exceptAll(
            existing_buffer.join(failures, "event_id").select(failed_df.columns)
        )
    return failed_df.select(
        "event_id",
        "customer_id",
        "event_json",
        F.col("failure.reported_at").alias("buffered_at"),
        F.lit(0).alias("attempts"),
        F.lit("pending").alias("status"),
        F.coalesce("failure.error", F.lit("")).alias("last_error"),
    )


def get_next_retry_batch(
    buffer: DataFrame,
    batch_size: int = RETRY_BATCH_SIZE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return the oldest retryable rows, ranked in a ``send_order`` column."""
    return rank_top_n(
        buffer.filter(is_retryable(max_attempts)), ["id"], batch_size, "send_order"
    )


def count_by_status(buffer: DataFrame) -> DataFrame:
    return buffer.groupBy("status").agg(F.count("*").alias("row_count"))


def detect_outages(
    buffer: DataFrame,
    min_failures: int = OUTAGE_MIN_FAILURES,
    gap_minutes: int = OUTAGE_GAP_MINUTES,
) -> DataFrame:
    """Sessionize send failures into outages, each ending after ``gap_minutes`` full minutes below the threshold.

    The threshold is a per-minute failure count too high for the baseline rate to explain. An outage needs at least
    ``min_failures`` times that count in total, so background failures do not trigger one, regardless of volume.

    Failures are pre-aggregated per minute, so the size of the global sort is bounded by the time range.
    """
    minute_stats_df = buffer.groupBy(
        F.floor(epoch_seconds(F.col("buffered_at")) / 60).alias("minute")
    ).agg(
        F.min("buffered_at").alias("first_failure"),
        F.max("buffered_at").alias("last_failure"),
        F.count("*").alias("failed_sends"),
        F.count_if(F.col("status") == PERMANENT_FAILURE_STATUS).alias("given_up"),
    )
    minute_stats_df = materialize_with_stats(minute_stats_df)
    failure_threshold = _estimate_failure_threshold(minute_stats_df)
    minute_window = Window.orderBy("minute")
    return (
        minute_stats_df.filter(F.col("failed_sends") >= failure_threshold)
        .withColumn(
            "follows_quiet",
            F.col("minute") - F.lag("minute").over(minute_window) > gap_minutes,
        )
        .withColumn("outage", F.count_if("follows_quiet").over(minute_window))
        .groupBy("outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failed_sends").alias("failed_sends"),
            F.sum("given_up").alias("given_up"),
        )
        .filter(F.col("failed_sends") >= min_failures * failure_threshold)
        .drop("outage")
    )


def _estimate_failure_threshold(minute_stats: DataFrame) -> int:
    """Estimate a per-minute failure count that has under a 1% chance of occurring at the median hour's rate."""
    hourly_df = minute_stats.groupBy(F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.sum("failed_sends").alias("failures")
    )
    span_hours = hourly_df.agg(F.max("hour") - F.min("hour") + 1).first()[0] or 0
    median_row = (
        hourly_df.orderBy(F.desc("failures"))
        .offset(max(span_hours, BASELINE_HOURS) // 2)
        .first()
    )
    baseline_rate = median_row.failures / 60 if median_row else 0
    return math.floor(baseline_rate + 4 * math.sqrt(baseline_rate) + 1.6)


def _get_unapplied_reports(reports: DataFrame, buffer: DataFrame) -> DataFrame:
    last_applied_df = buffer.filter("last_report_id IS NOT NULL").select(
        "id", "last_reported_at", "last_report_id"
    )
    was_applied = F.expr(
        "buffer_id = id AND (reported_at, report_id) <= (last_reported_at, last_report_id)"
    )
    return reports.join(last_applied_df, was_applied, "left_anti")


def _collect_earliest_reports(reports: DataFrame, max_reports: int) -> DataFrame:
    """Collect the earliest reports for each buffer ``id`` into a sorted ``sends`` array.

    A buffer row can use at most ``max_reports`` reports, so each task shuffles only that many per id.
    """
    report_struct = F.struct("reported_at", "report_id", "delivered", "error")
    return (
        reports.filter("buffer_id IS NOT NULL")
        .dropDuplicates(["report_id"])
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("buffer_id").orderBy("reported_at", "report_id")
            ),
        )
        .filter(F.col("place") <= max_reports)
        .groupBy(F.col("buffer_id").alias("id"))
        .agg(F.sort_array(F.collect_list(report_struct)).alias("sends"))
    )


def apply_delivery_reports(
    buffer: DataFrame, reports: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Apply retry results to the buffer, marking successful rows as ``delivered``.

    Each failure increments the attempt count and records its error, until the row is delivered or exhausts
    its retries. Each row tracks its last applied report, so no report is applied twice.
    """
    can_retry = is_retryable(max_attempts)
    min_attempts, previously_retried_count = (
        buffer.filter(can_retry)
        .agg(F.min("attempts"), F.count("last_report_id"))
        .first()
    )
    sends_df = _collect_earliest_reports(
        (
            _get_unapplied_reports(reports, buffer)
            if previously_retried_count
            else reports
        ),
        max_attempts - (min_attempts or 0),
    )

    failure_count = F.col("failures")
    remaining_attempts = max_attempts - F.col("attempts").cast("bigint")
    first_success_position = F.nullif(
        F.array_position("sends.delivered", True), F.lit(0)
    )
    succeeded = (first_success_position <= remaining_attempts).eqNullSafe(True)
    last_report = F.get("sends", failure_count + succeeded.cast("int") - 1)
    updates = {
        "status": F.when(succeeded, "delivered")
        .when(failure_count < remaining_attempts, "pending")
        .otherwise(PERMANENT_FAILURE_STATUS),
        "attempts": F.col("attempts") + failure_count,
        "last_error": F.when(
            failure_count > 0, F.get("sends.error", failure_count - 1)
        ).otherwise(F.col("last_error")),
        "last_reported_at": last_report["reported_at"],
        "last_report_id": last_report["report_id"],
    }
    was_retried = can_retry & F.isnotnull("sends")
    return (
        buffer.join(sends_df, "id", "left")
        .withColumn(
            "failures",
            F.least(
                first_success_position - 1, F.array_size("sends"), remaining_attempts
            ).try_cast("int"),
        )
        .withColumns(
            {
                name: F.when(was_retried, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("sends", "failures")
    )
