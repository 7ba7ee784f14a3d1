"""Risk signals not covered by the window rules, and data quality checks on the event feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import HIGH_VALUE_MRR, URGENT_SEVERITIES, round_metric
from churnlens.functions.times import (
    epoch_seconds,
    utc_literal,
    seconds_between,
    in_time_range,
)
from churnlens.operators.accounts import with_customer
from churnlens.operators.ordering import with_running_max
from churnlens.operators.rules import ALLOWED_LATENESS, filter_attributable_events
from churnlens.sources.scratch import materialize_with_stats

WEEK = timedelta(days=7)
SLA_HOURS = 24
LOGIN_DROP_PERCENT = 80

# Maximum number of rows from one arrival minute to sort in a single task.
MAX_MINUTE_ROWS = 50_000_000

# 2^15 buckets give the HyperLogLog sketch a standard error of about 0.6%.
_SKETCH_LOG_BUCKETS = 15


def is_critical_failure() -> Column:
    return F.expr("event_type = 'error' AND severity = 'critical'")


def is_sla_breach(sla_hours: int = SLA_HOURS) -> Column:
    return (
        (F.col("event_type") == "support_ticket")
        & F.col("severity").isin(*URGENT_SEVERITIES)
        & (F.col("open_hours") >= sla_hours)
    )


def critical_failures(events: DataFrame) -> DataFrame:
    """Return one incident per critical error, deduplicating redelivered events."""
    failures_df = filter_attributable_events(events).filter(is_critical_failure())
    deduplicated_df = failures_df.select(
        "event_id", "customer_id", "event_ts", "error_type"
    ).distinct()
    return deduplicated_df.withColumn("alert_type", F.lit("incident"))


def sla_breaches(events: DataFrame, sla_hours: int = SLA_HOURS) -> DataFrame:
    """Return deduplicated events for urgent tickets reported as open for at least ``sla_hours``."""
    columns = (
        "event_id",
        "customer_id",
        "ticket_id",
        "event_ts",
        "severity",
        "open_hours",
        "ticket_subject",
    )
    return (
        filter_attributable_events(events)
        .filter(is_sla_breach(sla_hours))
        .select(*columns)
        .distinct()
    )


def urgent_signals(
    events: DataFrame, customers: DataFrame, min_mrr: int = HIGH_VALUE_MRR
) -> DataFrame:
    """Return critical errors and SLA breaches enriched with the stored customer name and MRR. Supports streaming."""
    signal_type = F.when(is_critical_failure(), "critical_failure").when(
        is_sla_breach(), "sla_breach"
    )
    signals_df = events.select(
        "message_id", signal_type.alias("signal_type"), "customer_id", "event_ts"
    )
    enriched_df = with_customer(
        signals_df.filter("signal_type IS NOT NULL"), customers, "left"
    )
    return enriched_df.withColumn(
        "high_value", (F.col("mrr") >= min_mrr).eqNullSafe(True)
    )


def login_drops(
    events: DataFrame,
    as_of: datetime,
    min_drop_percent: int = LOGIN_DROP_PERCENT,
    period: timedelta = WEEK,
) -> DataFrame:
    """Return customers whose logins fell by at least ``min_drop_percent`` between the last two periods."""
    is_recent = F.col("event_ts") >= utc_literal(as_of - period)
    previous = F.col("previous_logins")
    recent = F.col("recent_logins")
    return (
        filter_attributable_events(events)
        .filter(
            (F.col("event_type") == "login")
            & in_time_range(F.col("event_ts"), as_of - 2 * period, as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(~is_recent).alias("previous_logins"),
            F.count_if(is_recent).alias("recent_logins"),
        )
        .filter(
            (previous > 0) & (100 * (previous - recent) >= min_drop_percent * previous)
        )
        .withColumn("drop_percent", round_metric(100 * (previous - recent) / previous))
    )


def inactive_customers(
    events: DataFrame, as_of: datetime, min_inactivity: timedelta = WEEK
) -> DataFrame:
    """Return previously active customers with no events for at least ``min_inactivity`` before ``as_of``."""
    inactive_seconds = seconds_between(F.col("last_seen"), utc_literal(as_of)).cast(
        "bigint"
    )
    return (
        filter_attributable_events(events)
        .filter(F.col("event_ts") < utc_literal(as_of))
        .groupBy("customer_id")
        .agg(F.max("event_ts").alias("last_seen"))
        .filter(F.col("last_seen") <= utc_literal(as_of - min_inactivity))
        .withColumn(
            "days_silent",
            (inactive_seconds / timedelta(days=1).total_seconds()).cast("int"),
        )
    )


def lateness_by_day(
    events: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    max_minute_rows: int = MAX_MINUTE_ROWS,
) -> DataFrame:
    """Measure how far events lag the maximum event time seen so far, per arrival day and event type.

    A per-minute summary holds the maximum event time of all earlier minutes, so events are shuffled once, by minute.
    Only skewed minutes with more than ``max_minute_rows`` rows need a distributed sort. Ties on arrival time are
    ordered by event time, so rows that arrive together never count as late relative to each other.
    """
    order_by = ["received_at", "event_ts"]
    minute = F.floor(epoch_seconds(F.col("received_at")) / 60).alias("minute")
    arrivals_df = events.filter("event_ts IS NOT NULL").select(
        minute, *order_by, "event_type"
    )
    preceding_window = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = F.max(F.max("event_ts")).over(preceding_window)
    is_skewed = F.count("*") > max_minute_rows
    minute_stats_df = materialize_with_stats(
        arrivals_df.groupBy("minute").agg(
            preceding_max.alias("carried"), is_skewed.alias("crowded")
        )
    )

    running_window = (
        Window.partitionBy("minute")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_max_df = arrivals_df.join(
        minute_stats_df.filter("NOT crowded"), "minute"
    ).withColumn("newest", F.max("event_ts").over(running_window))
    if not (skewed_minutes_df := minute_stats_df.filter("crowded")).isEmpty():
        # Safe to broadcast: at most one skewed minute per `max_minute_rows` events. The row id lets ties span partitions.
        skewed_events_df = arrivals_df.join(
            F.broadcast(skewed_minutes_df), "minute"
        ).withColumn("row", F.monotonically_increasing_id())
        non_skewed_df = running_max_df.join(
            F.broadcast(skewed_minutes_df.select("minute")), "minute", "left_anti"
        )
        running_max_df = non_skewed_df.union(
            with_running_max(
                skewed_events_df, [*order_by, "row"], "event_ts", "newest"
            ).drop("row")
        )
    lag = F.greatest("newest", "carried") - F.col("event_ts")
    return running_max_df.groupBy(
        F.col("received_at").cast("date").alias("received_date"), "event_type"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(lag > F.lit(allowed_lateness)).alias("late_events"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )


def error_reach(events: DataFrame) -> DataFrame:
    """Count errors and estimate the distinct customers affected, per day and error type."""
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_LOG_BUCKETS)
    return (
        filter_attributable_events(events)
        .filter("event_type = 'error'")
        .groupBy(F.col("event_ts").cast("date").alias("event_date"), "error_type")
        .agg(
            F.count("*").alias("error_events"),
            F.hll_sketch_estimate(sketch).alias("affected_customers"),
        )
    )
