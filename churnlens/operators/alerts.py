"""Create, close, rank and route alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import text
from churnlens.functions.scoring import (
    DEFAULT_BANDS,
    HIGH_VALUE_MRR,
    MILD_SEVERITIES,
    URGENT_SEVERITIES,
    SeverityBands,
    priority_score,
)
from churnlens.functions.times import utc_literal
from churnlens.operators.accounts import with_customer
from churnlens.operators.keys import with_new_ids
from churnlens.operators.ordering import rank_top_n, with_ordered_row_number

# Mild alerts get an automatic check-in; urgent ones get a recommendation that requires human approval.
PROACTIVE = "proactive"
REACTIVE = "reactive"
UNROUTED = "unrouted"
ROUTE_SEVERITIES = {PROACTIVE: MILD_SEVERITIES, REACTIVE: URGENT_SEVERITIES}

# Number of alerts shown on the dashboard, and number fetched per poll for each route.
FEED_SIZE = 100
POLL_SIZES = {PROACTIVE: 50, REACTIVE: 20}

_SNAPSHOT_COLUMN_MAP = {
    "customer_name": "seen_name",
    "mrr": "seen_mrr",
    "plan": "seen_plan",
}
_WINDOW_KEY = (
    "window_start",
    "alert_type",
    "customer_id",
    *_SNAPSHOT_COLUMN_MAP.values(),
)
_EVIDENCE_COLUMNS = (
    "event_count",
    "worst_severity",
    "max_severity",
    "error_types",
    "max_open_hours",
    "avg_features_used",
)


def alerts_from_requests(
    alerts: DataFrame, valid_requests: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    """Create an open alert for each request that is not already in ``alerts``."""
    new_requests = valid_requests.join(
        alerts.select("request_id"), "request_id", "left_anti"
    )
    new_alerts = with_new_ids(new_requests, ["request_id"], free_ids)
    return new_alerts.withColumns(
        {"status": F.lit("open"), "created_at": utc_literal(as_of)}
    )


def alerts_from_windows(
    alerts: DataFrame, flagged_windows: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    """Return the alerts to upsert for flagged windows: one per window, however often it is flagged.

    A new window opens an alert. An existing alert is updated only if its event count increased, and
    keeps its id, status and creation time, so a closed alert is never reopened.
    """
    return _assign_alert_ids(
        _find_new_or_updated_windows(alerts, flagged_windows), free_ids, as_of
    ).drop("stored")


def reconcile_alerts(
    alerts: DataFrame, recomputed_windows: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    """Return the alerts to upsert for recomputed windows, each with its ``repair`` type and ``previous_count``.

    Windows where ``is_due`` is true are ``added`` or ``updated`` as in `alerts_from_windows`. A window that gained
    events and no longer qualifies is ``withdrawn``: its alert is closed and otherwise left unchanged.
    """
    changed_windows = _find_new_or_updated_windows(alerts, recomputed_windows).filter(
        "is_due OR stored.status != 'closed'"
    )
    repair_type = (
        F.when(~F.col("is_due"), "withdrawn")
        .when(F.isnull("stored"), "added")
        .otherwise("updated")
    )
    changed_windows = changed_windows.withColumns(
        {"repair": repair_type, "previous_count": F.col("stored.event_count")}
    )
    withdrawn = alerts.join(
        changed_windows.filter("NOT is_due").select(
            "stored.id", "repair", "previous_count"
        ),
        "id",
    )
    closed = withdrawn.withColumns(
        {"status": F.lit("closed"), "updated_at": utc_literal(as_of)}
    )
    return closed.unionByName(
        _assign_alert_ids(changed_windows.filter("is_due"), free_ids, as_of),
        allowMissingColumns=True,
    )


def _find_new_or_updated_windows(
    alerts: DataFrame, flagged_windows: DataFrame
) -> DataFrame:
    """Return windows with no alert or with more events than their ``stored`` alert, using alert column names."""
    evidence = F.struct(
        *(name for name in _EVIDENCE_COLUMNS if name in flagged_windows.columns)
    )
    windows = flagged_windows.withColumn(
        "details", F.to_json(evidence, {"ignoreNullFields": "true"})
    )
    existing_alerts = alerts.filter("window_start IS NOT NULL").select(
        F.struct(*_WINDOW_KEY, "id", "status", "created_at", "event_count").alias(
            "stored"
        )
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in _WINDOW_KEY)
    )
    return (
        windows.withColumnsRenamed(_SNAPSHOT_COLUMN_MAP)
        .join(existing_alerts, join_condition, "left")
        .filter("stored IS NULL OR event_count > stored.event_count")
    )


def _assign_alert_ids(
    changed_windows: DataFrame, free_ids: range, as_of: datetime
) -> DataFrame:
    metadata_columns = {
        "id": F.coalesce("stored.id", "id"),
        "status": F.coalesce("stored.status", F.lit("open")),
        "created_at": F.coalesce("stored.created_at", utc_literal(as_of)),
        "updated_at": F.when(F.isnotnull("stored"), utc_literal(as_of)),
    }
    return with_new_ids(changed_windows, _WINDOW_KEY, free_ids).withColumns(
        metadata_columns
    )


def get_rule_alerts(alerts: DataFrame) -> DataFrame:
    """Return alerts raised by window rules, with the customer snapshot taken from their events."""
    return alerts.filter("window_start IS NOT NULL").withColumnsRenamed(
        {new: old for old, new in _SNAPSHOT_COLUMN_MAP.items()}
    )


def close_alerts(alerts: DataFrame, closures: DataFrame) -> DataFrame:
    """Return all alerts, closing those listed in ``closures`` (``id``, ``closed_at``) regardless of status."""
    latest_closures = closures.groupBy("id").agg(F.max("closed_at").alias("closed_at"))
    updates = {
        "status": F.when(F.isnotnull("closed_at"), "closed").otherwise(F.col("status")),
        "updated_at": F.coalesce("closed_at", "updated_at"),
    }
    return (
        alerts.join(latest_closures, "id", "left")
        .withColumns(updates)
        .drop("closed_at")
    )


def reclassify(alerts: DataFrame, bands: SeverityBands = DEFAULT_BANDS) -> DataFrame:
    """Recompute severity from the risk score, keeping the original as ``stored_severity`` with a ``changed`` flag."""
    return (
        alerts.withColumnRenamed("severity", "stored_severity")
        .withColumn("severity", bands.classify(F.col("risk_score")))
        .withColumn("changed", F.col("severity") != F.col("stored_severity"))
    )


def open_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter("status = 'open'")


def find_duplicate_alerts(pending_alerts: DataFrame) -> DataFrame:
    """Group same-day duplicates per customer from `get_alerts_awaiting_response` that would each trigger a response."""
    created_date = F.col("created_at").cast("date").alias("created_date")
    return (
        pending_alerts.filter(F.col("route") != UNROUTED)
        .groupBy(
            "customer_id",
            "alert_type",
            "severity",
            "risk_score",
            "details",
            created_date,
        )
        .agg(F.count("*").alias("alert_count"), F.min("id").alias("first_id"))
        .filter("alert_count > 1")
    )


def get_unhandled_alerts(alerts: DataFrame, interventions: DataFrame) -> DataFrame:
    """Return alerts that have no intervention of any status."""
    return alerts.join(
        interventions.selectExpr("alert_id AS id").distinct(), "id", "left_anti"
    )


def prioritize_alerts(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return open alerts for known customers, with current customer attributes and a ``priority_score``."""
    enriched_alerts = with_customer(open_alerts(alerts), customers)
    return enriched_alerts.withColumn(
        "priority_score", priority_score(F.col("risk_score"), F.col("mrr"))
    )


def _priority_order() -> list[Column]:
    return [F.desc_nulls_last("priority_score"), F.asc("id")]


def top_alerts(
    alerts: DataFrame, customers: DataFrame, limit: int = FEED_SIZE
) -> DataFrame:
    """Return the highest-priority open alerts with their ``priority_rank``."""
    return rank_top_n(
        prioritize_alerts(alerts, customers), _priority_order(), limit, "priority_rank"
    )


def filter_feed(
    feed: DataFrame, severities: Sequence[str] = (), alert_types: Sequence[str] = ()
) -> DataFrame:
    """Filter a feed by severity and alert type. An empty sequence disables that filter."""
    for column, allowed in (("severity", severities), ("alert_type", alert_types)):
        if allowed:
            feed = feed.filter(F.col(column).isin(*allowed))
    return feed


def route_for_severity(severity: Column) -> Column:
    return (
        F.when(severity.isin(*MILD_SEVERITIES), PROACTIVE)
        .when(severity.isin(*URGENT_SEVERITIES), REACTIVE)
        .otherwise(UNROUTED)
    )


def get_alerts_awaiting_response(
    alerts: DataFrame, customers: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Return unhandled open alerts for known customers, with their priority and ``route``."""
    return prioritize_alerts(
        get_unhandled_alerts(alerts, interventions), customers
    ).withColumn("route", route_for_severity(F.col("severity")))


def build_work_queues(
    pending_alerts: DataFrame, poll_sizes: Mapping[str, int] = POLL_SIZES
) -> DataFrame:
    """Return each pending alert's position in its route's queue and whether the next poll would fetch it."""
    projected = pending_alerts.select("id", "customer_id", "route", "priority_score")
    queued = with_ordered_row_number(
        projected, _priority_order(), "queue_position", restart_by=["route"]
    )
    return queued.withColumn(
        "in_next_poll",
        F.col("queue_position") <= text.map_with_default(F.col("route"), poll_sizes, 0),
    )


def filter_by_route(
    ranked_alerts: DataFrame, route: str, limit: int | None = None
) -> DataFrame:
    """Return a route's alerts, optionally only the top ``limit`` by priority.

    Passing all pending alerts fills the limit whenever enough exist. Passing ``top_alerts`` may not,
    because handled alerts and those for the other route count toward the feed size.
    """
    route_alerts = ranked_alerts.filter(
        F.col("severity").isin(*ROUTE_SEVERITIES[route])
    )
    return (
        route_alerts
        if limit is None
        else route_alerts.orderBy(*_priority_order()).limit(limit)
    )


def find_escalations(
    alerts: DataFrame, customers: DataFrame, min_mrr: Decimal | int = HIGH_VALUE_MRR
) -> DataFrame:
    """Return open alerts that need human review, with the ``reason``: ``severity``, account ``value`` or ``both``."""
    is_urgent = F.col("severity").isin(*URGENT_SEVERITIES)
    is_high_value = F.col("mrr") >= min_mrr
    reason = (
        F.when(is_urgent & is_high_value, "both")
        .when(is_urgent, "severity")
        .otherwise("value")
    )
    return (
        with_customer(open_alerts(alerts), customers)
        .filter(is_urgent | is_high_value)
        .withColumn("reason", reason)
    )


def with_labels(enriched_alerts: DataFrame) -> DataFrame:
    """Add display labels to alerts already enriched with the customer's MRR and plan."""
    labels = {
        "marker": text.severity_marker(F.col("severity")),
        "severity_label": F.upper("severity"),
        "type_label": text.type_label(F.col("alert_type")),
        "mrr_label": text.money_label(F.col("mrr")),
        "plan_label": text.title_case(F.col("plan")),
        "risk_label": text.format_template("{risk_score}/100"),
    }
    return enriched_alerts.withColumns(labels)
