"""Queries for alert creation, ranking and routing, and for the alert dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.scoring import (
    DEFAULT_BANDS,
    HIGH_VALUE_MRR,
    URGENT_SEVERITIES,
    SeverityBands,
)
from churnlens.operators import alerts, exposure
from churnlens.operators.rules import ALL_RULES
from churnlens.plans.alerts import create_alerts, validate_alert_requests
from churnlens.plans.dashboard import refresh_dashboard
from churnlens.plans.reviews import close_resolved_alerts
from churnlens.queries import SNAPSHOT_TIME
from churnlens.sources.files import read_table, read_tables
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERT_REQUESTS,
    ALERTS,
    CUSTOMERS,
    SUMMARY_METRICS,
    INTERVENTIONS,
    REJECTED_ALERT_REQUESTS,
    REVIEW_ACTIONS,
    TOP_ALERTS,
    VALID_ALERT_REQUESTS,
)

RULE_TYPES = tuple(rule.alert_type for rule in ALL_RULES)
ENRICHED_COLUMNS = tuple(name for name in TOP_ALERTS.columns if name != "priority_rank")


def alert_request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert request with defaults applied and any constraint violations."""
    store = Store.trial(spark, data_dir)
    validate_alert_requests(store, store.read(ALERT_REQUESTS))
    valid_df = store.read(VALID_ALERT_REQUESTS).withColumn("reasons", F.lit(""))
    results_df = valid_df.unionByName(store.read(REJECTED_ALERT_REQUESTS))
    return results_df.selectExpr(
        "request_id", "severity", "risk_score", "reasons = '' AS is_valid", "reasons"
    )


ALERT_REQUEST_VALIDATION_SQL = """
SELECT request_id, coalesce(severity, 'low') AS severity, coalesce(risk_score, 0) AS risk_score,
       reasons = '' AS is_valid, reasons
FROM (
    SELECT DISTINCT *, concat_ws(',',
        if(customer_id IS NULL, 'customer_missing', NULL),
        if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers), 'customer_unknown', NULL),
        if(alert_type IS NULL, 'type_missing', NULL), if(length(alert_type) > 30, 'type_too_long', NULL),
        if(length(severity) > 20, 'severity_too_long', NULL),
        if(risk_score NOT BETWEEN 0 AND 100, 'score_out_of_range', NULL),
        if(NOT json_valid(details), 'details_not_json', NULL)) AS reasons
    FROM alert_requests
)
"""


def alert_create(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create open alerts from the valid requests and return them with their assigned ids."""
    store = Store.trial(spark, data_dir)
    create_alerts(store, store.read(ALERT_REQUESTS), as_of)
    value_columns = (
        "customer_id",
        "alert_type",
        "severity",
        "risk_score",
        "details",
        "status",
        "created_at",
    )
    return (
        store.read(ALERTS)
        .filter("request_id IS NOT NULL")
        .select("request_id", "id", *value_columns)
    )


def alert_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the alerts marked as resolved and return all alerts."""
    store = Store.trial(spark, data_dir)
    close_resolved_alerts(store, store.read(REVIEW_ACTIONS))
    return store.read(ALERTS).select(
        "id", "customer_id", "status", "created_at", "updated_at"
    )


ALERTS_AFTER_RESOLUTIONS_SQL = """
SELECT id, customer_id, if(resolved_at IS NULL, status, 'closed') AS status, created_at,
       coalesce(resolved_at, updated_at) AS updated_at
FROM alerts LEFT JOIN (
    SELECT alert_id AS id, max(acted_at) AS resolved_at FROM review_actions WHERE kind = 'resolve' GROUP BY ALL
) USING (id)
"""


def alert_severity_reclassify(
    spark: SparkSession, data_dir: str, bands: SeverityBands = DEFAULT_BANDS
) -> DataFrame:
    """Recompute each alert's severity from its risk score using ``bands``, and flag the changes."""
    reclassified_df = alerts.reclassify(read_table(spark, data_dir, ALERTS), bands)
    return reclassified_df.select(
        "id", "risk_score", "stored_severity", "severity", "changed"
    )


RECLASSIFIED_ALERTS_SQL = """
SELECT id, risk_score, a.severity AS stored_severity, band AS severity, band != a.severity AS changed
FROM (
    SELECT *, CASE WHEN risk_score < 40 THEN 'low' WHEN risk_score < 75 THEN 'medium'
                   WHEN risk_score < 90 THEN 'high' ELSE 'critical' END AS band
    FROM alerts
) a
"""


def open_alerts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts enriched with a priority score and the customer's current name, MRR and plan."""
    return alerts.prioritize_alerts(
        *read_tables(spark, data_dir, ALERTS, CUSTOMERS)
    ).select(*ENRICHED_COLUMNS)


ENRICHED_ALERTS_SQL = """
SELECT alerts.id, customer_id, name AS customer_name, mrr, plan, alert_type, severity, risk_score, details, status,
       alerts.created_at, round(risk_score * ln(if(mrr > -1, mrr + 1, NULL)), 6) AS priority_score
FROM alerts JOIN customers ON customers.id = customer_id WHERE status = 'open'
"""


def open_alerts_ranked(
    spark: SparkSession, data_dir: str, limit: int = alerts.FEED_SIZE
) -> DataFrame:
    """Return the top ``limit`` open alerts by priority."""
    return alerts.top_alerts(
        *read_tables(spark, data_dir, ALERTS, CUSTOMERS), limit
    ).select(*TOP_ALERTS.columns)


TOP_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY priority_score DESC NULLS LAST, id)::INT AS priority_rank, *
FROM ({ENRICHED_ALERTS_SQL}) QUALIFY priority_rank <= 100
"""


def alert_feed_filter(
    spark: SparkSession,
    data_dir: str,
    severities: Sequence[str] = URGENT_SEVERITIES,
    alert_types: Sequence[str] = RULE_TYPES,
) -> DataFrame:
    """Return the dashboard feed: take the top 100 alerts, then filter by severity and type."""
    feed_df = alerts.filter_feed(
        open_alerts_ranked(spark, data_dir), severities, alert_types
    )
    detail_columns = (
        "customer_name",
        "mrr",
        "alert_type",
        "severity",
        "risk_score",
        "priority_score",
    )
    return feed_df.select("id", "priority_rank", *detail_columns)


FILTERED_FEED_SQL = f"""
SELECT id, priority_rank, customer_name, mrr, alert_type, severity, risk_score, priority_score FROM ({TOP_ALERTS_SQL})
WHERE severity IN ('high', 'critical') AND alert_type IN ('incident', 'support', 'silent_churn')
"""


def alert_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open alert's display labels for dashboards and exports."""
    labelled_df = alerts.with_labels(open_alerts_enriched(spark, data_dir))
    return labelled_df.select(
        "id",
        "marker",
        "severity_label",
        "type_label",
        "mrr_label",
        "plan_label",
        "risk_label",
    )


ALERT_LABELS_SQL = rf"""
SELECT id, CASE severity WHEN 'critical' THEN 'red' WHEN 'high' THEN 'orange' WHEN 'medium' THEN 'yellow'
                         WHEN 'low' THEN 'green' ELSE 'white' END AS marker,
       upper(severity) AS severity_label,
       CASE alert_type WHEN 'silent_churn' THEN 'Silent Churn' WHEN 'incident' THEN 'Incident'
                       WHEN 'support' THEN 'Support Tickets' ELSE alert_type END AS type_label,
       printf('$%,.2f', mrr::DOUBLE) AS mrr_label,
       coalesce(array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(plan, '\pL+|\PL+')], ''), '') AS plan_label,
       risk_score || '/100' AS risk_label
FROM ({ENRICHED_ALERTS_SQL})
"""


def _read_unprocessed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.get_alerts_awaiting_response(
        *read_tables(spark, data_dir, ALERTS, CUSTOMERS, INTERVENTIONS)
    )


def unprocessed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts that have no intervention yet, with their route."""
    return _read_unprocessed_alerts(spark, data_dir).select(*ENRICHED_COLUMNS, "route")


UNPROCESSED_ALERTS_SQL = f"""
SELECT *, CASE WHEN severity IN ('low', 'medium') THEN 'proactive'
               WHEN severity IN ('high', 'critical') THEN 'reactive' ELSE 'unrouted' END AS route
FROM ({ENRICHED_ALERTS_SQL}) WHERE id NOT IN (SELECT alert_id FROM interventions)
"""


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split unprocessed alerts into automated and manual work queues, each ranked by priority."""
    return alerts.build_work_queues(
        _read_unprocessed_alerts(spark, data_dir)
    ).withColumnRenamed("id", "alert_id")


WORK_QUEUES_SQL = f"""
SELECT id AS alert_id, customer_id, route, priority_score,
       row_number() OVER (PARTITION BY route ORDER BY priority_score DESC NULLS LAST, id) AS queue_position,
       queue_position <= CASE route WHEN 'proactive' THEN 50 WHEN 'reactive' THEN 20 ELSE 0 END AS in_next_poll
FROM ({UNPROCESSED_ALERTS_SQL})
"""


def _get_next_poll_batch(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    return alerts.filter_by_route(
        unprocessed_alerts(spark, data_dir), route, alerts.POLL_SIZES[route]
    )


def route_proactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 unprocessed low- or medium-severity alerts by priority."""
    return _get_next_poll_batch(spark, data_dir, alerts.PROACTIVE)


NEXT_PROACTIVE_ALERTS_SQL = f"""
FROM ({UNPROCESSED_ALERTS_SQL}) WHERE route = 'proactive' ORDER BY priority_score DESC NULLS LAST, id LIMIT 50
"""


def route_reactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unprocessed high- or critical-severity alerts by priority."""
    return _get_next_poll_batch(spark, data_dir, alerts.REACTIVE)


NEXT_REACTIVE_ALERTS_SQL = f"""
FROM ({UNPROCESSED_ALERTS_SQL}) WHERE route = 'reactive' ORDER BY priority_score DESC NULLS LAST, id LIMIT 20
"""


def duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate unprocessed alerts with different ids, each of which would trigger a customer message."""
    return alerts.find_duplicate_alerts(_read_unprocessed_alerts(spark, data_dir))


DUPLICATE_ALERTS_SQL = f"""
SELECT customer_id, alert_type, severity, risk_score, details, created_at::DATE AS created_date,
       count(*) AS alert_count, min(id) AS first_id
FROM ({UNPROCESSED_ALERTS_SQL}) WHERE route != 'unrouted' GROUP BY ALL HAVING alert_count > 1
"""


def high_value_escalation(
    spark: SparkSession, data_dir: str, min_mrr: int = HIGH_VALUE_MRR
) -> DataFrame:
    """Return open alerts that need manual handling because they are severe or belong to a high-value account."""
    escalations_df = alerts.find_escalations(
        *read_tables(spark, data_dir, ALERTS, CUSTOMERS), min_mrr
    )
    return escalations_df.selectExpr(
        "id AS alert_id", "customer_id", "mrr", "severity", "reason"
    )


ESCALATIONS_SQL = f"""
SELECT id AS alert_id, customer_id, mrr, severity,
       CASE WHEN mrr < 3000 THEN 'severity' WHEN severity IN ('high', 'critical') THEN 'both' ELSE 'value' END AS reason
FROM ({ENRICHED_ALERTS_SQL}) WHERE mrr >= 3000 OR severity IN ('high', 'critical')
"""


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of open alert counts: total, by severity and by type."""
    return exposure.open_alert_counts(read_table(spark, data_dir, ALERTS))


OPEN_ALERT_COUNTS_SQL = """
SELECT count(*) AS total_open_alerts,
       count(if(severity = 'critical', 1, NULL)) AS critical_alerts,
       count(if(severity = 'high', 1, NULL)) AS high_alerts,
       count(if(severity = 'medium', 1, NULL)) AS medium_alerts, count(if(severity = 'low', 1, NULL)) AS low_alerts,
       count(if(alert_type = 'silent_churn', 1, NULL)) AS silent_churn,
       count(if(alert_type = 'incident', 1, NULL)) AS incidents,
       count(if(alert_type = 'support', 1, NULL)) AS support_tickets
FROM alerts WHERE status = 'open'
"""


def mrr_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MRR of customers with an open alert as a single row, summed over distinct amounts and over customers."""
    return exposure.revenue_at_risk(*read_tables(spark, data_dir, CUSTOMERS, ALERTS))


REVENUE_AT_RISK_SQL = """
SELECT coalesce(sum(DISTINCT mrr), 0)::DECIMAL(20, 2) AS mrr_at_risk,
       coalesce(sum(mrr), 0)::DECIMAL(20, 2) AS mrr_at_risk_by_customer
FROM customers WHERE id IN (SELECT customer_id FROM alerts WHERE status = 'open')
"""


def pending_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of interventions pending review."""
    return exposure.pending_review_count(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS, CUSTOMERS)
    )


PENDING_REVIEW_COUNT_SQL = """
SELECT count(*) AS pending_reviews FROM interventions
WHERE status = 'pending' AND alert_id IN (SELECT id FROM alerts WHERE customer_id IN (SELECT id FROM customers))
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return the summary metrics published alongside the top alerts and review queue."""
    return refresh_dashboard(Store.trial(spark, data_dir)).read(SUMMARY_METRICS)


DASHBOARD_METRICS_SQL = f"""
FROM ({OPEN_ALERT_COUNTS_SQL}) POSITIONAL JOIN ({REVENUE_AT_RISK_SQL}) POSITIONAL JOIN ({PENDING_REVIEW_COUNT_SQL})
"""


def mrr_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue at risk by plan and industry, with subtotals."""
    return exposure.revenue_at_risk_by_segment(
        *read_tables(spark, data_dir, CUSTOMERS, ALERTS)
    )


REVENUE_BY_SEGMENT_SQL = """
SELECT CASE grouping(plan, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'plan' ELSE 'total' END AS segment_level,
       plan, industry, count(*) AS customer_count, coalesce(sum(mrr), 0)::DECIMAL(20, 2) AS total_mrr,
       count(exposed) AS customers_at_risk, coalesce(sum(DISTINCT exposed), 0)::DECIMAL(20, 2) AS mrr_at_risk,
       coalesce(sum(exposed), 0)::DECIMAL(20, 2) AS mrr_at_risk_by_customer
FROM (SELECT *, if(id IN (SELECT customer_id FROM alerts WHERE status = 'open'), mrr, NULL) AS exposed FROM customers)
GROUP BY ROLLUP (plan, industry)
"""
