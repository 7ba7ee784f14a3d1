"""Queries for intervention reviews and outcome metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.text import confidence_or_default, extract_confidence
from churnlens.operators import interventions, outcomes
from churnlens.plans import reviews
from churnlens.plans.alerts import escalate_unanswered
from churnlens.queries import SNAPSHOT_TIME, SNAPSHOT_TIME_SQL
from churnlens.queries.alerts import ALERTS_AFTER_RESOLUTIONS_SQL
from churnlens.sources.files import read_table, read_tables
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMERS,
    INTERVENTION_REQUESTS,
    INTERVENTIONS,
    REVIEW_ACTIONS,
    REVIEW_QUEUE,
)

DECISION_COLUMNS = (
    "id",
    "alert_id",
    "status",
    "approved_by",
    "approved_at",
    "outcome",
    "outcome_at",
)

ENRICHED_INTERVENTIONS_SQL = """
SELECT interventions.*, customer_id, alert_type, severity, risk_score, alerts.created_at AS alert_created_at,
       name AS customer_name, mrr, plan
FROM interventions JOIN alerts ON alerts.id = alert_id JOIN customers ON customers.id = customer_id
"""

# Applies the review actions in a relation named `chosen` to the interventions sequentially.
INTERVENTIONS_AFTER_ACTIONS_SQL = """
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY acted_at, action_id) AS step
    FROM (SELECT DISTINCT * FROM chosen)
), states AS (
    SELECT 0::BIGINT AS step, id, alert_id, status, action, approved_by, approved_at, outcome, outcome_at,
           false AS was_edited
    FROM interventions
    UNION ALL
    SELECT a.step, s.id, s.alert_id,
           CASE kind WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' ELSE s.status END,
           if(kind = 'edit' AND s.status = 'pending', coalesce(edited_text, s.action), s.action),
           if(kind = 'approve', coalesce(actor, 'dashboard_user'), s.approved_by),
           if(kind = 'approve', acted_at, s.approved_at),
           CASE kind WHEN 'reject' THEN 'rejected' WHEN 'outcome' THEN a.outcome ELSE s.outcome END,
           if(kind IN ('reject', 'outcome'), acted_at, s.outcome_at),
           s.was_edited OR (kind = 'edit' AND s.status = 'pending' AND edited_text IS NOT NULL)
    FROM states s JOIN steps a ON a.intervention_id = s.id AND a.step = s.step + 1
)
FROM states QUALIFY step = max(step) OVER (PARTITION BY id)
"""


def intervention_create(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create pending interventions from valid user and tool requests, and return them with their generated ids."""
    store = Store.trial(spark, data_dir)
    reviews.create_interventions(store, store.read(INTERVENTION_REQUESTS), as_of)
    proposal = ("alert_id", "action", "ai_reasoning", "approved_by")
    state = ("status", "outcome", "approved_at", "outcome_at", "created_at")
    return (
        store.read(INTERVENTIONS)
        .filter("request_id IS NOT NULL")
        .select("request_id", "id", *proposal, *state)
    )


# Omits the generated id column.
REQUESTED_INTERVENTIONS_SQL = f"""
SELECT DISTINCT request_id, alert_id, action, ai_reasoning, coalesce(approved_by, 'auto') AS approved_by,
       'pending' AS status, NULL::VARCHAR AS outcome, NULL::TIMESTAMP AS approved_at, NULL::TIMESTAMP AS outcome_at,
       {SNAPSHOT_TIME_SQL} AS created_at
FROM intervention_requests r
WHERE alert_id IN (SELECT id FROM alerts) AND action IS NOT NULL AND length(coalesce(r.approved_by, '')) <= 50
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending interventions, newest first, with alert and customer details and a reasoning preview."""
    queue = interventions.review_queue(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS, CUSTOMERS)
    )
    return queue.select(*REVIEW_QUEUE.columns)


REVIEW_QUEUE_SQL = f"""
SELECT id, row_number() OVER (ORDER BY created_at DESC, id) AS queue_position, alert_id, action, ai_reasoning,
       approved_by, status, outcome, approved_at, outcome_at, created_at, alert_type, severity, risk_score,
       customer_name, mrr, concat(left(ai_reasoning, 500), '...') AS reasoning_preview
FROM ({ENRICHED_INTERVENTIONS_SQL}) WHERE status = 'pending'
"""


def review_decisions_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply approvals, rejections and resolutions, and return all interventions with their alert status."""
    store = Store.trial(spark, data_dir)
    reviews.apply_review_decisions(store, store.read(REVIEW_ACTIONS))
    alert_status = store.read(ALERTS).selectExpr(
        "id AS alert_id", "status AS alert_status"
    )
    return (
        store.read(INTERVENTIONS)
        .join(alert_status, "alert_id", "left")
        .select(*DECISION_COLUMNS, "alert_status")
    )


DECIDED_INTERVENTIONS_SQL = f"""
WITH chosen AS (FROM review_actions WHERE kind IN ('approve', 'reject'))
SELECT i.id, alert_id, i.status, approved_by, approved_at, outcome, outcome_at, a.status AS alert_status
FROM ({INTERVENTIONS_AFTER_ACTIONS_SQL}) i LEFT JOIN ({ALERTS_AFTER_RESOLUTIONS_SQL}) a ON a.id = alert_id
"""


def intervention_outcome_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record retention outcomes and return all interventions."""
    store = Store.trial(spark, data_dir)
    reviews.record_decisions(store, store.read(REVIEW_ACTIONS), kinds=("outcome",))
    return store.read(INTERVENTIONS).select(
        "id", "alert_id", "status", "outcome", "outcome_at"
    )


RECORDED_OUTCOMES_SQL = f"""
WITH chosen AS (FROM review_actions WHERE kind = 'outcome')
SELECT id, alert_id, status, outcome, outcome_at FROM ({INTERVENTIONS_AFTER_ACTIONS_SQL})
"""


def intervention_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edits to drafts that are pending approval and return all interventions."""
    store = Store.trial(spark, data_dir)
    reviews.save_edits(store, store.read(REVIEW_ACTIONS))
    return store.read(INTERVENTIONS).selectExpr(
        "id", "status", "action", "edited_at IS NOT NULL AS was_edited"
    )


EDITED_INTERVENTIONS_SQL = f"""
WITH chosen AS (FROM review_actions WHERE kind = 'edit')
SELECT id, status, action, was_edited FROM ({INTERVENTIONS_AFTER_ACTIONS_SQL})
"""

HISTORY_COLUMNS = (
    *("id", "alert_id", "customer_id", "customer_name", "mrr", "plan"),
    *("alert_type", "severity", "risk_score", "alert_created_at"),
    *(
        "action",
        "approved_by",
        "status",
        "outcome",
        "created_at",
        "approved_at",
        "outcome_at",
    ),
)


def intervention_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intervention with its alert, customer, decision and outcome."""
    history = interventions.build_intervention_history(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS, CUSTOMERS)
    )
    return history.select(*HISTORY_COLUMNS)


INTERVENTION_HISTORY_SQL = (
    f"SELECT {', '.join(HISTORY_COLUMNS)} FROM ({ENRICHED_INTERVENTIONS_SQL})"
)


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate over retained and churned outcomes, and its month-over-month change."""
    return outcomes.monthly_retention(read_table(spark, data_dir, INTERVENTIONS))


MONTHLY_RETENTION_SQL = """
WITH months AS (
    SELECT date_trunc('month', outcome_at) AS first_day, count(*) FILTER (outcome = 'retained') AS retained,
           count(*) FILTER (outcome = 'churned') AS churned, retained / count(*) AS rate
    FROM interventions WHERE outcome IN ('retained', 'churned') AND outcome_at IS NOT NULL GROUP BY first_day
)
SELECT strftime(m.first_day, '%Y-%m') AS outcome_month, m.retained, m.churned, round(m.rate, 6) AS retention_rate,
       round(m.rate - p.rate, 6) AS rate_change
FROM months m LEFT JOIN months p ON p.first_day + INTERVAL 1 MONTH = m.first_day
"""


def response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean hours from alert to approval, and its month-over-month change."""
    return outcomes.monthly_response_time(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS)
    )


MONTHLY_RESPONSE_TIME_SQL = """
WITH months AS (
    SELECT date_trunc('month', approved_at) AS first_day, count(*) AS approvals,
           avg(epoch_us(approved_at) - epoch_us(alerts.created_at)) / 3600e6 AS mean_wait
    FROM interventions JOIN alerts ON alerts.id = alert_id WHERE approved_at >= alerts.created_at GROUP BY first_day
)
SELECT strftime(m.first_day, '%Y-%m') AS approval_month, m.approvals, round(m.mean_wait, 6) AS avg_hours,
       round(m.mean_wait - p.mean_wait, 6) AS hours_change
FROM months m LEFT JOIN months p ON p.first_day + INTERVAL 1 MONTH = m.first_day
"""


def response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of manual approval wait time, to check whether high-value accounts are prioritised."""
    return outcomes.manual_approval_wait_quantiles(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS, CUSTOMERS)
    )


def mrr_protected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the MRR of customers retained by interventions, per outcome month."""
    return outcomes.monthly_protected_revenue(
        *read_tables(spark, data_dir, INTERVENTIONS, ALERTS, CUSTOMERS)
    )


PROTECTED_REVENUE_SQL = f"""
SELECT outcome_month, count(*) AS customers_retained, sum(mrr)::DECIMAL(20, 2) AS mrr_protected
FROM (
    SELECT DISTINCT strftime(outcome_at, '%Y-%m') AS outcome_month, customer_id, mrr
    FROM ({ENRICHED_INTERVENTIONS_SQL}) WHERE outcome = 'retained' AND outcome_at IS NOT NULL
) GROUP BY ALL
"""


def alert_handling_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts at each funnel stage (handled, approved, retained) by month and alert type."""
    return outcomes.handling_funnel(
        *read_tables(spark, data_dir, ALERTS, INTERVENTIONS)
    )


HANDLING_FUNNEL_SQL = """
SELECT strftime(a.created_at, '%Y-%m') AS alert_month, alert_type, count(DISTINCT a.id) AS alert_count,
       count(DISTINCT alert_id) AS handled, count(DISTINCT alert_id) FILTER (approved_by = 'auto') AS automatic,
       count(DISTINCT alert_id) FILTER (i.status IN ('approved', 'sent')) AS approved,
       count(DISTINCT alert_id) FILTER (outcome = 'retained') AS retained,
       round(automatic / nullif(handled, 0), 6) AS automatic_share
FROM alerts a LEFT JOIN interventions i ON alert_id = a.id GROUP BY alert_month, alert_type
"""

STATED_CONFIDENCE_SQL = r"""
SELECT *, try_cast(regexp_extract(action, '(?i)confidence[:[:space:]]+([0-9]+)', 1) AS DOUBLE) AS stated
FROM interventions
"""


def confidence_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the confidence score from each stored draft, falling back to the default."""
    drafts = read_table(spark, data_dir, INTERVENTIONS).withColumn(
        "stated", extract_confidence(F.col("action"))
    )
    return drafts.select(
        F.col("id").alias("intervention_id"),
        confidence_or_default(F.col("stated")).alias("confidence"),
        F.isnotnull("stated").alias("confidence_found"),
    )


DRAFT_CONFIDENCE_SQL = f"""
SELECT id AS intervention_id, coalesce(stated / 100, 0.75) AS confidence, stated IS NOT NULL AS confidence_found
FROM ({STATED_CONFIDENCE_SQL})
"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the confidence stated in drafts with the observed retention rate, per confidence band."""
    return outcomes.compute_calibration(read_table(spark, data_dir, INTERVENTIONS))


CONFIDENCE_CALIBRATION_SQL = f"""
SELECT least(stated::INT // 10, 9) * 10 AS band_start, count(*) AS case_count,
       count(*) FILTER (outcome = 'retained') AS retained, round(avg(stated) / 100, 6) AS mean_confidence,
       round(retained / case_count, 6) AS retention_rate
FROM ({STATED_CONFIDENCE_SQL}) WHERE outcome IN ('retained', 'churned') AND stated <= 100 GROUP BY band_start
"""


def unanswered_outreach_escalation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add high-severity alerts for customers who ignored automated outreach, hit an error and stopped logging in."""
    store = Store.trial(spark, data_dir)
    new_alerts = escalate_unanswered(store, store.read(CUSTOMER_EVENTS), as_of)
    evidence_columns = ("intervention_id", "alert_type", "errors_since", "last_login")
    return new_alerts.select(
        "customer_id",
        "id",
        *evidence_columns,
        "severity",
        "risk_score",
        "status",
        "created_at",
    )


# Omits the generated id column.
UNANSWERED_OUTREACH_SQL = f"""
WITH outreach AS (
    FROM ({ENRICHED_INTERVENTIONS_SQL})
    WHERE approved_by = 'auto' AND created_at < {SNAPSHOT_TIME_SQL} AND severity IN ('low', 'medium')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT customer_id, id AS intervention_id, alert_type, errors_since, last_login, 'high' AS severity, 75 AS risk_score,
       'open' AS status, {SNAPSHOT_TIME_SQL} AS created_at
FROM outreach o, LATERAL (
    SELECT count(*) FILTER (event_type = 'error' AND event_ts > o.created_at) AS errors_since,
           max(event_ts) FILTER (event_type = 'login') AS last_login
    FROM customer_events e WHERE e.customer_id = o.customer_id AND event_ts < {SNAPSHOT_TIME_SQL}
)
WHERE coalesce(outcome, 'no_response') = 'no_response' AND errors_since > 0
  AND coalesce(last_login < {SNAPSHOT_TIME_SQL} - INTERVAL 36 HOURS, true)
  AND NOT EXISTS (FROM alerts a WHERE a.customer_id = o.customer_id AND a.severity IN ('high', 'critical')
                                  AND a.created_at > o.created_at)
"""


def intervention_reengagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-engagement by comparing logins in the two weeks before and after each intervention's approval."""
    store = Store.trial(spark, data_dir)
    return reviews.measure_reengagement(store, store.read(CUSTOMER_EVENTS))


REENGAGEMENT_SQL = """
WITH logins AS (
    SELECT customer_id, event_ts FROM customer_events WHERE event_type = 'login' AND customer_id IS NOT NULL
), cases AS (
    SELECT i.id AS intervention_id, a.customer_id, alert_type, approved_at,
           approved_at <= a.created_at + INTERVAL 24 HOURS AS within_24h,
           count(*) FILTER (event_ts < approved_at) AS logins_before,
           count(*) FILTER (event_ts >= approved_at) AS logins_after,
           min(event_ts) FILTER (event_ts >= approved_at) AS first_login_at
    FROM interventions i JOIN alerts a ON a.id = alert_id
    LEFT JOIN logins l ON l.customer_id = a.customer_id
         AND event_ts >= approved_at - INTERVAL 14 DAYS AND event_ts < approved_at + INTERVAL 14 DAYS
    WHERE i.status IN ('approved', 'sent') AND approved_at IS NOT NULL GROUP BY ALL
)
SELECT cases.*, CASE WHEN oldest <= approved_at - INTERVAL 14 DAYS AND newest >= approved_at + INTERVAL 14 DAYS
                     THEN logins_after > logins_before END AS reengaged
FROM cases, (SELECT min(event_ts) AS oldest, max(event_ts) AS newest FROM logins)
"""
