"""Queries that detect at-risk customers from event history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import detection, exposure, signals
from churnlens.operators.accounts import with_customer
from churnlens.operators.alerts import get_rule_alerts
from churnlens.operators.messages import events_mentioning
from churnlens.operators.rules import (
    ACCOUNT_COLUMNS,
    ALL_RULES,
    INCIDENT,
    SILENT_CHURN,
    SUPPORT,
)
from churnlens.plans.alerts import backfill_alerts
from churnlens.queries import SNAPSHOT_TIME, SNAPSHOT_TIME_SQL
from churnlens.queries.delivery import DECODED_PAYLOADS_SQL
from churnlens.sources.files import read_table
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMERS,
    EVENT_BUFFER,
    EVENT_MESSAGES,
)

ACCOUNT_WINDOW_COLUMNS = (*ACCOUNT_COLUMNS, "window_start", "window_end")
ACCOUNT_WINDOW_SQL = ", ".join(ACCOUNT_WINDOW_COLUMNS)

# The next three queries read a relation named `source` and explode each event into every sliding window containing it.
EVENTS_IN_WINDOWS_SQL = """
SELECT *, window_start + to_seconds(slide * slides) AS window_end
FROM (
    SELECT *, TIMESTAMP '1970-01-01'
              + to_seconds((floor(epoch_us(event_ts) / 1e6 / slide)::BIGINT - unnest(range(slides))) * slide)
              AS window_start
    FROM source JOIN (
        VALUES ('incident', 'error', 600, 6), ('support', 'support_ticket', 3600, 24),
               ('silent_churn', 'login', 86400, 7)
    ) rules(alert_type, event_type, slide, slides) USING (event_type)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
)
"""
WINDOW_TOTALS_SQL = f"""
SELECT alert_type, {ACCOUNT_WINDOW_SQL}, count(*) AS event_count, max(open_hours) AS max_open_hours,
       round(avg(features_used), 6) AS avg_features_used, max(severity) AS max_severity,
       arg_max(severity, list_position(['low', 'medium', 'high', 'critical'], severity)) AS worst_severity,
       coalesce(string_agg(DISTINCT error_type, ',' ORDER BY error_type), '') AS error_types
FROM ({EVENTS_IN_WINDOWS_SQL}) GROUP BY ALL
"""
FLAGGED_WINDOWS_SQL = f"""
SELECT *, least(100, CASE alert_type WHEN 'incident' THEN 12 * event_count
                                     WHEN 'support' THEN 20 * event_count + if(max_open_hours > 24, 20, 0)
                                     ELSE 100 - 5 * event_count END)::INT AS risk_score,
       CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 75 THEN 'high' ELSE 'medium' END AS severity
FROM ({WINDOW_TOTALS_SQL})
WHERE CASE alert_type WHEN 'incident' THEN event_count >= 5 WHEN 'support' THEN event_count >= 3
                      ELSE event_count <= 3 END
"""
FLAGGED_HISTORY_SQL = f"WITH source AS (FROM customer_events) {FLAGGED_WINDOWS_SQL}"
FLAGGED_KNOWN_CUSTOMERS_SQL = (
    f"FROM ({FLAGGED_HISTORY_SQL}) WHERE customer_id IN (SELECT id FROM customers)"
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_EVENTS)


def incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with five or more errors in a one-hour sliding window, with risk score and error details."""
    return detection.flag_windows(_read_events(spark, data_dir), [INCIDENT]).select(
        *ACCOUNT_WINDOW_COLUMNS,
        F.col("event_count").alias("error_count"),
        *("risk_score", "severity", "max_severity", "worst_severity"),
        F.array_join("error_types", ",").alias("error_types"),
    )


INCIDENT_ALERTS_SQL = f"""
SELECT {ACCOUNT_WINDOW_SQL}, event_count AS error_count, risk_score, severity, max_severity, worst_severity, error_types
FROM ({FLAGGED_HISTORY_SQL}) WHERE alert_type = 'incident'
"""


def support_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with three or more support tickets in a one-day sliding window, with risk score and details."""
    return detection.flag_windows(_read_events(spark, data_dir), [SUPPORT]).select(
        *ACCOUNT_WINDOW_COLUMNS,
        F.col("event_count").alias("ticket_count"),
        *("max_open_hours", "risk_score", "severity", "max_severity", "worst_severity"),
    )


SUPPORT_ALERTS_SQL = f"""
SELECT {ACCOUNT_WINDOW_SQL}, event_count AS ticket_count, max_open_hours, risk_score, severity,
       max_severity, worst_severity
FROM ({FLAGGED_HISTORY_SQL}) WHERE alert_type = 'support'
"""


def silent_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with one to three logins in a seven-day sliding window, with risk score and feature usage."""
    return detection.flag_windows(_read_events(spark, data_dir), [SILENT_CHURN]).select(
        *ACCOUNT_WINDOW_COLUMNS,
        F.col("event_count").alias("login_count"),
        *("avg_features_used", "risk_score", "severity", "max_severity"),
    )


SILENT_CHURN_ALERTS_SQL = f"""
SELECT {ACCOUNT_WINDOW_SQL}, event_count AS login_count, avg_features_used, risk_score, severity,
       'medium' AS max_severity
FROM ({FLAGGED_HISTORY_SQL}) WHERE alert_type = 'silent_churn'
"""


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from all three rules, including those for unknown customers, without persisting them."""
    flagged = detection.each_window(
        detection.flag_runs(_read_events(spark, data_dir)), ALL_RULES
    )
    return flagged.select(
        "alert_type", *ACCOUNT_WINDOW_COLUMNS, "event_count", "risk_score", "severity"
    )


ALL_ALERTS_SQL = f"""
SELECT alert_type, {ACCOUNT_WINDOW_SQL}, event_count, risk_score, severity FROM ({FLAGGED_HISTORY_SQL})
"""


def alert_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill a new alerts table by running all three rules over the event history of known customers."""
    store = Store.trial(spark, data_dir, only=[CUSTOMERS])
    backfill_alerts(store, _read_events(spark, data_dir), as_of)
    alerts = get_rule_alerts(store.read(ALERTS))
    return alerts.select(
        "alert_type",
        *ACCOUNT_WINDOW_COLUMNS,
        "id",
        "event_count",
        "risk_score",
        "severity",
        "status",
    )


# Omits the id column, which the job generates.
BACKFILLED_ALERTS_SQL = f"""
SELECT alert_type, {ACCOUNT_WINDOW_SQL}, event_count, risk_score, severity, 'open' AS status
FROM ({FLAGGED_KNOWN_CUSTOMERS_SQL})
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping flagged windows into episodes for each known customer and rule."""
    episodes = detection.episodes(detection.flag_runs(_read_events(spark, data_dir)))
    return episodes.join(
        read_table(spark, data_dir, CUSTOMERS),
        F.col("customer_id") == F.col("id"),
        "left_semi",
    )


ALERT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY customer_id, alert_type ORDER BY window_start) AS opens
    FROM ({FLAGGED_KNOWN_CUSTOMERS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id, alert_type ORDER BY window_start) AS episode
    FROM marked
)
SELECT customer_id, alert_type, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS alert_count, max(risk_score) AS peak_risk_score
FROM numbered GROUP BY customer_id, alert_type, episode
"""


def accounts_needing_attention(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the top 100 accounts from raw events, ranked by the last week's peak risk score and MRR."""
    ranked = exposure.accounts_by_urgency(
        _read_events(spark, data_dir), read_table(spark, data_dir, CUSTOMERS), as_of
    )
    account_columns = ("customer_id", "priority_rank", "customer_name", "mrr")
    return ranked.select(
        *account_columns,
        "flagged_windows",
        "top_risk_score",
        "alert_types",
        "priority_score",
    )


ACCOUNTS_NEEDING_ATTENTION_SQL = f"""
WITH scored AS (
    SELECT customer_id, c.name, c.mrr, count(*) AS flagged_windows, max(risk_score) AS top_risk_score,
           string_agg(DISTINCT alert_type, ',' ORDER BY alert_type) AS alert_types,
           round(max(risk_score) * ln(if(c.mrr > -1, c.mrr + 1, NULL)), 6) AS priority_score
    FROM ({FLAGGED_HISTORY_SQL}) JOIN customers c ON c.id = customer_id
    WHERE window_end > {SNAPSHOT_TIME_SQL} - INTERVAL 7 DAYS AND window_end <= {SNAPSHOT_TIME_SQL}
    GROUP BY customer_id, c.name, c.mrr
)
SELECT customer_id, row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id)::INT AS priority_rank,
       name AS customer_name, mrr, flagged_windows, top_risk_score, alert_types, priority_score
FROM scored QUALIFY priority_rank <= 100
"""


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule at thresholds 1 to 10, to evaluate a change before applying it to the live job."""
    return detection.backtest_thresholds(_read_events(spark, data_dir))


THRESHOLD_BACKTEST_SQL = f"""
WITH source AS (FROM customer_events), settings AS (
    SELECT *, unnest(range(1, 11))::INT AS threshold
    FROM (VALUES ('incident', 5), ('support', 3), ('silent_churn', 3)) rules(alert_type, live_threshold)
)
SELECT s.alert_type, threshold, count(customer_id) AS flagged_windows,
       count(DISTINCT customer_id) AS flagged_customers, threshold = live_threshold AS is_current
FROM settings s LEFT JOIN ({WINDOW_TOTALS_SQL}) w
  ON w.alert_type = s.alert_type
 AND if(s.alert_type = 'silent_churn', event_count <= threshold, event_count >= threshold)
GROUP BY ALL
"""


def outage_missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that the live job missed or undercounted because errors were still in the retry buffer."""
    topic = read_table(spark, data_dir, EVENT_MESSAGES, spread=True).select("payload")
    buffer = read_table(spark, data_dir, EVENT_BUFFER, spread=True).selectExpr(
        "event_json AS payload"
    )
    delivered, buffered = (
        events_mentioning(raw, [INCIDENT.event_type], ACCOUNT_COLUMNS)
        for raw in (topic, buffer)
    )
    missed = detection.missed_incidents(delivered, buffered)
    return missed.select(
        *ACCOUNT_WINDOW_COLUMNS,
        "delivered_errors",
        "buffered_errors",
        "risk_score",
        "finding",
    )


MISSED_INCIDENTS_SQL = f"""
WITH raw AS (SELECT payload, false AS stuck FROM event_messages UNION ALL SELECT event_json, true FROM event_buffer),
     source AS (FROM ({DECODED_PAYLOADS_SQL}) WHERE reason IS NULL AND event_type = 'error')
SELECT {ACCOUNT_WINDOW_SQL},
       count(*) FILTER (NOT stuck) AS delivered_errors, count(*) FILTER (stuck) AS buffered_errors,
       least(100, 12 * count(*))::INT AS risk_score, if(delivered_errors < 5, 'missed', 'undercounted') AS finding
FROM ({EVENTS_IN_WINDOWS_SQL}) GROUP BY {ACCOUNT_WINDOW_SQL} HAVING buffered_errors > 0 AND count(*) >= 5
"""


def login_drop(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return customers whose logins in the last week dropped by 80% or more week over week."""
    return signals.login_drops(_read_events(spark, data_dir), as_of)


LOGIN_DROPS_SQL = f"""
SELECT customer_id, count(*) FILTER (event_ts < {SNAPSHOT_TIME_SQL} - INTERVAL 7 DAYS) AS previous_logins,
       count(*) - previous_logins AS recent_logins,
       round(100 * (previous_logins - recent_logins) / previous_logins, 6) AS drop_percent
FROM customer_events
WHERE event_type = 'login' AND customer_id IS NOT NULL
  AND event_ts >= {SNAPSHOT_TIME_SQL} - INTERVAL 14 DAYS AND event_ts < {SNAPSHOT_TIME_SQL}
GROUP BY customer_id HAVING previous_logins > 0 AND 5 * recent_logins <= previous_logins
"""


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return previously active customers with no events for at least seven days."""
    inactive = signals.inactive_customers(_read_events(spark, data_dir), as_of)
    return with_customer(inactive, read_table(spark, data_dir, CUSTOMERS), "left").drop(
        "plan", "industry"
    )


INACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_id, max(event_ts) AS last_seen,
       ((epoch_us({SNAPSHOT_TIME_SQL}) - epoch_us(last_seen)) // 86400000000)::INT AS days_silent,
       c.name AS customer_name, c.mrr
FROM customer_events LEFT JOIN customers c ON c.id = customer_id
WHERE customer_id IS NOT NULL AND event_ts < {SNAPSHOT_TIME_SQL}
GROUP BY customer_id, c.name, c.mrr HAVING days_silent >= 7
"""


def critical_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per critical error, regardless of the error count threshold."""
    return signals.critical_failures(_read_events(spark, data_dir))


CRITICAL_FAILURES_SQL = """
SELECT DISTINCT event_id, customer_id, event_ts, error_type, 'incident' AS alert_type FROM customer_events
WHERE event_type = 'error' AND severity = 'critical' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
"""


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high- and critical-severity tickets that have been open for at least 24 hours."""
    return signals.sla_breaches(_read_events(spark, data_dir))


SLA_BREACHES_SQL = """
SELECT DISTINCT event_id, customer_id, ticket_id, event_ts, severity, open_hours, ticket_subject FROM customer_events
WHERE event_type = 'support_ticket' AND severity IN ('high', 'critical') AND open_hours >= 24
  AND customer_id IS NOT NULL AND event_ts IS NOT NULL
"""


def affected_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct affected customers per day and error type, to separate outages from single-account issues."""
    return signals.error_reach(_read_events(spark, data_dir))
