"""Queries that replay historical data through each streaming job until all input is processed.

Jobs that require ordered input receive one micro-batch per ``span`` of time.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.alerts import get_rule_alerts
from churnlens.operators.messages import event_time_of
from churnlens.operators.rules import (
    INCIDENT,
    SILENT_CHURN,
    SUPPORT,
    Rule,
    get_required_fields,
)
from churnlens.queries import SNAPSHOT_TIME
from churnlens.queries.customers import CUSTOMER_COLUMNS, MERGED_CUSTOMERS_SQL
from churnlens.queries.delivery import DECODED_MESSAGES_SQL, PARSED_EVENTS_SQL
from churnlens.queries.detection import (
    ACCOUNT_WINDOW_COLUMNS,
    ACCOUNT_WINDOW_SQL,
    SILENT_CHURN_ALERTS_SQL,
    SUPPORT_ALERTS_SQL,
)
from churnlens.queries.drafting import (
    FLAGGED_MESSAGES_SQL,
    responses,
    stand_in_drafters,
)
from churnlens.queries.interventions import INTERVENTIONS_AFTER_ACTIONS_SQL
from churnlens.sources.database import open_database
from churnlens.sources.files import read_table, table_path
from churnlens.sources.scratch import materialize
from churnlens.sources.store import Store
from churnlens.streaming import detection, events, upkeep
from churnlens.streaming.replay import BATCH_SPAN, StreamingJob, replay, replay_in_order
from churnlens.tables import (
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMER_FEED,
    CUSTOMERS,
    DATABASE_ALERTS,
    EVENT_LOG,
    EVENT_MESSAGES,
    INTERVENTIONS,
    LIVE_METRICS,
    REVIEW_ACTIONS,
    INACTIVITY_SIGNALS,
    DEDUPLICATED_EVENTS,
    URGENT_SIGNALS,
    Table,
)

# Spark config key for the JDBC URL of the database that alerts are written to.
DATABASE_URL_KEY = "spark.churnlens.database.url"

MAX_EVENT_TIME_SQL = (
    "SELECT max(event_ts) FROM customer_events WHERE customer_id IS NOT NULL"
)


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table, job: StreamingJob, **options
) -> None:
    replay(spark, table_path(data_dir, table), table, job, **options)


def _replay_messages(
    spark: SparkSession, data_dir: str, job: StreamingJob, span: timedelta
) -> None:
    messages = read_table(spark, data_dir, EVENT_MESSAGES, spread=True)
    replay_in_order(
        messages, EVENT_MESSAGES, job, event_time_of(F.col("payload")), span
    )


def _run_rule_stream(
    spark: SparkSession, data_dir: str, rule: Rule, time_column: str, span: timedelta
) -> DataFrame:
    store = Store.trial(spark)
    table = CUSTOMER_EVENTS.only(
        *get_required_fields([rule]), "event_type", "event_ts", time_column
    )
    events_df = read_table(spark, data_dir, table)
    # Other event types are needed only to advance the watermark for rules that wait for a window to close.
    relevant_df = (
        events_df
        if rule.flags_too_few
        else events_df.filter(F.col("event_type") == rule.event_type)
    )
    replay_in_order(
        relevant_df,
        table,
        partial(detection.watch_rule, store=store, rule=rule),
        F.col(time_column),
        span,
    )
    return store.read(detection.windows_table(rule))


def alert_detection_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    span: timedelta = BATCH_SPAN,
) -> DataFrame:
    """Return the alerts that the streaming detection job produces from raw messages."""
    store = Store.trial(spark)
    _replay_messages(
        spark,
        data_dir,
        partial(detection.detect_alerts, store=store, clock=lambda: as_of),
        span,
    )
    alerts = get_rule_alerts(store.read(ALERTS))
    return alerts.select(
        "alert_type",
        *ACCOUNT_WINDOW_COLUMNS,
        "event_count",
        "risk_score",
        "severity",
        "status",
    )


STREAMING_ALERTS_SQL = f"""
SELECT alert_type, {ACCOUNT_WINDOW_SQL}, event_count, risk_score, severity, 'open' AS status
FROM ({FLAGGED_MESSAGES_SQL})
"""


def incident_alerts_late_stream(
    spark: SparkSession, data_dir: str, span: timedelta = BATCH_SPAN / 2
) -> DataFrame:
    """Detect error bursts from events replayed in arrival order. Events behind the watermark may be dropped."""
    flagged_df = _run_rule_stream(spark, data_dir, INCIDENT, "received_at", span)
    return flagged_df.selectExpr(
        *ACCOUNT_WINDOW_COLUMNS, "event_count AS error_count", "risk_score", "severity"
    )


def support_alerts_stream(
    spark: SparkSession, data_dir: str, span: timedelta = BATCH_SPAN
) -> DataFrame:
    """Detect support ticket bursts, alerting on the third ticket of a day and updating as more arrive."""
    flagged_df = _run_rule_stream(spark, data_dir, SUPPORT, "event_ts", span)
    metric_exprs = ("event_count AS ticket_count", "max_open_hours")
    return flagged_df.selectExpr(
        *ACCOUNT_WINDOW_COLUMNS, *metric_exprs, "risk_score", "severity"
    )


STREAMING_SUPPORT_ALERTS_SQL = (
    f"SELECT * EXCLUDE (max_severity, worst_severity) FROM ({SUPPORT_ALERTS_SQL})"
)


def silent_churn_stream(
    spark: SparkSession, data_dir: str, span: timedelta = BATCH_SPAN
) -> DataFrame:
    """Detect weeks with too few logins, waiting for each window to close to avoid flagging active customers early."""
    flagged_df = _run_rule_stream(spark, data_dir, SILENT_CHURN, "event_ts", span)
    return flagged_df.selectExpr(
        *ACCOUNT_WINDOW_COLUMNS,
        "event_count AS login_count",
        "avg_features_used",
        "risk_score",
        "severity",
    )


STREAMING_SILENT_CHURN_ALERTS_SQL = f"""
SELECT * EXCLUDE (max_severity) FROM ({SILENT_CHURN_ALERTS_SQL})
WHERE window_end + INTERVAL 5 MINUTES <= ({MAX_EVENT_TIME_SQL})
"""


def inactivity_stream(
    spark: SparkSession, data_dir: str, span: timedelta = BATCH_SPAN
) -> DataFrame:
    """Return an inactivity signal for each time a customer had no events for seven days."""
    store = Store.trial(spark)
    table = CUSTOMER_EVENTS.only("customer_id", "event_ts")
    job = partial(events.signal_silences, store=store)
    replay_in_order(
        read_table(spark, data_dir, table), table, job, F.col("event_ts"), span
    )
    return store.read(INACTIVITY_SIGNALS)


INACTIVITY_SIGNALS_SQL = f"""
SELECT customer_id, event_ts AS last_seen, event_ts + INTERVAL 7 DAYS AS silent_at
FROM (SELECT DISTINCT customer_id, event_ts FROM customer_events WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL)
QUALIFY coalesce(lead(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) >= silent_at, true)
    AND silent_at + INTERVAL 5 MINUTES <= ({MAX_EVENT_TIME_SQL})
"""


def event_dedupe_stream(
    spark: SparkSession, data_dir: str, span: timedelta = BATCH_SPAN
) -> DataFrame:
    """Return deduplicated events, so that delivery retries cannot inflate counts."""
    store = Store.trial(spark)
    _replay_messages(spark, data_dir, partial(events.remove_copies, store=store), span)
    return store.read(DEDUPLICATED_EVENTS).select(
        "event_id", "customer_id", "event_type", "event_ts"
    )


DEDUPLICATED_EVENTS_SQL = f"""
SELECT event_id, customer_id, event_type, event_ts FROM ({PARSED_EVENTS_SQL})
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id, customer_id, event_type, event_ts) = 1
"""


def event_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages archived by month for use beyond the topic's retention period."""
    store = Store.trial(spark)
    _replay_table(
        spark,
        data_dir,
        EVENT_MESSAGES,
        partial(events.archive_messages, store=store),
        spread=True,
    )
    return (
        store.read(EVENT_LOG)
        .filter(F.col("shelf") == events.LOGGED)
        .drop("shelf", "reason")
    )


EVENT_LOG_SQL = f"""
SELECT message_id AS id, customer_id, event_type, severity, payload, received_at,
       strftime(received_at, '%Y-%m') AS log_month
FROM ({DECODED_MESSAGES_SQL}) WHERE customer_id IS NOT NULL AND event_type IS NOT NULL
"""


def urgent_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals emitted for critical errors and overdue severe tickets, enriched with account MRR."""
    store = Store.trial(spark, data_dir)
    _replay_table(
        spark,
        data_dir,
        EVENT_MESSAGES,
        partial(events.push_urgent_events, store=store),
        spread=True,
    )
    return store.read(URGENT_SIGNALS)


URGENT_SIGNALS_SQL = f"""
SELECT message_id, if(event_type = 'error', 'critical_failure', 'sla_breach') AS signal_type, customer_id, event_ts,
       c.name AS customer_name, c.mrr, coalesce(c.mrr >= 3000, false) AS high_value
FROM ({PARSED_EVENTS_SQL}) LEFT JOIN customers c ON c.id = customer_id
WHERE (event_type = 'error' AND severity = 'critical')
   OR (event_type = 'support_ticket' AND severity IN ('high', 'critical') AND open_hours >= 24)
"""


def intervention_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the interventions drafted from the alert stream, one per alert."""
    store = Store.trial(spark, data_dir)
    job = partial(
        upkeep.answer_new_alerts,
        store=store,
        drafters=stand_in_drafters(store),
        clock=lambda: as_of,
    )
    _replay_table(spark, data_dir, ALERTS, job)
    successful_df = responses(store).filter("error IS NULL")
    intervention_columns = ("action", "approved_by", "intervention_status")
    return successful_df.select(
        "alert_id", "route", *intervention_columns, "alert_status", "doc_ids"
    )


def review_actions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interventions after applying an unordered stream of approvals, rejections, edits and outcomes."""
    store = Store.trial(spark, data_dir)
    _replay_table(
        spark,
        data_dir,
        REVIEW_ACTIONS,
        partial(upkeep.follow_review_actions, store=store),
    )
    interventions = store.read(INTERVENTIONS)
    return interventions.select(
        "id", "status", "action", "approved_by", "approved_at", "outcome", "outcome_at"
    )


REVIEWED_INTERVENTIONS_SQL = f"""
WITH chosen AS (FROM review_actions)
SELECT id, status, action, approved_by, approved_at, outcome, outcome_at FROM ({INTERVENTIONS_AFTER_ACTIONS_SQL})
"""


def customer_upsert_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the customers after upserting a change feed whose records may arrive out of order."""
    store = Store.trial(spark, data_dir)
    _replay_table(
        spark,
        data_dir,
        CUSTOMER_FEED,
        partial(upkeep.follow_customer_feed, store=store, clock=lambda: as_of),
    )
    return store.read(CUSTOMERS).select(
        *CUSTOMER_COLUMNS, "created_at", "last_change_id"
    )


STREAMING_CUSTOMERS_SQL = f"SELECT id, name, mrr, plan, industry, created_at, last_change_id FROM ({MERGED_CUSTOMERS_SQL})"


def dashboard_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of open alerts, affected customers and revenue at risk, by severity and alert type."""
    store = Store.trial(spark, data_dir)
    _replay_table(
        spark, data_dir, ALERTS, partial(upkeep.track_open_alerts, store=store)
    )
    return store.read(LIVE_METRICS)


STREAMING_METRICS_SQL = """
SELECT severity, alert_type, count(*) AS open_alerts, count(DISTINCT customers.id) AS customers_at_risk,
       coalesce(sum(mrr) FILTER (place = 1), 0)::DECIMAL(20, 2) AS mrr_at_risk_by_customer,
       max(a.created_at) AS latest_alert_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY severity, alert_type, customer_id) AS place
    FROM alerts WHERE status = 'open'
) a LEFT JOIN customers ON customers.id = customer_id GROUP BY ALL
"""


def alert_database_sink(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "alerts"
) -> DataFrame:
    """Stream alerts into a database table and return its rows. Use a temporary database if no JDBC URL is set."""
    with open_database(
        spark, url or spark.conf.get(DATABASE_URL_KEY, None)
    ) as database:
        job = partial(
            upkeep.deliver_alerts,
            store=Store.trial(spark),
            database=database,
            table_name=table,
        )
        _replay_table(spark, data_dir, ALERTS, job)
        return materialize(database.read(table, DATABASE_ALERTS))


DELIVERED_ALERTS_SQL = f"SELECT {', '.join(DATABASE_ALERTS.columns)} FROM alerts"
