"""Queries for customer lookups and account feed ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.scoring import HIGH_VALUE_MRR
from churnlens.operators import accounts, exposure, validation
from churnlens.plans.customers import (
    load_customers,
    set_up_store,
    validate_customer_feed,
)
from churnlens.queries import SNAPSHOT_TIME, SNAPSHOT_TIME_SQL
from churnlens.sources.files import read_table, read_tables
from churnlens.sources.store import Store
from churnlens.tables import (
    ALERT_REQUESTS,
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMER_FEED,
    CUSTOMERS,
    INTERVENTIONS,
    KNOWLEDGE_BASE,
    REJECTED_CUSTOMER_RECORDS,
    VALID_CUSTOMER_RECORDS,
)

CUSTOMER_COLUMNS = ("id", *accounts.FEED_VALUE_COLUMNS)


def customers_by_plan(
    spark: SparkSession, data_dir: str, plan: str = "enterprise"
) -> DataFrame:
    """Return the customers on the given plan."""
    return accounts.filter_by_plan(read_table(spark, data_dir, CUSTOMERS), plan).select(
        *CUSTOMER_COLUMNS
    )


ENTERPRISE_CUSTOMERS_SQL = (
    "SELECT id, name, mrr, plan, industry FROM customers WHERE plan = 'enterprise'"
)


def customers_high_value(
    spark: SparkSession, data_dir: str, min_mrr: int = HIGH_VALUE_MRR
) -> DataFrame:
    """Return the customers whose MRR is at least ``min_mrr``."""
    return accounts.high_value(read_table(spark, data_dir, CUSTOMERS), min_mrr).select(
        *CUSTOMER_COLUMNS
    )


HIGH_VALUE_CUSTOMERS_SQL = (
    "SELECT id, name, mrr, plan, industry FROM customers WHERE mrr >= 3000"
)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct customer id in the alert requests with its matching customer record, if any."""
    lookup_df = accounts.look_up_customers(
        read_table(spark, data_dir, ALERT_REQUESTS),
        read_table(spark, data_dir, CUSTOMERS),
    )
    return lookup_df.select("customer_id", "is_known", *accounts.FEED_VALUE_COLUMNS)


CUSTOMER_LOOKUP_SQL = """
SELECT DISTINCT customer_id, id IS NOT NULL AS is_known, name, mrr, plan, industry
FROM alert_requests LEFT JOIN customers ON id = customer_id WHERE customer_id IS NOT NULL
"""


def customer_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer feed record with any constraint violations."""
    store = Store.trial(spark)
    validate_customer_feed(store, read_table(spark, data_dir, CUSTOMER_FEED))
    valid_df = store.read(VALID_CUSTOMER_RECORDS).withColumn("reasons", F.lit(""))
    results_df = valid_df.unionByName(store.read(REJECTED_CUSTOMER_RECORDS))
    return results_df.selectExpr(
        "change_id", "customer_id", "reasons = '' AS is_valid", "reasons"
    )


VALIDATED_FEED_SQL = """
SELECT DISTINCT *, concat_ws(',',
    if(customer_id IS NULL, 'id_missing', NULL), if(length(customer_id) > 20, 'id_too_long', NULL),
    if(name IS NULL, 'name_missing', NULL), if(length(name) > 100, 'name_too_long', NULL),
    if(mrr IS NULL, 'mrr_missing', NULL), if(abs(mrr) >= 100000000, 'mrr_out_of_range', NULL),
    if(plan IS NULL, 'plan_missing', NULL), if(length(plan) > 20, 'plan_too_long', NULL),
    if(length(industry) > 50, 'industry_too_long', NULL)) AS reasons
FROM customer_feed
"""
FEED_VALIDATION_RESULTS_SQL = f"SELECT change_id, customer_id, reasons = '' AS is_valid, reasons FROM ({VALIDATED_FEED_SQL})"
MERGED_CUSTOMERS_SQL = f"""
WITH latest AS (
    FROM ({VALIDATED_FEED_SQL}) WHERE reasons = ''
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT id, name, mrr, plan, industry, created_at, updated_at, NULL::BIGINT AS last_change_id, 'kept' AS merge_result
FROM customers WHERE id NOT IN (SELECT customer_id FROM latest)
UNION ALL
SELECT customer_id, f.name, f.mrr::DECIMAL(10, 2), f.plan, f.industry, coalesce(created_at, {SNAPSHOT_TIME_SQL}),
       updated_at, change_id, if(id IS NULL, 'inserted', 'updated')
FROM latest f LEFT JOIN customers ON id = customer_id
"""


def customer_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the feed and return all customers, each marked as ``updated``, ``inserted`` or ``kept``."""
    store = Store.trial(spark, data_dir)
    load_customers(store, store.read(CUSTOMER_FEED), as_of)
    merge_result = (
        F.when(F.isnull("last_change_id"), "kept")
        .when(F.isnull("updated_at"), "inserted")
        .otherwise("updated")
    )
    return store.read(CUSTOMERS).select(
        *CUSTOMER_COLUMNS,
        "created_at",
        "updated_at",
        merge_result.alias("merge_result"),
    )


UPSERTED_CUSTOMERS_SQL = f"""
SELECT id, name, mrr, plan, industry, created_at,
       if(merge_result = 'updated', {SNAPSHOT_TIME_SQL}, updated_at) AS updated_at, merge_result
FROM ({MERGED_CUSTOMERS_SQL})
"""


def store_setup_and_seed(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create a store's missing tables, seed its customers from the feed and return them."""
    store = Store.trial(spark, data_dir, only=[CUSTOMERS])
    set_up_store(store, read_table(spark, data_dir, CUSTOMER_FEED), as_of)
    return store.read(CUSTOMERS).select(*CUSTOMER_COLUMNS, "created_at", "updated_at")


SEEDED_CUSTOMERS_SQL = f"SELECT id, name, mrr, plan, industry, created_at, updated_at FROM ({MERGED_CUSTOMERS_SQL})"


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten integrity checks on the stored tables and return the checked and failed row counts for each."""
    return validation.audit_tables(
        *read_tables(spark, data_dir, CUSTOMERS, ALERTS, INTERVENTIONS, KNOWLEDGE_BASE)
    )


INTEGRITY_VIOLATIONS_SQL = """
WITH counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (customer_id NOT IN (SELECT id FROM customers)) AS alert_orphan,
           count(*) FILTER (risk_score NOT BETWEEN 0 AND 100) AS score_range,
           count(*) FILTER (a.alert_type NOT IN ('incident', 'support', 'silent_churn')) AS alert_type,
           count(*) FILTER (severity NOT IN ('low', 'medium', 'high', 'critical')) AS alert_severity,
           count(*) FILTER (status NOT IN ('open', 'closed', 'in_progress')) AS alert_status
    FROM alerts a
    UNION ALL BY NAME
    SELECT count(*) AS checked,
           count(*) FILTER (alert_id NOT IN (SELECT id FROM alerts)) AS intervention_orphan,
           count(*) FILTER (outcome = 'rejected' AND status = 'pending') AS rejected_pending,
           count(*) FILTER (approved_by = 'auto' AND alert_id IN (SELECT id FROM alerts WHERE status = 'open'))
               AS auto_still_open
    FROM interventions
    UNION ALL BY NAME
    SELECT count(*) AS checked, count(*) FILTER (embedding IS NULL) AS vector_missing,
           count(*) FILTER (len(embedding) != 384) AS vector_length
    FROM knowledge_base
)
SELECT check_name, checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked) INTO NAME check_name VALUE violations)
"""


def customer_risk_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize recent activity, open alerts and interventions for account managers, one row per customer."""
    tables = read_tables(
        spark, data_dir, CUSTOMERS, CUSTOMER_EVENTS, ALERTS, INTERVENTIONS
    )
    return exposure.risk_profiles(*tables, as_of)


RISK_PROFILES_SQL = f"""
WITH past AS (FROM customer_events WHERE event_ts < {SNAPSHOT_TIME_SQL}),
     week AS (FROM past WHERE event_ts >= {SNAPSHOT_TIME_SQL} - INTERVAL 7 DAYS),
     responses AS (SELECT i.*, customer_id FROM interventions i JOIN alerts a ON a.id = i.alert_id)
SELECT c.id AS customer_id, mrr, plan,
       (SELECT max(event_ts) FROM past t WHERE t.customer_id = c.id) AS last_seen,
       (SELECT count(*) FROM week t WHERE t.customer_id = c.id AND event_type = 'login') AS logins_7d,
       (SELECT count(*) FROM week t WHERE t.customer_id = c.id AND event_type = 'error') AS errors_7d,
       (SELECT count(*) FROM week t WHERE t.customer_id = c.id AND event_type = 'support_ticket') AS tickets_7d,
       (SELECT count(*) FROM alerts t WHERE t.customer_id = c.id AND status = 'open') AS open_alerts,
       (SELECT max(risk_score) FROM alerts t WHERE t.customer_id = c.id AND status = 'open') AS top_open_score,
       (SELECT count(*) FROM responses t WHERE t.customer_id = c.id AND status = 'pending') AS pending_interventions,
       (SELECT last(outcome ORDER BY outcome_at, t.id) FROM responses t
        WHERE t.customer_id = c.id AND outcome IS NOT NULL AND outcome_at IS NOT NULL) AS last_outcome
FROM customers c
"""
