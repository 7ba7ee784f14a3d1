"""Tests for batch job outputs and idempotency."""

from decimal import Decimal

import pytest

from churnlens import tables
from churnlens.operators import alerts as alert_operators
from churnlens.plans import customers
from churnlens.plans.dashboard import refresh_dashboard
from churnlens.queries.alerts import (
    ALERT_REQUEST_VALIDATION_SQL,
    TOP_ALERTS_SQL,
    alert_create,
    alert_feed_filter,
)
from churnlens.queries.customers import FEED_VALIDATION_RESULTS_SQL
from churnlens.queries.detection import BACKFILLED_ALERTS_SQL, alert_backfill
from churnlens.queries.interventions import (
    REQUESTED_INTERVENTIONS_SQL,
    REVIEW_QUEUE_SQL,
    intervention_create,
)
from churnlens.queries.streams import REVIEWED_INTERVENTIONS_SQL
from churnlens.tables import (
    ALERT_REQUESTS,
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMER_FEED,
    CUSTOMERS,
    INTERVENTIONS,
    REVIEW_ACTIONS,
)
from tests.helpers import (
    NOW,
    assert_matches_sql,
    to_multiset,
    index_by,
    create_df,
    collect_rows,
    run_sql,
)


def test_setup_creates_missing_tables_and_preserves_existing_ones(
    spark, odd, odd_dir, store
):
    store.replace(ALERTS, create_df(spark, ALERTS, odd["alerts"]))
    customers.set_up_store(
        store, create_df(spark, CUSTOMER_FEED, odd["customer_feed"]), NOW
    )
    for table in customers.CORE_TABLES:
        assert store.exists(table)
        assert store.read(table).dtypes == list(table.columns.items())
    assert store.read(ALERTS).count() == len(odd["alerts"])
    rejected_sql = f"SELECT change_id, reasons FROM ({FEED_VALIDATION_RESULTS_SQL}) WHERE NOT is_valid"
    assert_matches_sql(
        store.read(tables.REJECTED_CUSTOMER_RECORDS), odd_dir, rejected_sql
    )


def test_null_industry_overwrites_existing_value(spark, store):
    account = {"name": "N", "mrr": Decimal(5), "plan": "pro"}
    created_at = NOW.replace(year=2020)
    store.replace(
        CUSTOMERS,
        create_df(
            spark,
            CUSTOMERS,
            [{**account, "id": "C", "industry": "x", "created_at": created_at}],
        ),
    )
    customers.load_customers(
        store,
        create_df(
            spark, CUSTOMER_FEED, [{**account, "customer_id": "C", "change_id": 1}]
        ),
        NOW,
    )
    assert to_multiset(
        store.read(CUSTOMERS), "industry", "created_at", "updated_at"
    ) == {(None, created_at, NOW): 1}


def test_valid_requests_create_alerts_with_new_deterministic_ids(spark, odd, odd_dir):
    requests_by_id = {
        request["request_id"]: request for request in odd["alert_requests"]
    }
    valid_rows = [
        row
        for row in run_sql(odd_dir, ALERT_REQUEST_VALIDATION_SQL).to_pylist()
        if row["is_valid"]
    ]
    expected = [
        {
            **requests_by_id[row["request_id"]],
            **row,
            "status": "open",
            "created_at": NOW,
        }
        for row in valid_rows
    ]
    alerts_by_id = index_by("id", alert_create(spark, odd_dir))
    columns = (
        "request_id",
        "customer_id",
        "alert_type",
        "severity",
        "risk_score",
        "details",
        "status",
        "created_at",
    )
    assert to_multiset(alerts_by_id.values(), *columns) == to_multiset(
        expected, *columns
    )
    assert alerts_by_id.keys().isdisjoint(alert["id"] for alert in odd["alerts"])
    assert alerts_by_id == index_by("id", alert_create(spark, odd_dir))


def test_backfill_ids_are_independent_of_partitioning(spark, settings, odd_dir):
    backfilled_df = alert_backfill(spark, odd_dir)
    assert_matches_sql(backfilled_df, odd_dir, BACKFILLED_ALERTS_SQL)
    settings({"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False})
    assert index_by("id", backfilled_df) == index_by(
        "id", alert_backfill(spark, odd_dir)
    )


def test_empty_filter_lists_are_ignored(spark, odd_dir):
    feed_rows = collect_rows(
        alert_feed_filter(spark, odd_dir, severities=(), alert_types=())
    )
    assert sorted(row["priority_rank"] for row in feed_rows) == list(
        range(1, alert_operators.FEED_SIZE + 1)
    )


def test_valid_requests_create_interventions_with_new_deterministic_ids(
    spark, odd, odd_dir
):
    created_df = intervention_create(spark, odd_dir)
    assert_matches_sql(created_df, odd_dir, REQUESTED_INTERVENTIONS_SQL)
    assert index_by("id", created_df) == index_by(
        "id", intervention_create(spark, odd_dir)
    )
    assert (
        index_by("id", created_df)
        .keys()
        .isdisjoint(index_by("id", odd["interventions"]))
    )


def test_only_alerts_awaiting_response_count_as_duplicates(spark):
    base_alert = {
        "customer_id": "C",
        "alert_type": "incident",
        "severity": "low",
        "status": "open",
        "created_at": NOW,
    }
    override_pairs = {
        1: ({}, {}),
        2: ({}, {"details": "{}"}),
        3: ({}, {"status": "closed"}),
        4: ({"severity": "urgent"}, {"severity": "urgent"}),
        5: ({"customer_id": "unknown"}, {"customer_id": "unknown"}),
        6: ({}, {}),
    }
    rows = [
        {**base_alert, "id": 10 * score + i, "risk_score": score, **overrides}
        for score, pair in override_pairs.items()
        for i, overrides in enumerate(pair)
    ]
    customers_df = create_df(spark, CUSTOMERS, [{"id": "C"}])
    interventions_df = create_df(spark, INTERVENTIONS, [{"alert_id": 61}])
    pending_df = alert_operators.get_alerts_awaiting_response(
        create_df(spark, ALERTS, rows), customers_df, interventions_df
    )
    assert to_multiset(
        alert_operators.find_duplicate_alerts(pending_df), "first_id", "alert_count"
    ) == {(10, 2): 1}
