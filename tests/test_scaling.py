"""Scalability tests covering physical plans, data skew and multi-partition execution."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from churnlens import tables
from churnlens.operators import alerts, interventions, ordering, retries, signals
from churnlens.operators.keys import with_new_ids
from churnlens.queries import alerts as alert_queries
from churnlens.queries import delivery, detection
from churnlens.queries.interventions import REVIEW_QUEUE_SQL, review_queue
from tests.helpers import assert_matches_sql, to_multiset, index_by, get_final_plan

# Use incompressible text so that partition size is proportional to row count.
ROW_HASH_EXPR = "sha2(string(row), 256)"

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 9,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Disable automatic broadcast joins and lower the AQE skew thresholds so a few thousand rows behave like a large table.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (review_queue, REVIEW_QUEUE_SQL),
        (alert_queries.alert_routing, alert_queries.WORK_QUEUES_SQL),
        (delivery.late_event_audit, delivery.LATENESS_BY_DAY_SQL),
    ],
    ids=["review_queue", "alert_routing", "late_event_audit"],
)
def test_global_order_is_preserved_across_partitions(
    spark, settings, odd_dir, query, sql
):
    settings(MANY_PARTITIONS_CONF)
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_row_numbering_distributes_ties_across_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    numbered_df = ordering.with_ordered_row_number(
        spark.range(9000).withColumn("score", F.lit(1)),
        ["score", F.desc("id")],
        "place",
    )
    assert numbered_df.filter("place != 9000 - id").isEmpty()
    assert max(to_multiset(numbered_df.select(F.spark_partition_id())).values()) < 1500


def test_running_max_matches_python_reference(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    df = spark.range(500).withColumn("value", F.expr("id + pmod(hash(id), 200)"))
    result_rows = [
        row
        for _, row in sorted(
            index_by(
                "id", ordering.with_running_max(df, ["id"], "value", "peak")
            ).items()
        )
    ]
    assert [row["peak"] for row in result_rows] == list(
        accumulate((row["value"] for row in result_rows), max)
    )


def test_new_ids_are_unique_with_many_rows_per_bucket(spark):
    numbered_df = with_new_ids(
        spark.range(300_000).toDF("key"), ["key"], range(42, 2**63)
    )
    min_id, distinct_count = numbered_df.agg(
        F.min("id"), F.count_distinct("id")
    ).first()
    assert min_id > 41 and distinct_count == 300_000


def test_exhausted_id_range_fails_job(spark):
    with pytest.raises(Exception, match="no unused id"):
        with_new_ids(spark.range(5).toDF("key"), ["key"], range(1, 4)).collect()


def test_lateness_audit_shuffles_events_once_and_splits_skewed_minutes(
    odd_dir, odd_store
):
    events_df = odd_store.read(tables.CUSTOMER_EVENTS)
    shuffle_keys = re.findall(
        r"Exchange \w+partitioning\((\w+)",
        get_final_plan(signals.lateness_by_day(events_df)),
    )
    assert len(shuffle_keys) == 2 and shuffle_keys[-1] == "minute"
    assert_matches_sql(
        signals.lateness_by_day(events_df, max_minute_rows=2),
        odd_dir,
        delivery.LATENESS_BY_DAY_SQL,
    )


def create_skewed_df(spark, table, **column_exprs):
    """Build a DataFrame for ``table`` from SQL expressions; ``hot`` is 0 for a third of rows, else the row number."""
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS row", "IF(id % 3 = 0, 0, id) AS hot"
    )
    return table.conform(
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )


def test_skew_join_applies_to_table_with_pending_upserts(spark, settings, store):
    settings(LARGE_SCALE_CONF)
    for _ in range(3):
        store.upsert(
            tables.CUSTOMERS,
            create_skewed_df(spark, tables.CUSTOMERS, id="row", mrr="1"),
        )
    alerts_df = create_skewed_df(
        spark,
        tables.ALERTS,
        id="row",
        customer_id="hot",
        status="'open'",
        details=ROW_HASH_EXPR,
    )
    assert "skew=true" in get_final_plan(
        alerts.prioritize_alerts(alerts_df, store.read(tables.CUSTOMERS))
    )


def test_all_three_rules_share_one_scan_and_two_shuffles(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(detection.all_alerts(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert (
        "In(event_type" in plan
        and "ticket_subject" not in plan
        and "Python" not in plan
    )


def test_payload_is_parsed_in_single_plan_node(spark, settings, sample_dir):
    settings({"spark.sql.debug.maxToStringFields": 1000})
    plan_lines = get_final_plan(delivery.event_parse(spark, sample_dir)).splitlines()
    assert [
        re.search(r"[A-Z]\w+", line)[0] for line in plan_lines if "from_json" in line
    ] == ["Generate"]


def test_top_alerts_query_avoids_global_sort(spark, sample_dir):
    plan = get_final_plan(alert_queries.open_alerts_ranked(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_window_group_limit_prunes_reports_before_shuffle(odd_store):
    updated_df = retries.apply_delivery_reports(
        odd_store.read(tables.EVENT_BUFFER), odd_store.read(tables.DELIVERY_REPORTS)
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_final_plan(updated_df))
