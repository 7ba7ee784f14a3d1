from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from hypothesis import settings

from churnlens.operators import signals
from churnlens.operators.rules import SUPPORT
from churnlens.queries.detection import affected_customers_approx
from churnlens.tables import CUSTOMER_EVENTS
from tests.helpers import NOW, to_multiset, index_by, create_df

START = datetime(2024, 1, 10, 0, 5)
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def make_event_burst(count, event_type, customer_id="C", event_ts=START, **fields):
    return [
        {
            "customer_id": customer_id,
            "event_type": event_type,
            "event_ts": event_ts,
            **fields,
        }
    ] * count


def test_rule_window_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="whole number of slides"):
        replace(SUPPORT, slide=timedelta(hours=5))


def test_login_drop_of_exactly_80_percent_is_detected(spark):
    prior_start = NOW - timedelta(days=14)
    recent_start = NOW - timedelta(days=7)
    events = (
        make_event_burst(5, "login", "exact", prior_start)
        + make_event_burst(1, "login", "exact", recent_start)
        + make_event_burst(9, "login", "exact", NOW)
    )
    events += make_event_burst(4, "login", "less", prior_start) + make_event_burst(
        1, "login", "less", recent_start
    )
    events += make_event_burst(
        1, "login", "gone", recent_start - MICROSECOND
    ) + make_event_burst(9, "login", "long gone", prior_start - MICROSECOND)
    drops_df = signals.login_drops(create_df(spark, CUSTOMER_EVENTS, events), NOW)
    assert to_multiset(drops_df, "customer_id", "drop_percent") == {
        ("exact", 80): 1,
        ("gone", 100): 1,
    }


def test_inactivity_of_exactly_one_week_is_detected(spark):
    week_ago = NOW - timedelta(days=7)
    events = (
        make_event_burst(1, None, "quiet", week_ago)
        + make_event_burst(1, None, "quiet", NOW)
        + make_event_burst(1, None, "busy", week_ago + MICROSECOND)
    )
    assert index_by(
        "customer_id",
        signals.inactive_customers(create_df(spark, CUSTOMER_EVENTS, events), NOW),
    ) == {"quiet": {"customer_id": "quiet", "last_seen": week_ago, "days_silent": 7}}


def test_approx_affected_customers_is_close_to_exact_count(spark, odd, odd_dir):
    customers_by_group = defaultdict(list)
    for event in odd["customer_events"]:
        if (
            event["event_type"] == "error"
            and event["customer_id"] is not None
            and event["event_ts"]
        ):
            customers_by_group[event["event_ts"].date(), event["error_type"]].append(
                event["customer_id"]
            )
    expected = Counter(
        (*group, len(customer_ids), len(set(customer_ids)))
        for group, customer_ids in customers_by_group.items()
    )
    assert to_multiset(affected_customers_approx(spark, odd_dir)) == expected

    outage_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS customer_id",
        "'error' AS event_type",
        "TIMESTAMP_NTZ '2025-01-01' AS event_ts",
    )
    counts = signals.error_reach(CUSTOMER_EVENTS.conform(outage_df)).first()
    assert (counts["error_events"], counts["affected_customers"]) == (
        300_000,
        pytest.approx(100_000, rel=0.05),
    )
