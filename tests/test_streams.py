"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from churnlens import tables
from churnlens.operators.alerts import get_rule_alerts
from churnlens.operators.rules import ACCOUNT_COLUMNS, INCIDENT, SILENT_CHURN, SUPPORT
from churnlens.plans.customers import set_up_store
from churnlens.queries import streams
from churnlens.queries.delivery import DECODED_MESSAGES_SQL, QUARANTINED_MESSAGES_SQL
from churnlens.sources.files import read_table
from churnlens.streaming import detection, events
from churnlens.tables import (
    ALERTS,
    CUSTOMER_EVENTS,
    CUSTOMER_FEED,
    CUSTOMERS,
    EVENT_MESSAGES,
    INTERVENTIONS,
    REVIEW_ACTIONS,
)
from tests.helpers import (
    NOW,
    StreamFeeder,
    assert_matches_sql,
    to_multiset,
    index_by,
    split_into_thirds,
    collect_rows,
    run_sql,
)

MICROSECOND = timedelta(microseconds=1)
WEEK = timedelta(days=7)


@pytest.fixture(scope="module")
def timely_messages(odd_dir):
    columns = ", ".join(EVENT_MESSAGES.columns)
    return run_sql(
        odd_dir,
        f"SELECT {columns} FROM ({DECODED_MESSAGES_SQL}) ORDER BY event_ts, message_id",
    ).to_pylist()


@pytest.fixture(scope="module")
def timely_events(odd):
    return sorted(odd["customer_events"], key=lambda event: event["event_ts"] or NOW)


def send_with_crash(feeder, rows):
    first, second, third = split_into_thirds(rows)
    feeder.send(first)
    feeder.send_and_crash(second)
    return feeder.send(third)


def event(event_type, event_ts, customer_id="C"):
    return {"customer_id": customer_id, "event_type": event_type, "event_ts": event_ts}


def make_error_messages(count, first_id, event_id="null"):
    payload = f'{{"event_id": {event_id}, "customer_id": "C", "event_type": "error", "timestamp": "{NOW.isoformat()}"}}'
    return [{"message_id": first_id + i, "payload": payload} for i in range(count)]


def count_state_rows(query):
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_detect_alerts_writes_alerts_exactly_once(odd_dir, store, timely_messages):
    send_with_crash(
        StreamFeeder(store, EVENT_MESSAGES, detection.detect_alerts), timely_messages
    )
    assert_matches_sql(
        get_rule_alerts(store.read(ALERTS)), odd_dir, streams.STREAMING_ALERTS_SQL
    )
    assert_matches_sql(
        store.read(tables.QUARANTINED_MESSAGES), odd_dir, QUARANTINED_MESSAGES_SQL
    )
    assert index_by("id", store.read(ALERTS))


def test_rule_failure_stops_all_queries(spark, store, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    def run_with_processing_time_trigger(messages, options, store):
        return detection.detect_alerts(
            messages, type(options)(trigger_seconds=1, state_partitions=1), store=store
        )

    monkeypatch.setattr(detection, "record_flagged_windows", fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        StreamFeeder(store, EVENT_MESSAGES, run_with_processing_time_trigger).send(
            make_error_messages(5, 0)
        )
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("rule", "counted_as", "sql"),
    [
        (SUPPORT, "ticket_count", streams.STREAMING_SUPPORT_ALERTS_SQL),
        (SILENT_CHURN, "login_count", streams.STREAMING_SILENT_CHURN_ALERTS_SQL),
    ],
    ids=["support", "silent_churn"],
)
def test_streaming_rule_matches_batch_rule(
    odd_dir, store, timely_events, rule, counted_as, sql
):
    send_with_crash(
        StreamFeeder(store, CUSTOMER_EVENTS, detection.watch_rule, rule=rule),
        timely_events,
    )
    flagged_df = store.read(detection.windows_table(rule))
    assert_matches_sql(
        flagged_df.withColumnRenamed("event_count", counted_as), odd_dir, sql
    )


def test_silent_churn_window_closes_on_any_event_type(store):
    feeder = StreamFeeder(
        store, CUSTOMER_EVENTS, detection.watch_rule, rule=SILENT_CHURN
    )
    window_close_ts = NOW + timedelta(days=1, minutes=5)
    feeder.send(
        [event("login", NOW), event("other", window_close_ts - MICROSECOND, "D")]
    )
    assert store.read(detection.windows_table(SILENT_CHURN)).isEmpty()
    feeder.send([event("other", window_close_ts, "D")])
    assert to_multiset(
        store.read(detection.windows_table(SILENT_CHURN)), "window_end"
    ) == {(NOW + timedelta(days=1),): 1}


def test_late_error_counts_only_in_open_windows(store):
    feeder = StreamFeeder(store, CUSTOMER_EVENTS, detection.watch_rule, rule=INCIDENT)
    on_time_ts = datetime(2025, 1, 1, 1)
    late_ts = datetime(2025, 1, 1, 0, 25)
    feeder.send(
        [event("error", on_time_ts, "D")],
        [event("error", on_time_ts, "D")],
        [event("error", late_ts)] * 5,
    )
    window_ends = sorted(
        row["window_end"]
        for row in collect_rows(store.read(detection.windows_table(INCIDENT)))
    )
    assert window_ends == [
        on_time_ts + timedelta(minutes=minutes) for minutes in (0, 10, 20)
    ]

    (query,) = feeder.send([event("error", NOW)], [event("error", NOW)])
    assert count_state_rows(query) == 6


def test_out_of_order_arrival_drops_only_late_errors(spark, settings, odd, odd_dir):
    timestamped_events = [row for row in odd["customer_events"] if row["event_ts"]]
    on_time_counts = Counter()
    total_counts = Counter()
    for row in timestamped_events:
        if row["event_type"] == "error" and row["customer_id"] is not None:
            max_event_ts = max(
                other["event_ts"]
                for other in timestamped_events
                if other["received_at"] <= row["received_at"]
            )
            last_window_start = (
                row["event_ts"] - (row["event_ts"] - datetime.min) % INCIDENT.slide
            )
            for i in range(6):
                window = (
                    *(row[name] for name in ACCOUNT_COLUMNS),
                    last_window_start - i * INCIDENT.slide,
                )
                total_counts[window] += 1
                on_time_counts[window] += max_event_ts - row["event_ts"] <= timedelta(
                    minutes=5
                )

    flagged_rows = collect_rows(
        streams.incident_alerts_late_stream(spark, odd_dir, span=WEEK)
    )
    settings(
        {"spark.sql.shuffle.partitions": 1, "spark.sql.files.maxPartitionBytes": "4k"}
    )
    assert to_multiset(
        streams.incident_alerts_late_stream(spark, odd_dir, span=WEEK)
    ) == to_multiset(flagged_rows)
    counts = {
        tuple(row[name] for name in (*ACCOUNT_COLUMNS, "window_start")): row[
            "error_count"
        ]
        for row in flagged_rows
    }
    assert len(counts) == len(flagged_rows) > 0
    assert all(
        max(5, on_time_counts[window]) <= count <= total_counts[window]
        for window, count in counts.items()
    )
    assert all(
        window in counts for window, count in on_time_counts.items() if count >= 5
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            events.remove_copies,
            tables.DEDUPLICATED_EVENTS,
            streams.DEDUPLICATED_EVENTS_SQL,
        ),
        (events.push_urgent_events, tables.URGENT_SIGNALS, streams.URGENT_SIGNALS_SQL),
    ],
    ids=["copies", "urgent"],
)
def test_message_jobs_write_rows_exactly_once(
    odd_dir, odd_store, timely_messages, job, table, sql
):
    send_with_crash(StreamFeeder(odd_store, EVENT_MESSAGES, job), timely_messages)
    assert_matches_sql(odd_store.read(table), odd_dir, sql)


def test_deduplicates_across_batches_and_keeps_null_event_ids(store):
    feeder = StreamFeeder(store, EVENT_MESSAGES, events.remove_copies)
    feeder.send(
        make_error_messages(2, 0, '"a"') + make_error_messages(1, 2),
        make_error_messages(1, 3, '"a"') + make_error_messages(1, 4),
    )
    assert to_multiset(
        store.read(tables.DEDUPLICATED_EVENTS), "message_id", "event_id"
    ) == {(0, "a"): 1, (2, None): 1, (4, None): 1}


def test_archive_is_partitioned_by_month_and_keeps_all_messages(odd, odd_dir, store):
    set_up_store(store, None, NOW)
    send_with_crash(
        StreamFeeder(store, EVENT_MESSAGES, events.archive_messages),
        odd["event_messages"],
    )
    event_log_df = store.read(tables.EVENT_LOG)
    assert_matches_sql(
        event_log_df.filter(F.col("shelf") == events.LOGGED),
        odd_dir,
        streams.EVENT_LOG_SQL,
    )
    assert len(index_by("id", event_log_df)) == len(odd["event_messages"])
    assert Path(store.path("event_log"), "shelf=logged", "log_month=2025-02").is_dir()


def test_inactivity_signals_are_emitted_exactly_once(odd_dir, store, timely_events):
    send_with_crash(
        StreamFeeder(store, CUSTOMER_EVENTS, events.signal_silences), timely_events
    )
    assert_matches_sql(
        store.read(tables.INACTIVITY_SIGNALS), odd_dir, streams.INACTIVITY_SIGNALS_SQL
    )


def test_gap_of_exactly_one_week_counts_as_inactivity(store):
    follow_up_events = [
        event(None, NOW + WEEK - MICROSECOND, "just in time"),
        event(None, NOW + WEEK, "a week later"),
    ]
    feeder = StreamFeeder(store, CUSTOMER_EVENTS, events.signal_silences)
    feeder.send(
        [
            event(None, NOW, "just in time"),
            event(None, NOW, "a week later"),
            event(None, NOW, "never"),
        ],
        follow_up_events,
    )
    assert store.read(tables.INACTIVITY_SIGNALS).isEmpty()
    feeder.send([event(None, NOW + WEEK + timedelta(minutes=5))])
    assert to_multiset(store.read(tables.INACTIVITY_SIGNALS)) == {
        ("a week later", NOW, NOW + WEEK): 1,
        ("never", NOW, NOW + WEEK): 1,
    }


@pytest.mark.parametrize("microseconds", [1, 500])
def test_inactivity_timeout_has_microsecond_precision(store, microseconds):
    last_seen = NOW + microseconds * MICROSECOND
    timeout_ts = last_seen + WEEK + timedelta(minutes=5)
    feeder = StreamFeeder(store, CUSTOMER_EVENTS, events.signal_silences)
    feeder.send(
        [event(None, last_seen, "quiet"), event(None, timeout_ts - MICROSECOND)]
    )
    assert store.read(tables.INACTIVITY_SIGNALS).isEmpty()
    feeder.send([event(None, timeout_ts)])
    assert to_multiset(store.read(tables.INACTIVITY_SIGNALS)) == {
        ("quiet", last_seen, last_seen + WEEK): 1
    }


EARLY_TIMES = [datetime(1900, 1, 1), datetime(1969, 12, 1, 7, 30), datetime(1970, 1, 1)]


def test_deduplicates_events_at_or_before_unix_epoch(store):
    payload = '{{"event_id": "a", "customer_id": "C", "event_type": "login", "timestamp": "{}Z"}}'
    rows = [
        {"message_id": i, "payload": payload.format(ts.isoformat())}
        for i, ts in enumerate(EARLY_TIMES * 2)
    ]
    StreamFeeder(store, EVENT_MESSAGES, events.remove_copies).send(rows)
    assert to_multiset(store.read(tables.DEDUPLICATED_EVENTS), "event_ts") == {
        (ts,): 1 for ts in EARLY_TIMES
    }
