import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from churnlens.operators import retries
from churnlens.plans import delivery
from churnlens.queries.delivery import (
    BUFFER_AFTER_RETRIES_SQL,
    event_publish,
    retry_capture,
)
from churnlens.sources.topics import KafkaTopic
from churnlens.tables import (
    CUSTOMER_EVENTS,
    DELIVERY_REPORTS,
    EVENT_BUFFER,
    PUBLISHED_MESSAGES,
    UNADDRESSED_EVENTS,
)
from tests.helpers import (
    NOW,
    assert_matches_sql,
    to_multiset,
    index_by,
    create_df,
    split_into_thirds,
    collect_rows,
    run_sql,
    stop_before_writing,
)


def sort_reports(reports):
    return sorted(
        reports, key=lambda report: (report["reported_at"], report["report_id"])
    )


def get_first_failures(dataset):
    failures = [
        report
        for report in dataset["delivery_reports"]
        if report.get("event_id") and not report["delivered"]
    ]
    return {report["event_id"]: report for report in reversed(sort_reports(failures))}


def wire_time(event):
    return event["event_ts"] and event["event_ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def get_non_null_fields(event):
    fields = {
        **event,
        "timestamp": wire_time(event),
        "event_ts": None,
        "received_at": None,
    }
    return frozenset(
        (name, value) for name, value in fields.items() if value is not None
    )


def decoded(payload):
    return frozenset(json.loads(payload).items())


def get_events_with_customer_id(dataset):
    return [
        event
        for event in dataset["customer_events"]
        if event["customer_id"] is not None
    ]


def test_events_are_published_or_buffered_with_values_preserved(spark, odd, odd_dir):
    first_failures = get_first_failures(odd)
    expected = Counter(
        (
            e["event_id"],
            e["customer_id"],
            wire_time(e),
            get_non_null_fields(e),
            "buffer" if e["event_id"] in first_failures else "topic",
        )
        for e in get_events_with_customer_id(odd)
    )
    published = collect_rows(event_publish(spark, odd_dir))
    assert (
        to_multiset({**row, "payload": decoded(row["payload"])} for row in published)
        == expected
    )


def test_published_messages_are_clustered_by_customer(odd, odd_store):
    delivery.publish_events(
        odd_store,
        odd_store.read(CUSTOMER_EVENTS),
        odd_store.read(DELIVERY_REPORTS),
        NOW,
    )
    runs_per_key = defaultdict(int)
    for file in Path(odd_store.path(PUBLISHED_MESSAGES.name)).rglob("*.parquet"):
        for key, _ in groupby(pq.read_table(file)["msg_key"].to_pylist()):
            runs_per_key[key] += 1
    assert set(runs_per_key.values()) == {1}
    assert index_by("message_id", odd_store.read(PUBLISHED_MESSAGES))
    assert odd_store.read(UNADDRESSED_EVENTS).count() == len(
        odd["customer_events"]
    ) - len(get_events_with_customer_id(odd))


def test_failed_event_rows_are_captured_with_first_error(spark, odd, odd_dir):
    first_failures = get_first_failures(odd)
    expected = Counter(
        (
            get_non_null_fields(event),
            report["reported_at"],
            report["error"] or "",
            0,
            "pending",
        )
        for event in get_events_with_customer_id(odd)
        if (report := first_failures.get(event["event_id"]))
    )
    captured_by_id = index_by("id", retry_capture(spark, odd_dir))
    decoded_rows = (
        {**row, "event": decoded(row["event_json"])} for row in captured_by_id.values()
    )
    assert (
        to_multiset(
            decoded_rows, "event", "buffered_at", "last_error", "attempts", "status"
        )
        == expected
    )
    assert min(captured_by_id) > max(row["id"] for row in odd["event_buffer"])


def test_capture_preserves_existing_rows_and_is_idempotent(odd_store):
    snapshots = [to_multiset(odd_store.read(EVENT_BUFFER))]
    for _ in range(2):
        delivery.capture_failed_sends(
            odd_store, odd_store.read(CUSTOMER_EVENTS), odd_store.read(DELIVERY_REPORTS)
        )
        snapshots.append(to_multiset(odd_store.read(EVENT_BUFFER)))
    assert snapshots[0] < snapshots[1] == snapshots[2]


def test_interrupted_incremental_drain_matches_single_batch(
    spark, odd, odd_dir, odd_store
):
    first_batch, second_batch, _ = split_into_thirds(
        sort_reports(odd["delivery_reports"])
    )
    delivery.drain_buffer(
        odd_store, create_df(spark, DELIVERY_REPORTS, first_batch), NOW
    )
    with stop_before_writing(EVENT_BUFFER):
        delivery.drain_buffer(
            odd_store, create_df(spark, DELIVERY_REPORTS, second_batch), NOW
        )
    delivery.drain_buffer(odd_store, odd_store.read(DELIVERY_REPORTS), NOW)

    remaining_sql = (
        f"FROM ({BUFFER_AFTER_RETRIES_SQL}) WHERE status IS DISTINCT FROM 'delivered'"
    )
    assert_matches_sql(odd_store.read(EVENT_BUFFER), odd_dir, remaining_sql)
    remaining_ids = run_sql(odd_dir, remaining_sql)["id"].to_pylist()
    delivered = [row for row in odd["event_buffer"] if row["id"] not in remaining_ids]
    assert to_multiset(
        odd_store.read(PUBLISHED_MESSAGES), "msg_key", "payload"
    ) == to_multiset(delivered, "customer_id", "event_json")


@pytest.mark.parametrize(
    ("attempts", "results", "expected"),
    [
        (18, [False], ("pending", 19, "error 0")),
        (19, [False, True], ("failed_permanent", 20, "error 0")),
        (19, [True, False], ("delivered", 19, "old")),
        (20, [True], ("pending", 20, "old")),
    ],
)
def test_retries_stop_after_twenty_failures(spark, store, attempts, results, expected):
    row = {
        "id": 1,
        "customer_id": "C",
        "attempts": attempts,
        "status": "pending",
        "last_error": "old",
    }
    store.replace(EVENT_BUFFER, create_df(spark, EVENT_BUFFER, [row]))
    reports = [
        {
            "report_id": index,
            "buffer_id": 1,
            "delivered": result,
            "error": f"error {index}",
            "reported_at": NOW,
        }
        for index, result in enumerate(results)
    ]
    updated_df = delivery.drain_buffer(
        store, create_df(spark, DELIVERY_REPORTS, reports), NOW
    )
    assert to_multiset(updated_df, "status", "attempts", "last_error") == {expected: 1}


def make_single_failure_inputs(spark, customer_ids):
    events = [
        {"event_id": "shared", "customer_id": customer_id}
        for customer_id in customer_ids
    ]
    report = {
        "report_id": 1,
        "event_id": "shared",
        "delivered": False,
        "reported_at": NOW,
    }
    return create_df(spark, CUSTOMER_EVENTS, events), create_df(
        spark, DELIVERY_REPORTS, [report]
    )


def test_loads_sharing_failed_event_id_keep_all_rows_and_named_loads_are_idempotent(
    spark, store
):
    for customer_ids, load_id in [
        ("A", "first"),
        ("AB", "second"),
        ("AB", "second"),
        ("B", None),
    ]:
        delivery.publish_events(
            store, *make_single_failure_inputs(spark, customer_ids), NOW, load=load_id
        )
    assert to_multiset(
        index_by("id", store.read(EVENT_BUFFER)).values(), "customer_id"
    ) == {("A",): 2, ("B",): 2}
    assert store.read(PUBLISHED_MESSAGES).isEmpty()


def test_capture_matches_rows_by_content_and_assigns_unused_ids(spark, store):
    store.replace(
        EVENT_BUFFER, create_df(spark, EVENT_BUFFER, [{"id": 2**62 - 1}, {"id": 2**62}])
    )
    for customer_ids in ("A", "AAB"):
        delivery.capture_failed_sends(
            store, *make_single_failure_inputs(spark, customer_ids)
        )
    assert to_multiset(
        index_by("id", store.read(EVENT_BUFFER)).values(), "customer_id"
    ) == {("A",): 2, ("B",): 1, (None,): 2}


def test_drained_rows_are_sent_to_topic_once(odd, odd_store):
    topic = MagicMock()
    with stop_before_writing(EVENT_BUFFER):
        delivery.drain_buffer(
            odd_store, odd_store.read(DELIVERY_REPORTS), NOW, topic=topic
        )
    delivery.drain_buffer(odd_store, odd_store.read(DELIVERY_REPORTS), NOW, topic=topic)
    remaining_by_id = index_by("id", odd_store.read(EVENT_BUFFER))
    delivered = [row for row in odd["event_buffer"] if row["id"] not in remaining_by_id]
    (call,) = topic.send.call_args_list
    assert to_multiset(call.args[0], "msg_key", "payload") == to_multiset(
        delivered, "customer_id", "event_json"
    )


def test_kafka_topic_passes_options_to_readers_and_writer():
    topic = KafkaTopic("broker:9092", "events", {"failOnDataLoss": "true"})
    session = MagicMock()
    messages_df = MagicMock()
    topic.stream(session), topic.read(session), topic.send(messages_df)
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "failOnDataLoss": "true",
    }
    read_options = {
        **common_options,
        "subscribe": "events",
        "minPartitions": session.sparkContext.defaultParallelism,
    }
    session.readStream.load.assert_called_once_with(
        **read_options, startingOffsets="latest"
    )
    session.read.load.assert_called_once_with(
        **read_options, startingOffsets="earliest"
    )
    messages_df.selectExpr.assert_called_once_with("msg_key AS key", "payload AS value")
    messages_df.selectExpr().write.save.assert_called_once_with(
        **common_options, topic="events"
    )


@pytest.mark.parametrize("volume", [1, 10, 100, 1000])
def test_outage_detection_is_robust_to_background_failures(spark, volume):
    rng = random.Random(volume)
    outage_starts = [NOW + timedelta(days=day) for day in (3, 9, 20, 31)]
    background_failures = [
        NOW + timedelta(days=35 * rng.random()) for _ in range(50 * volume)
    ]
    outage_failures = [
        start + timedelta(minutes=10 * rng.random())
        for start in outage_starts
        for _ in range(20 * volume)
    ]
    outages = collect_rows(
        retries.detect_outages(
            create_df(
                spark,
                EVENT_BUFFER,
                ({"buffered_at": ts} for ts in background_failures + outage_failures),
            )
        )
    )
    intervals = sorted(
        (outage["first_failure"], outage["last_failure"]) for outage in outages
    )
    for start, (first_failure, last_failure) in zip(
        outage_starts, intervals, strict=True
    ):
        assert abs(first_failure - start) < timedelta(
            minutes=7
        ) and last_failure - first_failure < timedelta(minutes=20)
