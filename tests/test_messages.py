"""All malformed payloads in these tests are synthetic."""

import json
from datetime import datetime

from hypothesis import settings
from hypothesis import strategies as st
from churnlens.sources.topics import messages_from_records
from churnlens.tables import CUSTOMER_EVENTS, EVENT_MESSAGES
from tests.helpers import to_multiset, index_by, create_df

VALID_PAYLOAD = '{"customer_id": "C", "event_type": "error", "open_hours": 3, "timestamp": "2025-01-01T00:00:00Z"}'


def messages(spark, payloads):
    return create_df(
        spark,
        EVENT_MESSAGES,
        [
            {"message_id": index, "payload": payload}
            for index, payload in enumerate(payloads)
        ],
    )


def make_payload_with_fields(extra_fields):
    return f"{VALID_PAYLOAD[:-1]}, {extra_fields}}}"


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return None


@st.composite
def mangled(draw):
    payload = draw(
        st.sampled_from(
            [
                VALID_PAYLOAD,
                make_payload_with_fields('"client": {"tags": ["}", 1.5e3]}'),
                "[1, 2]",
            ]
        )
    )
    for _ in range(draw(st.integers(1, 2))):
        position = draw(st.integers(0, len(payload)))
        payload = (
            payload[:position]
            + draw(st.text('{}[]",:\\ 1e\n', max_size=2))
            + payload[position + draw(st.integers(0, 2)) :]
        )
    return payload


def test_kafka_records_are_converted_to_messages_with_unique_ids(spark):
    records_df = spark.sql(
        "SELECT *, TIMESTAMP '2025-01-01 00:00:00Z' AS timestamp "
        "FROM VALUES (0, 5L, X'43', X'7B7D'), (1, 5L, NULL, X'FF') AS records(partition, offset, key, value)"
    )
    messages_df = messages_from_records(records_df)
    assert messages_df.dtypes == list(EVENT_MESSAGES.columns.items())
    assert to_multiset(
        index_by("message_id", messages_df).values(),
        "msg_key",
        "payload",
        "received_at",
    ) == {
        ("C", "{}", datetime(2025, 1, 1)): 1,
        (None, "\ufffd", datetime(2025, 1, 1)): 1,
    }
