"""Generate a small export of edge-case rows. All names, texts and malformed messages are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from tests.helpers import NOW

HOT_CUSTOMER_ID = "C-0"
NAMES = [
    "Plain Ltd",
    "Ünïcode 😀 GmbH",
    '100% "Quoted" {Braces}',
    "Trailing ",
    "",
    "$1 \\ back",
    "Other Inc",
]
PLANS = ["starter", "pro", "enterprise", "ENTERPRISE", "pro-plus 2x", "", "éco"]
AMOUNTS = [
    "0",
    "-1",
    "-0.5",
    "-125",
    "2999.99",
    "3000",
    "3000",
    "12500",
    "99999999.99",
    "0.01",
]
SEVERITIES = ["low", "medium", "high", "critical"] * 3 + ["HIGH", "urgent", "😀", "～"]
ALERT_TYPES = ["incident", "support", "silent_churn"] * 2 + [
    "late_payment",
    "Incident",
    "two_part-name",
]
DRAFTS = [
    *(
        "CONFIDENCE: 85",
        "confidence 150",
        "Confidence: 0.85",
        "**Confidence:** 85",
        "confidence:\n\t100",
    ),
    *(
        "No confidence yet. Confidence::007%",
        "confidence ٣",
        "confidence: " + "9" * 30,
        "Confidence:\v40",
    ),
    *("", " \t padded \r\nsecond line", " kept ", "😀" * 4000, "é" * 4001),
]
WORDS = "invoice export login ticket error plan credit seats outage renewal Customer alert severity 100".split()
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    "PING",
    '{"customer_id": "C-1", "event_ty',
    "{'customer_id': 'C-1'}",
]


def build_edge_case_rows(seed=7):
    generator = _RowGenerator(seed)
    events = generator.events()
    knowledge = generator.knowledge()
    return {
        "customers": generator.customers(),
        "customer_feed": generator.customer_feed(),
        "customer_events": events,
        "event_messages": generator.messages(events),
        "event_buffer": generator.buffer(events),
        "delivery_reports": generator.reports(events),
        "alerts": generator.alerts(),
        "alert_requests": generator.alert_requests(),
        "interventions": generator.interventions(),
        "review_actions": generator.review_actions(),
        "knowledge_base": knowledge,
        "search_requests": generator.searches(knowledge),
        "documents": [
            {"doc_id": 30 - i, "text": text}
            for i, text in enumerate([None, *generator.texts(40)])
        ],
        "intervention_requests": generator.intervention_requests(),
    }


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.numbers = np.random.default_rng(seed)
        self.subjects = self.numbers.normal(size=(4, 384))

    def pick(self, *options):
        return self.random.choice(options)

    def time(self, days, step=timedelta(hours=12)):
        """Return a timestamp on a coarse grid with microsecond jitter, so ties and window boundaries are common."""
        steps = self.random.randrange(-1, int(timedelta(days) / step))
        return NOW - steps * step + timedelta(microseconds=self.pick(0, 0, 0, 1, -1))

    def customer_id(self):
        return self.pick(HOT_CUSTOMER_ID, *[f"C-{self.random.randrange(22)}"] * 2)

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def customers(self):
        return [
            {
                "id": f"C-{i}",
                "name": NAMES[i % len(NAMES)],
                "mrr": Decimal(AMOUNTS[(i + 7) % len(AMOUNTS)]),
                "plan": self.pick(*PLANS),
                "industry": self.pick("mining", "", None),
                "created_at": self.time(400),
                "updated_at": self.pick(None, self.time(30)),
            }
            for i in range(20)
        ]

    def customer_feed(self):
        rows = [
            {
                "change_id": i - 40,
                "customer_id": self.pick(
                    *[self.customer_id()] * 9, None, "", "😀" * 20, "x" * 21, "c-1"
                ),
                "name": self.pick(*NAMES * 2, None, "n" * 100, "n" * 101),
                "mrr": self.pick(
                    *map(Decimal, AMOUNTS * 2),
                    None,
                    Decimal(100_000_000),
                    Decimal(-100_000_000),
                ),
                "plan": self.pick(*PLANS * 2, None, "p" * 21),
                "industry": self.pick("mining", "", None, None, "i" * 50, "i" * 51),
                "changed_at": self.pick(None, self.time(2), self.time(2)),
            }
            for i in range(120)
        ]
        return self.with_copies(rows)

    def events(self):
        rows = []
        # One burst falls in New York's daylight saving time (DST) gap.
        for start in [
            datetime(2024, 3, 10, 2, 30),
            *(self.time(35) for _ in range(110)),
        ]:
            customer_id = self.customer_id()
            event_type = self.pick(
                "error",
                "error",
                "support_ticket",
                "login",
                "login",
                "Error",
                "login ",
                None,
            )
            account = {
                "customer_name": self.pick(*NAMES[:2], None),
                "mrr": self.pick(10.5, None),
                "plan": "pro",
            }
            for _ in range(self.pick(1, 2, 3, 4, 6, 9)):
                event_ts = start + timedelta(
                    minutes=self.pick(0, 0, 5, 10, 59, 60),
                    microseconds=self.pick(0, 250_000),
                )
                event = {
                    "event_id": f"e{len(rows)}",
                    "customer_id": customer_id,
                    "event_type": event_type,
                    "severity": self.pick(*SEVERITIES),
                    "event_ts": event_ts,
                    "error_type": self.pick(
                        "timeout", "Timeout", "a,b", "😀", "～", ""
                    ),
                    "error_count": self.pick(1, 10),
                    "ticket_id": self.pick("T1", "T2"),
                    "ticket_subject": self.pick(
                        "two\nlines", 'a "}" brace', "s" * 4000
                    ),
                    "open_hours": self.pick(-1, 23, 24, 25, 2**31 - 1, None),
                    "features_used": self.pick(1, 2, 2**31 - 1, None),
                }
                event = {
                    name: None if self.random.random() < 0.04 else value
                    for name, value in event.items()
                }
                delay = timedelta(minutes=self.pick(0, 0, 0, 0, 5, 6, -3, 3000))
                rows.append({**event, **account, "received_at": event_ts + delay})
        return self.with_copies(rows)

    def payload(self, event):
        fields = {
            name: value
            for name, value in event.items()
            if name not in ("event_ts", "received_at")
        }
        if ts := event["event_ts"]:
            iso_timestamps = [
                f"{ts.isoformat()}Z",
                ts.isoformat(),
                f"{(ts + timedelta(hours=5.5)).isoformat()}+05:30",
            ]
            fields["timestamp"] = self.pick(
                *iso_timestamps * 12, "2025-02-30T00:00:00Z", str(ts), "", 17
            )
        fields |= self.pick(
            *[{}] * 12,
            {"mrr": "10.5"},
            {"open_hours": [25]},
            {"client": {"event_type": "login"}},
        )
        text = json.dumps(
            fields, ensure_ascii=self.pick(True, False), indent=self.pick(None, None, 1)
        )
        escaped = text.replace('"error"', '"\\u0065rror"').replace(
            '"critical"', '"cr\\u0069tical"'
        )
        return self.pick(
            *[text] * 25,
            escaped,
            escaped,
            f"{text} trailing",
            f"[{text}]",
            self.pick(*NON_OBJECT_PAYLOADS),
        )

    def messages(self, events):
        return [
            {
                "message_id": i,
                "topic_partition": i % 3,
                "msg_key": event["customer_id"],
                "payload": self.payload(event),
                "received_at": event["received_at"],
            }
            for i, event in enumerate(events)
        ]

    def buffer(self, events):
        error_events = [event for event in events if event["event_type"] == "error"]
        return [
            {
                "id": 3 * i - 9,
                "customer_id": self.customer_id(),
                "event_json": self.payload(self.pick(*error_events)) or "{",
                "buffered_at": self.time(3),
                "attempts": self.pick(0, 0, 0, -3, 17, 18, 19, 20, 21, None),
                "status": self.pick(
                    *["pending"] * 6, "failed_permanent", "Pending", None
                ),
                "last_error": self.pick("old error", None),
            }
            for i in range(60)
        ]

    def reports(self, events):
        targets = [{"event_id": self.pick(*events)["event_id"]} for _ in range(50)] * 2
        targets += [
            {"buffer_id": 3 * i - 9}
            for i in range(62)
            for _ in range(self.pick(0, 1, 2, 4, 30))
        ]
        rows = [
            {
                "report_id": i,
                **target,
                "delivered": self.random.random() < 0.08,
                "error": self.pick(f"error {i}", "", None),
                "reported_at": self.time(1),
            }
            for i, target in enumerate(targets)
        ]
        return self.with_copies(rows)

    def alerts(self):
        rows = [
            {
                "id": alert_id,
                "customer_id": self.customer_id(),
                "alert_type": self.pick(*ALERT_TYPES),
                "severity": self.pick(*SEVERITIES),
                "risk_score": self.pick(0, 39, 40, 74, 75, 89, 90, 100, 101),
                "details": self.pick(
                    None, "", '{"note": "100% é\\n"}', json.dumps({"log": "x" * 40_000})
                ),
                "status": self.pick(*["open"] * 6, "closed", "in_progress", "Open"),
                "created_at": self.time(150),
                "updated_at": self.pick(None, self.time(5)),
            }
            for alert_id in [-(2**63), 2**63 - 1, *range(200)]
        ]
        return rows + [{**row, "id": 1000 + i} for i, row in enumerate(rows[:6])]

    def interventions(self):
        # January has no outcomes, so February has no prior month to compare against.
        outcome_times = [
            None,
            datetime(2024, 11, 30, 23, 59, 59, 999_999),
            datetime(2024, 12, 1),
            datetime(2025, 2, 9),
        ]
        return [
            {
                "id": intervention_id,
                "alert_id": self.pick(5, *[self.random.randrange(100, 225)] * 2),
                "action": self.pick(*DRAFTS),
                "ai_reasoning": self.pick(None, "", "😀" * 501),
                "approved_by": self.pick("auto", "pending_human_review", "sam"),
                "status": self.pick(
                    "pending", "pending", "approved", "sent", "rejected"
                ),
                "outcome": self.pick(
                    "retained", "retained", "churned", "rejected", "Retained", None
                ),
                "approved_at": self.pick(None, self.time(150), self.time(40)),
                "outcome_at": self.pick(*outcome_times),
                "created_at": self.time(56, timedelta(days=7)),
            }
            for intervention_id in [-(2**63), 2**63 - 1, *range(110)]
        ]

    def alert_requests(self):
        valid_details = [
            None,
            "{}",
            "[1, 2]",
            '"text"',
            "null",
            " 5 ",
            '{"a": 1, "a": 2}',
        ]
        rows = [
            {
                "request_id": i,
                "customer_id": self.pick(
                    *[self.customer_id()] * 8, None, "c-1", "C-1 "
                ),
                "alert_type": self.pick(*ALERT_TYPES, None, "😀" * 30, "t" * 31),
                "severity": self.pick(*SEVERITIES, None, "s" * 21),
                "risk_score": self.pick(0, 50, 50, 100, None, -1, 101),
                "details": self.pick(
                    *valid_details * 2,
                    "",
                    "{'a': 1}",
                    '{"a": 1',
                    "{} {}",
                    "1,2",
                    "1]",
                    "see ticket",
                ),
                "requested_at": self.time(3),
            }
            for i in range(120)
        ]
        return self.with_copies(rows)

    def intervention_requests(self):
        rows = [
            {
                "request_id": i,
                "alert_id": self.pick(
                    5, 5, 2**63 - 1, None, 999, self.random.randrange(200)
                ),
                "action": self.pick(*DRAFTS, None),
                "ai_reasoning": self.pick(None, "", " note "),
                "approved_by": self.pick(
                    None, "auto", "", " Sam ", "😀" * 50, "s" * 50 + " "
                ),
                "requested_at": self.time(3),
            }
            for i in range(60)
        ]
        return self.with_copies(
            rows + [{**row, "request_id": -row["request_id"]} for row in rows[1:9]]
        )

    def review_actions(self):
        rows = [
            {
                "action_id": i,
                "kind": self.pick(
                    "approve",
                    "reject",
                    "edit",
                    "edit",
                    "edit",
                    "outcome",
                    "resolve",
                    "APPROVE",
                ),
                "alert_id": self.pick(None, 5, self.random.randrange(90, 210)),
                "intervention_id": self.pick(
                    None, 3, *[self.random.randrange(70, 112)] * 6
                ),
                "actor": self.pick("sam", "kit", None),
                "outcome": self.pick("retained", "churned", None),
                "edited_text": self.pick(f" edit {i} ", f"édit\n{i}", "", None),
                "acted_at": self.time(2),
            }
            for i in range(260)
        ]
        return self.with_copies(rows)

    def texts(self, count):
        base_texts = [
            " ".join(self.random.choices(WORDS, k=self.pick(1, 5, 30, 3000)))
            for _ in range(count - 8)
        ]
        return [
            *base_texts,
            *base_texts[:4],
            "",
            "… —",
            "İstanbul K naïve_word",
            base_texts[0].upper(),
        ]

    def vectors(self, count):
        samples = self.subjects[
            self.numbers.integers(4, size=count - 9)
        ] + self.numbers.normal(0, 0.5, (count - 9, 384))
        normalized = (
            (samples / np.linalg.norm(samples, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
        invalid = [
            [value, *normalized[0][1:]]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ]
        return [
            *normalized,
            [4 * value for value in normalized[1]],
            [0.0] * 384,
            None,
            [],
            normalized[0][:383],
            *invalid,
        ]

    def knowledge(self):
        vectors = self.vectors(53)
        return [
            {
                "id": 100 - 2 * i,
                "content": content,
                "category": self.pick("playbook", "past_case", "odd, category"),
                "embedding": vector,
                "created_at": NOW,
            }
            for i, (content, vector) in enumerate(
                zip(self.texts(60), vectors + [vectors[2]] * 7, strict=True)
            )
        ]

    def searches(self, knowledge):
        vectors = [
            *self.vectors(28),
            knowledge[2]["embedding"],
            knowledge[2]["embedding"],
        ]
        return [
            {
                "search_id": i,
                "alert_id": self.pick(None, 999, *[self.random.randrange(12)] * 8),
                "query_text": text,
                "embedding": vector,
                "requested_at": NOW - timedelta(days=i // 28),
            }
            for i, (text, vector) in enumerate(
                zip([None, "😀" * 101, *self.texts(28)], vectors, strict=True)
            )
        ]
