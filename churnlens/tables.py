"""Declared schemas of every table that the library reads or writes.

Schemas are never inferred. All timestamps are ``timestamp_ntz`` in UTC. A declared column that is missing
from a file is read as null, so exports from other systems can omit the internal metadata columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIME = "timestamp_ntz"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
EMBEDDING_DIMENSION = 384

# Partition value for rows whose source column is null. Some other tools can't read null partition directories.
DEFAULT_PARTITION = -1


def id_range(number: Column) -> Column:
    """Bucket ids into ranges of 2**20, modulo 256 to cap the partition count when ids are sparse."""
    return F.coalesce(
        F.pmod(F.shiftright(number, 20), F.lit(256)).cast("int"),
        F.lit(DEFAULT_PARTITION),
    )


def week(time: Column) -> Column:
    """Return the week index of a timestamp, counted from 0001-01-01."""
    return F.coalesce(
        (F.date_diff(time.cast("date"), F.expr("DATE '0001-01-01'")) / 7).cast("int"),
        F.lit(DEFAULT_PARTITION),
    )


class Folder(NamedTuple):
    """A hidden partition column, derived from an immutable source column and visible only on disk."""

    column: str
    of: Callable[[Column], Column]

    @property
    def name(self) -> str:
        return f"{self.of.__name__}_of_{self.column}"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, primary key and partitioning."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    folders: tuple[Folder, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> Table:
        """Return a copy of this table definition with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns. A source column missing from this table's schema is treated as null."""
        source_cols = {name: F.col(name) for name in self.columns}
        return df.withColumns(
            {
                part.name: part.of(source_cols.get(part.column, F.lit(None)))
                for part in self.folders
            }
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema, filling missing columns with null."""
        input_cols = set(df.columns)
        exprs = {
            name: f"`{name}`" if name in input_cols else "NULL" for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(1).select()).limit(0)


# Events and their raw messages.

EVENT_FIELDS = {
    "event_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "mrr": "double",
    "plan": "string",
    "industry": "string",
    "event_type": "string",
    "severity": "string",
    "event_ts": TIME,
    "error_type": "string",
    "error_count": "int",
    "ticket_subject": "string",
    "open_hours": "int",
    "session_duration_min": "int",
    "features_used": "int",
}

CUSTOMER_EVENTS = Table(
    "customer_events",
    {
        **EVENT_FIELDS,
        "session_id": "string",
        "ticket_id": "string",
        "received_at": TIME,
    },
)
UNADDRESSED_EVENTS = Table("unaddressed_events", CUSTOMER_EVENTS.columns)
DEDUPLICATED_EVENTS = Table(
    "unique_events", {"message_id": "bigint", **EVENT_FIELDS, "received_at": TIME}
)

EVENT_MESSAGES = Table(
    "event_messages",
    {
        "message_id": "bigint",
        "topic_partition": "int",
        "msg_key": "string",
        "payload": "string",
        "received_at": TIME,
    },
    key=("message_id",),
)
DECODED_MESSAGES = Table(
    "decoded_messages", {**EVENT_MESSAGES.columns, **EVENT_FIELDS, "fault": "string"}
)
BUFFER_ID_PARTITION = Folder("buffer_id", id_range)
PUBLISHED_MESSAGES = Table(
    "published_messages",
    {
        **EVENT_MESSAGES.columns,
        "event_id": "string",
        "wire_time": "string",
        "buffer_id": "bigint",
    },
    partition_by=("topic_partition",),
    folders=(BUFFER_ID_PARTITION,),
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    {
        "message_id": "bigint",
        "reason": "string",
        "msg_key": "string",
        "payload": "string",
        "received_at": TIME,
    },
    key=("message_id",),
)
EVENT_LOG = Table(
    "event_log",
    {
        "id": "bigint",
        "customer_id": "string",
        "event_type": "string",
        "severity": "string",
        "payload": "string",
        "received_at": TIME,
        "reason": "string",
        "shelf": "string",
        "log_month": "string",
    },
    partition_by=("shelf", "log_month"),
)

# Failed sends and the broker's delivery reports.

EVENT_BUFFER = Table(
    "event_buffer",
    {
        "id": "bigint",
        "customer_id": "string",
        "event_json": "string",
        "buffered_at": TIME,
        "attempts": "int",
        "status": "string",
        "last_error": "string",
        # Internal metadata: the buffered event and the last delivery report applied to the row.
        "event_id": "string",
        "last_reported_at": TIME,
        "last_report_id": "bigint",
    },
    key=("id",),
)
DELIVERY_REPORTS = Table(
    "delivery_reports",
    {
        "report_id": "bigint",
        "event_id": "string",
        "buffer_id": "bigint",
        "delivered": "boolean",
        "error": "string",
        "reported_at": TIME,
    },
)

# Customer accounts.

CUSTOMERS = Table(
    "customers",
    {
        "id": "string",
        "name": "string",
        "mrr": MONEY,
        "plan": "string",
        "industry": "string",
        "created_at": TIME,
        "updated_at": TIME,
        # Internal metadata: the last change feed record applied to the row.
        "last_changed_at": TIME,
        "last_change_id": "bigint",
    },
    key=("id",),
)
CUSTOMER_FEED = Table(
    "customer_feed",
    {
        "change_id": "bigint",
        "customer_id": "string",
        "name": "string",
        "mrr": "decimal(14,2)",
        "plan": "string",
        "industry": "string",
        "changed_at": TIME,
    },
)
VALID_CUSTOMER_RECORDS = Table(
    "valid_customer_records", CUSTOMER_FEED.columns, key=("change_id",)
)
REJECTED_CUSTOMER_RECORDS = Table(
    "rejected_customer_records",
    {**CUSTOMER_FEED.columns, "reasons": "string"},
    key=("change_id",),
)

# Alerts.

WINDOW_WEEK_PARTITION = Folder("window_end", week)

ALERTS = Table(
    "alerts",
    {
        "id": "bigint",
        "customer_id": "string",
        "alert_type": "string",
        "severity": "string",
        "risk_score": "int",
        "details": "string",
        "status": "string",
        "created_at": TIME,
        "updated_at": TIME,
        # Internal metadata: either the originating request, or the window flagged by a rule
        # and the customer attributes from that window's events.
        "request_id": "bigint",
        "window_start": TIME,
        "window_end": TIME,
        "event_count": "bigint",
        "seen_name": "string",
        "seen_mrr": "double",
        "seen_plan": "string",
    },
    key=("id",),
    folders=(Folder("id", id_range), WINDOW_WEEK_PARTITION),
)
RAISED_ALERTS = Table("raised_alerts", {"id": "bigint", "status": "string"})
ALERT_REPAIRS = Table(
    "alert_repairs",
    {"id": "bigint", "repair": "string", "previous_count": "bigint"},
    key=("id",),
)
DATABASE_ALERTS = ALERTS.only(
    "id",
    "customer_id",
    "alert_type",
    "severity",
    "risk_score",
    "details",
    "status",
    "created_at",
    "updated_at",
)
ALERT_REQUESTS = Table(
    "alert_requests",
    {
        "request_id": "bigint",
        "customer_id": "string",
        "alert_type": "string",
        "severity": "string",
        "risk_score": "int",
        "details": "string",
        "requested_at": TIME,
    },
)
VALID_ALERT_REQUESTS = Table(
    "valid_alert_requests", ALERT_REQUESTS.columns, key=("request_id",)
)
REJECTED_ALERT_REQUESTS = Table(
    "rejected_alert_requests",
    {**ALERT_REQUESTS.columns, "reasons": "string"},
    key=("request_id",),
)
FLAGGED_WINDOWS = Table(
    "flagged_windows",
    {
        "alert_type": "string",
        "customer_id": "string",
        "customer_name": "string",
        "mrr": "double",
        "plan": "string",
        "window_start": TIME,
        "window_end": TIME,
        "event_count": "bigint",
        "risk_score": "int",
        "severity": "string",
        "worst_severity": "string",
        "max_open_hours": "int",
        "avg_features_used": "double",
    },
    key=("window_start", "alert_type", "customer_id", "customer_name", "mrr", "plan"),
)
UNKNOWN_CUSTOMER_ALERTS = replace(FLAGGED_WINDOWS, name="unknown_customer_alerts")
SKIPPED_EVENTS = Table(
    "skipped_events", {**CUSTOMER_EVENTS.columns, "reason": "string"}
)
INACTIVITY_SIGNALS = Table(
    "silences", {"customer_id": "string", "last_seen": TIME, "silent_at": TIME}
)
PENDING_INACTIVITY_SIGNALS = Table("waiting_silences", INACTIVITY_SIGNALS.columns)
URGENT_SIGNALS = Table(
    "urgent_signals",
    {
        "message_id": "bigint",
        "signal_type": "string",
        "customer_id": "string",
        "event_ts": TIME,
        "customer_name": "string",
        "mrr": MONEY,
        "high_value": "boolean",
    },
)

# Interventions and reviews.

INTERVENTIONS = Table(
    "interventions",
    {
        "id": "bigint",
        "alert_id": "bigint",
        "action": "string",
        "ai_reasoning": "string",
        "approved_by": "string",
        "status": "string",
        "outcome": "string",
        "approved_at": TIME,
        "outcome_at": TIME,
        "created_at": TIME,
        # Internal metadata: the originating drafting job or request, the last edit time and the original text.
        "route": "string",
        "request_id": "bigint",
        "edited_at": TIME,
        "unreviewed_action": "string",
    },
    key=("id",),
    folders=(Folder("id", id_range), Folder("alert_id", id_range)),
)
DATABASE_INTERVENTIONS = INTERVENTIONS.only(
    *(
        name
        for name in INTERVENTIONS.columns
        if name not in ("route", "request_id", "edited_at", "unreviewed_action")
    )
)
INTERVENTION_REQUESTS = Table(
    "intervention_requests",
    {
        **INTERVENTIONS.only(
            "request_id", "alert_id", "action", "ai_reasoning", "approved_by"
        ).columns,
        "requested_at": TIME,
    },
)
REJECTED_INTERVENTIONS = Table(
    "rejected_interventions",
    {**INTERVENTION_REQUESTS.columns, "reasons": "string"},
    key=("request_id",),
)
REENGAGEMENT_RATES = Table(
    "reengagement_shares",
    {
        "alert_type": "string",
        "within_24h": "boolean",
        "interventions": "bigint",
        "reengaged_share": "double",
    },
)
DRAFTS = Table(
    "drafts",
    {
        "alert_id": "bigint",
        "route": "string",
        "action": "string",
        "ai_reasoning": "string",
        "confidence": "double",
        "doc_ids": "string",
        "error": "string",
        "drafted_at": TIME,
    },
    key=("alert_id",),
    folders=(Folder("alert_id", id_range),),
)
LLM_RESPONSES = Table(
    "replies",
    {"prompt_id": "bigint", "response": "string", "error": "string"},
    key=("prompt_id",),
)
REVIEW_ACTIONS = Table(
    "review_actions",
    {
        "action_id": "bigint",
        "kind": "string",
        "alert_id": "bigint",
        "intervention_id": "bigint",
        "actor": "string",
        "outcome": "string",
        "edited_text": "string",
        "acted_at": TIME,
    },
)
REVIEW_LOG = Table(
    "review_log", REVIEW_ACTIONS.columns, folders=(Folder("intervention_id", id_range),)
)

# Knowledge base and vector index.

KNOWLEDGE_BASE = Table(
    "knowledge_base",
    {
        "id": "bigint",
        "content": "string",
        "category": "string",
        "embedding": "array<float>",
        "metadata": "string",
        "created_at": TIME,
        # Internal metadata: the source corpus document or intervention.
        "source_id": "bigint",
    },
    key=("id",),
)
DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"}, key=("doc_id",))
SEARCH_REQUESTS = Table(
    "search_requests",
    {
        "search_id": "bigint",
        "alert_id": "bigint",
        "query_text": "string",
        "embedding": "array<float>",
        "requested_at": TIME,
    },
    key=("search_id",),
)
CELL_CENTROIDS = Table(
    "cell_centres",
    {"cell_id": "int", "centre": "array<double>", "anchor": "array<double>"},
)
CELL_ASSIGNMENTS = Table(
    "cell_members",
    {
        "id": "bigint",
        "category": "string",
        "embedding": "array<float>",
        "cell_id": "int",
        "centre_distance": "double",
        "digest": "binary",
    },
)
INDEX_STATE = Table(
    "index_state",
    {"table_version": "string", "fitted_documents": "bigint", "visits": "int"},
)

# Dashboard tables.

SUMMARY_METRICS = Table(
    "headline_figures",
    {
        "total_open_alerts": "bigint",
        "critical_alerts": "bigint",
        "high_alerts": "bigint",
        "medium_alerts": "bigint",
        "low_alerts": "bigint",
        "silent_churn": "bigint",
        "incidents": "bigint",
        "support_tickets": "bigint",
        "mrr_at_risk": MONEY_TOTAL,
        "mrr_at_risk_by_customer": MONEY_TOTAL,
        "pending_reviews": "bigint",
    },
)
LIVE_METRICS = Table(
    "live_figures",
    {
        "severity": "string",
        "alert_type": "string",
        "open_alerts": "bigint",
        "customers_at_risk": "bigint",
        "mrr_at_risk_by_customer": MONEY_TOTAL,
        "latest_alert_at": TIME,
    },
)
TOP_ALERTS = Table(
    "top_alerts",
    {
        "priority_rank": "int",
        "id": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "mrr": MONEY,
        "plan": "string",
        "alert_type": "string",
        "severity": "string",
        "risk_score": "int",
        "details": "string",
        "status": "string",
        "created_at": TIME,
        "priority_score": "double",
    },
)
REVIEW_QUEUE = Table(
    "review_queue",
    {
        "id": "bigint",
        "queue_position": "bigint",
        **DATABASE_INTERVENTIONS.columns,
        "alert_type": "string",
        "severity": "string",
        "risk_score": "int",
        "customer_name": "string",
        "mrr": MONEY,
        "reasoning_preview": "string",
    },
)

# Model evaluation metrics on held-out data.

MODEL_QUALITY = Table(
    "model_quality",
    {
        "cases": "bigint",
        "positive_share": "double",
        "mean_chance": "double",
        "brier_score": "double",
        "auc": "double",
    },
)
