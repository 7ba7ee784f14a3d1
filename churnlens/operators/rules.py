"""The three risk rules. Batch and streaming detection share these definitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import scoring
from churnlens.functions.scoring import SeverityBands
from churnlens.functions.text import map_with_default

# Grouping key for event counts. Values come from the events, so a change of name, MRR or plan starts a new group.
ACCOUNT_COLUMNS = ("customer_id", "customer_name", "mrr", "plan")

# Watermark delay: how far an event may lag the latest event time and still be counted by a streaming job.
ALLOWED_LATENESS = timedelta(minutes=5)


@dataclass(frozen=True)
class Rule:
    """Flags each sliding window in which an account has too many, or too few, events of one type.

    Windows are start-inclusive, end-exclusive and aligned to the Unix epoch. ``evidence``
    lists the event columns that are aggregated for the alert.
    """

    alert_type: str
    event_type: str
    length: timedelta
    slide: timedelta
    threshold: int
    score: Callable[[], Column]
    evidence: tuple[str, ...] = ()
    flags_too_few: bool = False

    def __post_init__(self) -> None:
        if (
            not timedelta(0) < self.slide <= self.length
            or self.slide.microseconds
            or self.length % self.slide
        ):
            raise ValueError(
                "a window must last a whole number of slides, and a slide a whole number of seconds"
            )

    @property
    def length_seconds(self) -> int:
        return int(self.length.total_seconds())

    @property
    def slide_seconds(self) -> int:
        return int(self.slide.total_seconds())

    def flags(self, event_count: Column) -> Column:
        return (
            event_count <= self.threshold
            if self.flags_too_few
            else event_count >= self.threshold
        )


INCIDENT = Rule(
    alert_type="incident",
    event_type="error",
    length=timedelta(hours=1),
    slide=timedelta(minutes=10),
    threshold=5,
    score=lambda: scoring.incident_risk(F.col("event_count")),
    evidence=("severity", "error_type"),
)
SUPPORT = Rule(
    alert_type="support",
    event_type="support_ticket",
    length=timedelta(hours=24),
    slide=timedelta(hours=1),
    threshold=3,
    score=lambda: scoring.support_risk(F.col("event_count"), F.col("max_open_hours")),
    evidence=("severity", "open_hours"),
)
SILENT_CHURN = Rule(
    alert_type="silent_churn",
    event_type="login",
    length=timedelta(days=7),
    slide=timedelta(days=1),
    threshold=3,
    score=lambda: scoring.silent_churn_risk(F.col("event_count")),
    evidence=("features_used",),
    flags_too_few=True,
)
ALL_RULES = (INCIDENT, SUPPORT, SILENT_CHURN)


def value_by_rule(
    rules: Sequence[Rule],
    value_func: Callable[[Rule], Column | int | str],
    key_col: str = "alert_type",
) -> Column:
    """Build a column holding the value for each row's rule, looked up by ``alert_type`` or ``event_type``."""
    mapping = {getattr(rule, key_col): value_func(rule) for rule in rules}
    if len(mapping) < len(rules):
        raise ValueError(f"rules that run together must differ in {key_col}")
    return (
        F.lit(*mapping.values())
        if len(mapping) == 1
        else map_with_default(F.col(key_col), mapping, None)
    )


def get_required_fields(rules: Sequence[Rule]) -> list[str]:
    return list(
        dict.fromkeys(
            [*ACCOUNT_COLUMNS, *(name for rule in rules for name in rule.evidence)]
        )
    )


def evidence_column(rules: Sequence[Rule], name: str, data_type: str) -> Column:
    """Return the named column for events whose rule uses it as evidence, and null otherwise."""
    event_types = [rule.event_type for rule in rules if name in rule.evidence]
    return (
        F.when(F.col("event_type").isin(event_types), F.col(name))
        if event_types
        else F.lit(None).cast(data_type)
    )


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null customer id and event timestamp."""
    return events.filter("customer_id IS NOT NULL AND event_ts IS NOT NULL")


def flag_and_score(
    window_totals: DataFrame, rules: Sequence[Rule], bands: SeverityBands
) -> DataFrame:
    """Filter to the windows flagged by their rule and add ``risk_score`` and ``severity``."""
    return (
        window_totals.filter(
            value_by_rule(rules, lambda rule: rule.flags(F.col("event_count")))
        )
        .withColumn("risk_score", value_by_rule(rules, lambda rule: rule.score()))
        .withColumn("severity", bands.classify(F.col("risk_score")))
    )
