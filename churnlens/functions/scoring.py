"""Column expressions for risk scores, severity bands and alert priority."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severities in ascending order. Mild alerts get an automated response; urgent alerts require human review.
SEVERITIES = ("low", "medium", "high", "critical")
MILD_SEVERITIES = ("low", "medium")
URGENT_SEVERITIES = ("high", "critical")

# Weights for the three risk scores, each of which ranges from 0 to 100.
MAX_SCORE = 100
POINTS_PER_ERROR = 12
POINTS_PER_TICKET = 20
POINTS_FOR_OLD_TICKET = 20
OLD_TICKET_HOURS = 24
POINTS_OFF_PER_LOGIN = 5

# Minimum monthly recurring revenue (MRR) for a high-value account.
HIGH_VALUE_MRR = 3000

# Floating-point metrics are rounded to this many decimal places so they compare equal across runs.
DECIMALS = 6


@dataclass(frozen=True)
class SeverityBands:
    """Minimum risk score for each severity above ``low``."""

    critical: int = 90
    high: int = 75
    medium: int = 40

    def __post_init__(self) -> None:
        if not self.medium <= self.high <= self.critical:
            raise ValueError(
                f"a higher score must never give a milder severity: {self}"
            )

    def classify(self, score: Column) -> Column:
        return (
            F.when(score >= self.critical, "critical")
            .when(score >= self.high, "high")
            .when(score >= self.medium, "medium")
            .otherwise("low")
        )


DEFAULT_BANDS = SeverityBands()


def _clamp_score(points: Column) -> Column:
    return F.greatest(F.least(points, F.lit(MAX_SCORE)), F.lit(0)).cast("int")


def incident_risk(errors: Column) -> Column:
    return _clamp_score(errors * POINTS_PER_ERROR)


def support_risk(tickets: Column, max_open_hours: Column) -> Column:
    points = tickets * POINTS_PER_TICKET
    return _clamp_score(
        F.when(
            max_open_hours > OLD_TICKET_HOURS, points + POINTS_FOR_OLD_TICKET
        ).otherwise(points)
    )


def silent_churn_risk(logins: Column) -> Column:
    return _clamp_score(MAX_SCORE - logins * POINTS_OFF_PER_LOGIN)


def priority_score(risk_score: Column, mrr: Column) -> Column:
    """Return the risk score weighted by ``ln(mrr + 1)``, or null if the logarithm is undefined."""
    return round_metric(risk_score * F.ln((mrr + 1).cast("double")))


def severity_rank(severity: Column) -> Column:
    """Rank a severity from 1 (low) to 4 (critical). Any other value returns 0 or null."""
    return F.array_position(F.lit(list(SEVERITIES)), severity).cast("int")


def severity_from_rank(rank: Column) -> Column:
    return F.get(F.lit(list(SEVERITIES)), rank - 1)


def round_metric(value: Column) -> Column:
    return F.round(value, DECIMALS)
