"""Intervention effectiveness metrics: retention, response times, protected revenue and model calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import round_metric
from churnlens.functions.text import extract_confidence
from churnlens.functions.times import hours_between, month_label, month_start
from churnlens.operators.accounts import with_customer
from churnlens.operators.interventions import AUTO_APPROVER, with_alert
from churnlens.tables import MONEY_TOTAL

WAIT_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def decided(interventions: DataFrame) -> DataFrame:
    """Return interventions with a known outcome of retained or churned."""
    return interventions.filter("outcome IN ('retained', 'churned')")


def _is_retained() -> Column:
    return F.col("outcome") == "retained"


def _month_over_month_change(metric: Column) -> Column:
    """Return the change from the previous calendar month, or null if it is missing. Expects one row per ``month``."""
    month_window = Window.orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    return F.when(is_consecutive, metric - F.lag(metric).over(month_window))


def monthly_retention(interventions: DataFrame) -> DataFrame:
    """Compute the retention rate among known outcomes and its month-over-month change, per outcome month."""
    retention_rate = F.expr("retained / (retained + churned)")
    return (
        decided(interventions)
        .filter("outcome_at IS NOT NULL")
        .groupBy(month_start(F.col("outcome_at")).alias("month"))
        .agg(
            F.count_if(_is_retained()).alias("retained"),
            F.count_if(~_is_retained()).alias("churned"),
        )
        .select(
            month_label(F.col("month")).alias("outcome_month"),
            "retained",
            "churned",
            round_metric(retention_rate).alias("retention_rate"),
            round_metric(_month_over_month_change(retention_rate)).alias("rate_change"),
        )
    )


def _approval_wait_times(interventions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return approved interventions with ``wait_hours`` since the alert, excluding approvals that predate it."""
    approved_df = with_alert(interventions, alerts).filter(
        "approved_at >= alert_created_at"
    )
    return approved_df.withColumn(
        "wait_hours", hours_between(F.col("alert_created_at"), F.col("approved_at"))
    )


def monthly_response_time(interventions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute mean hours from alert to approval and the month-over-month change, per approval month."""
    return (
        _approval_wait_times(interventions, alerts)
        .groupBy(month_start(F.col("approved_at")).alias("month"))
        .agg(F.count("*").alias("approvals"), F.avg("wait_hours").alias("mean"))
        .select(
            month_label(F.col("month")).alias("approval_month"),
            "approvals",
            round_metric(F.col("mean")).alias("avg_hours"),
            round_metric(_month_over_month_change(F.col("mean"))).alias("hours_change"),
        )
    )


def manual_approval_wait_quantiles(
    interventions: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of manual approval wait time per plan and severity."""
    wait_times_df = _approval_wait_times(
        interventions.filter(F.col("approved_by") != AUTO_APPROVER), alerts
    )
    quantiles = F.percentile_approx(
        round_metric(F.col("wait_hours")),
        list(WAIT_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        with_customer(wait_times_df, customers)
        .groupBy("plan", "severity")
        .agg(
            F.count("*").alias("approvals"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(WAIT_QUANTILES)
            ),
        )
    )


def monthly_protected_revenue(
    interventions: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count distinct retained customers and sum their MRR per outcome month."""
    retained_df = (
        with_alert(
            interventions.filter(_is_retained() & F.isnotnull("outcome_at")), alerts
        )
        .select(month_start(F.col("outcome_at")).alias("month"), "customer_id")
        .distinct()
    )
    return (
        with_customer(retained_df, customers)
        .groupBy("month")
        .agg(
            F.count("*").alias("customers_retained"),
            F.sum("mrr").cast(MONEY_TOTAL).alias("mrr_protected"),
        )
        .select(
            month_label(F.col("month")).alias("outcome_month"),
            "customers_retained",
            "mrr_protected",
        )
    )


def handling_funnel(alerts: DataFrame, interventions: DataFrame) -> DataFrame:
    """Count the alerts that reached each funnel stage, per alert month and type."""
    stage_conditions = {
        "handled": F.lit(True),
        "automatic": F.col("approved_by") == AUTO_APPROVER,
        "approved": F.col("status").isin("approved", "sent"),
        "retained": _is_retained(),
    }
    stage_flags_df = interventions.groupBy(F.col("alert_id").alias("id")).agg(
        *(
            F.bool_or(condition).alias(name)
            for name, condition in stage_conditions.items()
        )
    )
    return (
        alerts.join(stage_flags_df, "id", "left")
        .groupBy(month_start(F.col("created_at")).alias("alert_month"), "alert_type")
        .agg(
            F.count("*").alias("alert_count"),
            *(F.count_if(name).alias(name) for name in stage_conditions),
        )
        .withColumn("alert_month", month_label(F.col("alert_month")))
        .withColumn(
            "automatic_share", round_metric(F.try_divide("automatic", "handled"))
        )
    )


def compute_calibration(interventions: DataFrame, band_width: int = 10) -> DataFrame:
    """Bin interventions by the confidence stated in their draft and compute each bin's observed retention rate."""
    confidence = F.col("stated")
    band_start = (
        F.floor(F.least(confidence, F.lit(99)) / band_width) * band_width
    ).cast("int")
    # The generator blocks predicate pushdown, so the confidence is extracted only once per draft.
    cases_df = (
        decided(interventions)
        .select(
            F.explode(F.array(extract_confidence(F.col("action")))).alias("stated"),
            "outcome",
        )
        .filter(confidence <= 100)
    )
    return (
        cases_df.groupBy(band_start.alias("band_start"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(_is_retained()).alias("retained"),
            round_metric(F.avg(confidence) / 100).alias("mean_confidence"),
        )
        .withColumn("retention_rate", round_metric(F.expr("retained / case_count")))
    )
