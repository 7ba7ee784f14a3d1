"""Features, training and scoring for the retention and inactivity models. Both are MLlib logistic regressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import round_metric
from churnlens.functions.times import hours_between, utc_literal
from churnlens.operators.rules import filter_attributable_events
from churnlens.operators.signals import WEEK

_RETENTION_CATEGORIES = ("alert_type", "severity", "plan", "industry")
RETENTION_FEATURES = (*_RETENTION_CATEGORIES, "risk", "revenue")

# Event count features as (event type, window start, window end), with bounds in days before the cutoff.
_ACTIVITY_WINDOWS = {
    "logins_last_3_days": ("login", 3, 0),
    "logins_last_week": ("login", 7, 0),
    "logins_2_weeks_ago": ("login", 14, 7),
    "logins_3_weeks_ago": ("login", 21, 14),
    "errors_last_week": ("error", 7, 0),
    "tickets_last_week": ("support_ticket", 7, 0),
}
_DAY = timedelta(days=1)
_LOOKBACK_DAYS = max(start for _, start, _ in _ACTIVITY_WINDOWS.values())
INACTIVITY_FEATURES = (*_ACTIVITY_WINDOWS, "days_since_login")

_HASH_BUCKETS = 1 << 12
_REG_PARAM = 0.003


def build_retention_features(history: DataFrame) -> DataFrame:
    """Build intervention features from alert and account data only, scaled to share one regularization penalty."""
    features = {name: F.lower(F.trim(name)) for name in _RETENTION_CATEGORIES}
    features["risk"] = F.col("risk_score") / 25
    features["revenue"] = (
        F.log1p(F.greatest(F.col("mrr").cast("double"), F.lit(0.0))) / 2
    )
    return history.withColumns(features).select(
        "id", "created_at", "outcome", "outcome_at", *RETENTION_FEATURES
    )


def build_inactivity_features(
    events: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Build activity features for each cutoff and each customer with events before it.

    The ``went_silent`` label means no logins in the following week. All cutoffs share one pass over the events.
    """
    event_ts = F.col("event_ts")
    is_login = F.col("event_type") == "login"

    def summarize_activity(cutoff: datetime) -> Column:
        def count_events(event_type: str, start: timedelta, end: timedelta) -> Column:
            time_filter = f"event_ts >= TIMESTAMP_NTZ '{cutoff + start}' AND event_ts < TIMESTAMP_NTZ '{cutoff + end}'"
            return F.expr(f"count_if(event_type = '{event_type}' AND {time_filter})")

        is_before_cutoff = event_ts < utc_literal(cutoff)
        return F.struct(
            utc_literal(cutoff).alias("cutoff"),
            F.bool_or(is_before_cutoff).alias("seen"),
            F.max(F.when(is_login & is_before_cutoff, event_ts)).alias("last_login"),
            (count_events("login", timedelta(0), WEEK) == 0).alias("went_silent"),
            *(
                count_events(kind, -start * _DAY, -end * _DAY).alias(name)
                for name, (kind, start, end) in _ACTIVITY_WINDOWS.items()
            ),
        )

    days_since_login = F.least(
        hours_between(F.col("last_login"), F.col("cutoff")) / 24, F.lit(_LOOKBACK_DAYS)
    )
    return (
        filter_attributable_events(events)
        .groupBy("customer_id")
        .agg(F.array(*map(summarize_activity, cutoffs)).alias("summaries"))
        .select("customer_id", F.inline("summaries"))
        .filter("seen")
        .select(
            "customer_id",
            "cutoff",
            "went_silent",
            F.col("logins_last_week").alias("prior_logins"),
            *(F.log1p(name).alias(name) for name in _ACTIVITY_WINDOWS),
            F.log1p(days_since_login).alias("days_since_login"),
        )
    )


def train(examples: DataFrame, features: Sequence[str], label: Column) -> PipelineModel:
    """Fit a binary classifier for ``label``. Features are hashed, so unseen values need no special handling."""
    # One dummy row per class keeps the model defined when the training set is empty or has a single class.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    labelled = examples.select(*features, label.cast("double").alias("label"))
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
        ),
        LogisticRegression(
            regParam=_REG_PARAM,
            standardization=False,
            family="binomial",
            maxIter=50,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(
        labelled.unionByName(dummy_examples, allowMissingColumns=True)
    )


def with_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    probability = round_metric(vector_to_array(F.col("probability"))[1])
    return model.transform(df).select(*df.columns, probability.alias(output_column))


def quality(predictions: DataFrame, probability: Column, label: Column) -> DataFrame:
    """Return one row of evaluation metrics. ROC AUC is approximated using probability bins of width 0.0001."""
    y_true = label.cast("int")
    bins = predictions.groupBy(F.round(probability, 4).alias("step")).agg(
        F.sum(y_true).alias("positives"),
        F.sum(1 - y_true).alias("negatives"),
        F.sum(probability).alias("chances"),
        F.sum(F.pow(probability - y_true, 2)).alias("squared_errors"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    num_examples = F.sum(F.col("positives") + F.col("negatives"))
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.coalesce(num_examples, F.lit(0)).alias("cases"),
        round_metric(F.sum("positives") / num_examples).alias("positive_share"),
        round_metric(F.sum("chances") / num_examples).alias("mean_chance"),
        round_metric(F.sum("squared_errors") / num_examples).alias("brier_score"),
        round_metric(
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives")
            )
        ).alias("auc"),
    )
