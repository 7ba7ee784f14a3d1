"""Train, save and apply the retention model and the inactivity (silence) model.

Each training run publishes a release containing the model and its evaluation metrics on held-out data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.times import utc_literal
from churnlens.operators import interventions, learning, outcomes
from churnlens.operators.signals import WEEK
from churnlens.session import run_concurrently
from churnlens.sources.scratch import materialize
from churnlens.sources.store import Store
from churnlens.tables import ALERTS, CUSTOMERS, INTERVENTIONS, MODEL_QUALITY

RETENTION_MODEL = "retention_model"
SILENCE_MODEL = "silence_model"


def train_retention_model(store: Store, cutoff: datetime) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and return the interventions created since, with ``p_retained``."""
    features_df = materialize(_load_retention_features(store))
    label = F.col("outcome") == "retained"
    is_before_cutoff = (F.col("created_at") < utc_literal(cutoff)) & (
        F.col("outcome_at") < utc_literal(cutoff)
    )
    model = learning.train(
        outcomes.decided(features_df).filter(is_before_cutoff),
        learning.RETENTION_FEATURES,
        label,
    )
    scored_df = _score_retention(features_df, model, cutoff)
    _publish_model(
        store,
        RETENTION_MODEL,
        model,
        learning.quality(outcomes.decided(scored_df), F.col("p_retained"), label),
    )
    return scored_df


def score_retention(store: Store, since: datetime) -> DataFrame:
    """Predict ``p_retained`` with the saved model for interventions created at or after ``since``."""
    return _score_retention(
        _load_retention_features(store), load_model(store, RETENTION_MODEL), since
    )


def train_silence_model(store: Store, events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on login inactivity in the week before ``cutoff`` and return ``p_silent`` for the week after it."""
    features_df = materialize(
        learning.build_inactivity_features(events, [cutoff - WEEK, cutoff])
    )
    is_current = F.col("cutoff") == utc_literal(cutoff)
    label = F.col("went_silent")
    model = learning.train(
        features_df.filter(~is_current), learning.INACTIVITY_FEATURES, label
    )
    scored_df = learning.with_probability(
        features_df.filter(is_current), model, "p_silent"
    )
    _publish_model(
        store,
        SILENCE_MODEL,
        model,
        learning.quality(scored_df, F.col("p_silent"), label),
    )
    return scored_df


def score_silence(store: Store, events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each customer's ``p_silent`` with the saved model for the week starting at ``cutoff``."""
    features_df = learning.build_inactivity_features(events, [cutoff]).drop(
        "went_silent"
    )
    return learning.with_probability(
        features_df, load_model(store, SILENCE_MODEL), "p_silent"
    )


def load_model(store: Store, name: str) -> PipelineModel:
    release = store.latest_release(name)
    if release is None:
        raise FileNotFoundError(f"no {name} has been trained in {store.root}")
    return PipelineModel.load(release.path("model"))


def _load_retention_features(store: Store) -> DataFrame:
    history_df = interventions.build_intervention_history(
        store.read(INTERVENTIONS), store.read(ALERTS), store.read(CUSTOMERS)
    )
    return learning.build_retention_features(history_df)


def _score_retention(
    features_df: DataFrame, model: PipelineModel, since: datetime
) -> DataFrame:
    return learning.with_probability(
        features_df.filter(F.col("created_at") >= utc_literal(since)),
        model,
        "p_retained",
    )


def _publish_model(
    store: Store, name: str, model: PipelineModel, metrics_df: DataFrame
) -> None:
    with store.new_release(name) as release:
        run_concurrently(
            store.spark,
            lambda: model.write().session(store.spark).save(release.path("model")),
            lambda: release.replace(MODEL_QUALITY, metrics_df),
        )
