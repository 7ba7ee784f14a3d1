"""Queries that train models on historical data and return their predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.signals import WEEK
from churnlens.plans.predictions import train_retention_model, train_silence_model
from churnlens.queries import SNAPSHOT_TIME
from churnlens.sources.store import Store
from churnlens.tables import CUSTOMER_EVENTS

# Time-based train/test split: models train on data before these cutoffs and are evaluated on data from then on.
RETENTION_CUTOFF = SNAPSHOT_TIME - 4 * WEEK
INACTIVITY_CUTOFF = SNAPSHOT_TIME - WEEK


def retention_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Predict the customer retention probability for each intervention since the cutoff."""
    predictions = train_retention_model(Store.trial(spark, data_dir), cutoff)
    return predictions.selectExpr("id AS intervention_id", "outcome", "p_retained")


def silence_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = INACTIVITY_CUTOFF
) -> DataFrame:
    """Return each customer's predicted probability of no login in the week from the cutoff, and the actual label."""
    store = Store.trial(spark, data_dir)
    predictions = train_silence_model(store, store.read(CUSTOMER_EVENTS), cutoff)
    return predictions.select("customer_id", "prior_logins", "went_silent", "p_silent")
