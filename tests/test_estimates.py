"""Validate approximate quantiles and the retention and inactivity models against ground truth."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions.times import utc_literal
from churnlens.plans import predictions
from churnlens.queries.interventions import (
    ENRICHED_INTERVENTIONS_SQL,
    response_time_quantiles,
)
from churnlens.queries.predictions import (
    RETENTION_CUTOFF,
    INACTIVITY_CUTOFF,
    retention_model,
    silence_risk_model,
)
from churnlens.sources.store import Store
from churnlens.tables import CUSTOMER_EVENTS, INTERVENTIONS, MODEL_QUALITY
from tests.brute_force import compute_roc_auc
from tests.helpers import to_multiset, index_by, collect_rows, run_sql

WEEK = timedelta(days=7)


@pytest.mark.parametrize("export", ["large_dir", "odd_dir"])
def test_response_time_quantiles_are_within_one_percent_rank_error(
    spark, request, export
):
    data_dir = request.getfixturevalue(export)
    response_times = defaultdict(list)
    for row in run_sql(data_dir, ENRICHED_INTERVENTIONS_SQL).to_pylist():
        if (
            row["approved_at"]
            and row["approved_by"] != "auto"
            and row["approved_at"] >= row["alert_created_at"]
        ):
            hours = (row["approved_at"] - row["alert_created_at"]) / timedelta(hours=1)
            response_times[row["plan"], row["severity"]].append(round(hours, 6))

    estimates = collect_rows(response_time_quantiles(spark, data_dir))
    assert to_multiset(estimates, "plan", "severity", "approvals") == {
        (*group, len(group_hours)): 1 for group, group_hours in response_times.items()
    }
    for row in estimates:
        sorted_hours = sorted(response_times[row["plan"], row["severity"]])
        count = row["approvals"]
        for percentile in (50, 90, 99):
            min_rank = max(1, (percentile - 1) * count // 100)
            max_rank = min(count, math.ceil((percentile + 1) * count / 100))
            assert (
                sorted_hours[min_rank - 1]
                <= row[f"p{percentile}_hours"]
                <= sorted_hours[max_rank - 1]
            )


def test_retention_model_beats_risk_score_baseline_on_holdout(spark, large_dir):
    store = Store.trial(spark, large_dir)
    scored_df = predictions.train_retention_model(store, RETENTION_CUTOFF)
    labeled_rows = collect_rows(scored_df.filter("outcome IN ('retained', 'churned')"))
    labels = [row["outcome"] == "retained" for row in labeled_rows]
    probabilities = [row["p_retained"] for row in labeled_rows]
    auc = compute_roc_auc(probabilities, labels)
    assert auc > compute_roc_auc([-row["risk"] for row in labeled_rows], labels)
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    metrics = (
        store.latest_release(predictions.RETENTION_MODEL).read(MODEL_QUALITY).first()
    )
    assert (metrics["cases"], metrics["auc"]) == (
        len(labeled_rows),
        pytest.approx(auc, abs=1e-3),
    )
    assert index_by(
        "id", predictions.score_retention(store, RETENTION_CUTOFF)
    ) == index_by("id", scored_df)


def test_post_cutoff_outcomes_do_not_leak_into_retention_model(
    spark, odd_dir, odd_store
):
    scored_by_id = index_by("intervention_id", retention_model(spark, odd_dir))
    holdout = run_sql(
        odd_dir,
        f"FROM ({ENRICHED_INTERVENTIONS_SQL}) WHERE created_at >= '{RETENTION_CUTOFF}'",
    )
    assert to_multiset(
        scored_by_id.values(), "intervention_id", "outcome"
    ) == to_multiset(holdout.to_pylist(), "id", "outcome")

    is_post_cutoff = F.greatest("created_at", "outcome_at") >= utc_literal(
        RETENTION_CUTOFF
    )
    modified_outcome = F.when(is_post_cutoff, "churned").otherwise(F.col("outcome"))
    odd_store.replace(
        INTERVENTIONS,
        odd_store.read(INTERVENTIONS)
        .withColumn("outcome", modified_outcome)
        .repartition(3),
    )
    rescored_df = predictions.train_retention_model(odd_store, RETENTION_CUTOFF)
    assert to_multiset(rescored_df, "id", "p_retained") == to_multiset(
        scored_by_id.values(), "intervention_id", "p_retained"
    )


def test_probability_defaults_to_half_without_training_rows(spark, odd_dir):
    scored_df = retention_model(
        spark, odd_dir, cutoff=RETENTION_CUTOFF.replace(year=2000)
    )
    assert to_multiset(scored_df, "p_retained").keys() == {(0.5,)}


def test_scoring_requires_saved_model(odd_store):
    with pytest.raises(FileNotFoundError, match="retention_model"):
        predictions.score_retention(odd_store, RETENTION_CUTOFF)


def test_inactivity_model_beats_login_count_baseline_on_holdout(spark, large_dir):
    store = Store.trial(spark, large_dir)
    events_df = store.read(CUSTOMER_EVENTS)
    scored_rows = collect_rows(
        predictions.train_silence_model(store, events_df, INACTIVITY_CUTOFF)
    )
    labels = [row["went_silent"] for row in scored_rows]
    auc = compute_roc_auc([row["p_silent"] for row in scored_rows], labels)
    assert auc > compute_roc_auc([-row["prior_logins"] for row in scored_rows], labels)
    metrics = (
        store.latest_release(predictions.SILENCE_MODEL).read(MODEL_QUALITY).first()
    )
    assert metrics["auc"] == pytest.approx(auc, abs=1e-3)
    rescored_df = predictions.score_silence(store, events_df, INACTIVITY_CUTOFF)
    assert to_multiset(rescored_df, "customer_id", "p_silent") == to_multiset(
        scored_rows, "customer_id", "p_silent"
    )


def test_inactivity_model_uses_post_cutoff_events_only_for_evaluation(
    spark, odd, odd_dir, odd_store
):
    expected = {}
    events = [
        row
        for row in odd["customer_events"]
        if row["customer_id"] is not None and row["event_ts"]
    ]
    for customer_id in {
        row["customer_id"] for row in events if row["event_ts"] < INACTIVITY_CUTOFF
    }:
        login_times = [
            row["event_ts"]
            for row in events
            if (row["customer_id"], row["event_type"]) == (customer_id, "login")
        ]
        week_offsets = [(ts - INACTIVITY_CUTOFF) // WEEK for ts in login_times]
        expected[customer_id, week_offsets.count(-1), 0 not in week_offsets] = 1
    scored_rows = collect_rows(silence_risk_model(spark, odd_dir))
    assert (
        to_multiset(scored_rows, "customer_id", "prior_logins", "went_silent")
        == expected
    )

    pre_cutoff_df = odd_store.read(CUSTOMER_EVENTS).filter(
        f"event_ts < TIMESTAMP_NTZ '{INACTIVITY_CUTOFF}'"
    )
    rescored_df = predictions.train_silence_model(
        odd_store, pre_cutoff_df, INACTIVITY_CUTOFF
    )
    assert to_multiset(rescored_df, "customer_id", "p_silent") == to_multiset(
        scored_rows, "customer_id", "p_silent"
    )
