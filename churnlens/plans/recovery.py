"""Recover from a broker outage: replay buffered events and reconcile the alerts raised while they were missing."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.scoring import DEFAULT_BANDS, SeverityBands
from churnlens.functions.times import utc_literal
from churnlens.operators.alerts import reconcile_alerts
from churnlens.operators.rules import ALL_RULES, Rule, value_by_rule
from churnlens.plans.delivery import drain_buffer
from churnlens.plans.full_run import flag_messages
from churnlens.sources.scratch import materialize
from churnlens.sources.store import Store
from churnlens.sources.topics import KafkaTopic
from churnlens.tables import ALERT_REPAIRS, ALERTS, EVENT_MESSAGES, PUBLISHED_MESSAGES


def recover_from_outage(
    store: Store,
    reports_df: DataFrame,
    as_of: datetime,
    topic: KafkaTopic | None = None,
    since: datetime | None = None,
    rules: Sequence[Rule] = ALL_RULES,
    bands: SeverityBands = DEFAULT_BANDS,
) -> None:
    """Drain the retry buffer to ``topic`` (by default, the store's message directory) and recompute window counts.

    Replayed events are counted regardless of lateness. Missed alerts are inserted, understated alerts are updated and
    false positives are closed; each change is recorded in ``alert_repairs``. If old messages have expired from the
    topic, ``since`` must be the time from which it is complete. Earlier windows are left unchanged.

    Every step is idempotent, so an interrupted recovery can safely be rerun.
    """
    drain_buffer(store, reports_df, as_of, topic=topic)
    messages_df = (
        topic.read(store.spark)
        if topic
        else EVENT_MESSAGES.conform(store.read(PUBLISHED_MESSAGES))
    )

    # A low-activity alert is closed only when its count is too high to trigger the rule, so keep those windows too.
    unbounded_rules = [
        replace(rule, threshold=sys.maxsize) if rule.flags_too_few else rule
        for rule in rules
    ]
    windows_df = flag_messages(store, messages_df, as_of, unbounded_rules, bands)
    windows_df = windows_df.withColumn(
        "is_due", value_by_rule(rules, lambda rule: rule.flags(F.col("event_count")))
    )
    recomputed_df = materialize(
        windows_df
        if since is None
        else windows_df.filter(F.col("window_start") >= utc_literal(since))
    )
    with store.lock:
        repairs_df = materialize(
            reconcile_alerts(
                store.read(ALERTS), recomputed_df, store.free_ids(ALERTS), as_of
            )
        )
        if not repairs_df.isEmpty():
            store.upsert(ALERT_REPAIRS, repairs_df)
            store.upsert(ALERTS, repairs_df)
