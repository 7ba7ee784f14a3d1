"""Run streaming detection and drafting in one application so that they can share the alerts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.scoring import DEFAULT_BANDS, SeverityBands
from churnlens.plans.drafting import Drafter, check_models
from churnlens.sources.store import Store
from churnlens.sources.topics import stream_files
from churnlens.streaming.detection import detect_alerts
from churnlens.streaming.running import LIVE, StreamOptions, prepare_downstream_options
from churnlens.streaming.upkeep import answer_new_alerts
from churnlens.tables import RAISED_ALERTS


def detect_and_answer(
    messages: DataFrame,
    options: StreamOptions = LIVE,
    *,
    store: Store,
    drafters: Sequence[Drafter],
    bands: SeverityBands = DEFAULT_BANDS,
) -> list[StreamingQuery]:
    """Detect alerts in raw messages and draft an intervention for each alert as it is stored.

    Drafting runs in a separate query, so a slow model never blocks detection.
    """
    check_models(drafters)
    detection_queries = detect_alerts(
        messages, options, store=store, bands=bands, announce=True
    )
    options = prepare_downstream_options(detection_queries, options)
    new_alerts = stream_files(
        store.spark, store.path(RAISED_ALERTS.name), RAISED_ALERTS
    )
    return [
        *detection_queries,
        *answer_new_alerts(new_alerts, options, store=store, drafters=drafters),
    ]
