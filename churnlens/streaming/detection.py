"""Apply the risk rules to streaming events.

Event counts only increase, so a window with too many events is emitted as soon as it reaches the
threshold and again whenever its count grows (update mode). A window with too few may still receive
more, so it is emitted once, after it closes (append mode).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions import scoring
from churnlens.functions.scoring import DEFAULT_BANDS, SeverityBands
from churnlens.functions.times import utc_now
from churnlens.operators.messages import (
    accepted_events,
    decode_messages,
    rejected_messages,
    without_usable_payloads,
)
from churnlens.operators.rules import (
    ACCOUNT_COLUMNS,
    ALL_RULES,
    Rule,
    evidence_column,
    get_required_fields,
    flag_and_score,
)
from churnlens.plans.alerts import record_flagged_windows
from churnlens.sources.store import Store
from churnlens.streaming.running import (
    LIVE,
    NO_EMPTY_BATCHES,
    BatchSink,
    StreamOptions,
    cached,
    prepare_downstream_options,
    restore_event_time,
    start_stream,
    with_watermark,
)
from churnlens.tables import (
    DECODED_MESSAGES,
    FLAGGED_WINDOWS,
    QUARANTINED_MESSAGES,
    Table,
)


def _assign_windows(
    events: DataFrame, rule: Rule, alignment_interval: timedelta
) -> DataFrame:
    matches_event_type = F.col("event_type") == rule.event_type
    if rule.flags_too_few:
        # Reference the event time to prevent predicate pushdown below the watermark. Otherwise the
        # watermark would stall once matching events stop, and windows would never close.
        matches_event_type = F.when(matches_event_type, F.col("event_time")).isNotNull()
    return (
        with_watermark(events, alignment_interval)
        .filter(matches_event_type)
        .select(
            F.window(
                "event_time",
                f"{rule.length_seconds} seconds",
                f"{rule.slide_seconds} seconds",
            ),
            F.lit(rule.alert_type).alias("alert_type"),
            *ACCOUNT_COLUMNS,
            scoring.severity_rank(evidence_column([rule], "severity", "string")).alias(
                "severity_rank"
            ),
            evidence_column([rule], "open_hours", "int").alias("open_hours"),
            evidence_column([rule], "features_used", "int").alias("features_used"),
        )
    )


def flag_streaming_windows(
    events: DataFrame, rules: Sequence[Rule], bands: SeverityBands = DEFAULT_BANDS
) -> DataFrame:
    """Return a stream's flagged windows. State is a few aggregates per open window, partially aggregated map-side."""
    alignment_interval = timedelta(
        seconds=math.lcm(*(rule.slide_seconds for rule in rules))
    )
    aggregated_df = (
        reduce(
            DataFrame.union,
            (_assign_windows(events, rule, alignment_interval) for rule in rules),
        )
        .groupBy("window", "alert_type", *ACCOUNT_COLUMNS)
        .agg(
            F.count("*").alias("event_count"),
            scoring.severity_from_rank(F.max("severity_rank")).alias("worst_severity"),
            F.max("open_hours").alias("max_open_hours"),
            F.avg("features_used").alias("avg_features_used"),
        )
    )
    output_columns = {
        "window_start": restore_event_time(F.col("window.start"), alignment_interval),
        "window_end": restore_event_time(F.col("window.end"), alignment_interval),
        "avg_features_used": scoring.round_metric(F.col("avg_features_used")),
    }
    return (
        flag_and_score(aggregated_df, rules, bands)
        .withColumns(output_columns)
        .drop("window")
    )


def _start_rule_queries(
    events: DataFrame,
    rules: Sequence[Rule],
    bands: SeverityBands,
    sink: Table | BatchSink,
    store: Store,
    name: str,
    options: StreamOptions,
) -> list[StreamingQuery]:
    """Group the rules by output mode and start one streaming query per group."""
    queries = []
    for flags_too_few, output_mode, settings in (
        (True, "append", None),
        (False, "update", NO_EMPTY_BATCHES),
    ):
        if rule_group := [
            rule for rule in rules if rule.flags_too_few == flags_too_few
        ]:
            query_name = "-".join([name, *(rule.alert_type for rule in rule_group)])
            flagged_df = flag_streaming_windows(events, rule_group, bands)
            queries.append(
                start_stream(
                    flagged_df, sink, store, query_name, options, output_mode, settings
                )
            )
    return queries


def windows_table(rule: Rule) -> Table:
    return replace(FLAGGED_WINDOWS, name=f"{rule.alert_type}_windows")


def watch_rule(
    events: DataFrame,
    options: StreamOptions = LIVE,
    *,
    store: Store,
    rule: Rule,
    bands: SeverityBands = DEFAULT_BANDS,
) -> list[StreamingQuery]:
    """Maintain one rule's ``windows_table`` from a stream of typed events, without raising alerts."""
    table = windows_table(rule)
    sink = (
        table
        if rule.flags_too_few
        else lambda batch_df, _: store.upsert(table, batch_df)
    )
    return _start_rule_queries(events, [rule], bands, sink, store, "windows", options)


def detect_alerts(
    messages: DataFrame,
    options: StreamOptions = LIVE,
    *,
    store: Store,
    rules: Sequence[Rule] = ALL_RULES,
    bands: SeverityBands = DEFAULT_BANDS,
    clock: Callable[[], datetime] = utc_now,
    announce: bool = False,
) -> list[StreamingQuery]:
    """Start the streaming queries that store alerts detected in raw messages and quarantine invalid messages.

    One query reads and parses the topic. The downstream queries consume its column-pruned, exactly-once output.
    With ``announce``, the IDs of new and updated alerts are also logged in ``raised_alerts``.
    """

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as flagged_df:
            if min_window_end := flagged_df.agg(F.min("window_end")).first()[0]:
                record_flagged_windows(
                    store, flagged_df, clock(), min_window_end, announce
                )

    def quarantine_messages(batch_df: DataFrame, _: int) -> None:
        store.upsert(QUARANTINED_MESSAGES, batch_df)

    parsed_df = without_usable_payloads(
        decode_messages(messages, get_required_fields(rules))
    )
    decoding_query = start_stream(
        parsed_df, DECODED_MESSAGES, store, "decoding", options
    )
    options = prepare_downstream_options([decoding_query], options)
    decoded_df = store.spark.readStream.schema(DECODED_MESSAGES.ddl).parquet(
        store.path(DECODED_MESSAGES.name)
    )
    return [
        decoding_query,
        *_start_rule_queries(
            accepted_events(decoded_df),
            rules,
            bands,
            write_alerts,
            store,
            "alerts",
            options,
        ),
        start_stream(
            rejected_messages(decoded_df),
            quarantine_messages,
            store,
            "quarantine",
            options,
        ),
    ]
