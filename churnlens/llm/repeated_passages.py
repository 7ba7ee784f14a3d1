"""Exact substring deduplication: use suffix sorting to remove passages of a given length that repeat in the corpus.

A single suffix array over the corpus would have to be built on one machine, so the corpus is partitioned into
collections that are sorted independently. Each window of ``min_bytes`` selects an *anchor* (a minimizer), a long
substring determined only by the window's content, so identical windows have identical anchors. Consecutive windows
with the same anchor form a *piece*.

1. Count pieces by anchor hash. A piece with a unique anchor has no repeats and is never read again.
2. Deduplicate identical pieces, so many copies become a count instead of a large group. They are repeats in full.
3. Send the distinct pieces of each anchor to one collection. Its Burrows-Wheeler transform and longest common
   prefixes, built column by column, identify the repeated windows.
4. If an anchor has too many pieces for one collection, split them again using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    rebatch_by_bytes,
    eight_byte_view,
    flatten,
    hash_spans,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from churnlens.llm.collection_bwt import find_repeat_starts
from churnlens.llm.corpus import materialize_for_join, sanitized_text
from churnlens.llm.shared_passages import find_overlapping_texts
from churnlens.session import get_parallelism
from churnlens.sources.scratch import materialize_with_stats

_COLLECTION_PIECES = 512
_PIECES_PER_BATCH = 2048
# Within a collection, an anchor is encoded as a marker symbol that never occurs in text plus a two-symbol index.
_ANCHOR_SYMBOLS = 3
_ANCHOR_MARK, _ANCHOR_BASE = 255, 240

# The id and text hash form a composite key that identifies a row's content even if ids are duplicated or null.
_KEY_COLUMNS = ["id", "tag"]


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    max_anchor_pieces: int = 4096,
    shared_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` as (start, end) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere, in the same
    row or another; all occurrences are removed. Spans are maximal and sorted, and may split a character. Duplicate
    rows count as repeats, and nothing is removed from null or short texts. ``max_anchor_pieces`` only bounds memory.

    A long sequence of short words can be under ``min_bytes`` and is then retained. If ``shared_words`` is set, a final
    ``shares_passage`` column flags rows that share that many consecutive words with another row, removed or not.
    """
    texts = docs.select("doc_id", sanitized_text().cast("binary").alias("text"))
    texts = texts.withColumns(
        {"id": F.zeroifnull(F.col("doc_id").cast("long")), "tag": F.hash("text")}
    )
    fragments = texts.select(*_KEY_COLUMNS, F.lit(0).alias("start"), "text")
    slack, span_dfs = 2 * min_bytes // 5, []
    while True:
        pieces = materialize_with_stats(_split_into_pieces(fragments, min_bytes, slack))
        shared_anchors = (
            pieces.groupBy("anchor")
            .agg(_occurrence_count())
            .filter("occurrences > 1")
            .select("anchor")
        )
        candidates = materialize_with_stats(
            pieces.join(materialize_with_stats(shared_anchors), "anchor", "left_semi")
        )
        representative = F.min(
            F.struct(*_KEY_COLUMNS, "start", "length", "lead")
        ).alias("example")
        distinct_pieces = materialize_with_stats(
            candidates.groupBy("anchor", "content").agg(
                _occurrence_count(), representative
            )
        )
        duplicates = candidates.join(
            distinct_pieces.filter("occurrences > 1"),
            ["anchor", "content"],
            "left_semi",
        )
        span_dfs.append(
            duplicates.selectExpr(
                *_KEY_COLUMNS, "start", "start + length + echo AS end"
            )
        )

        anchor_stats = distinct_pieces.groupBy("anchor").agg(
            F.min("occurrences").alias("fewest"), F.count("*").alias("pieces")
        )
        is_skewed = (F.col("pieces") > max_anchor_pieces).alias("crowded")
        unresolved_anchors = materialize_with_stats(
            anchor_stats.filter("fewest = 1").select("anchor", is_skewed)
        )
        pieces_to_search = distinct_pieces.join(unresolved_anchors, "anchor").select(
            "anchor", "crowded", "example.*"
        )
        span_dfs.append(
            _find_repeated_spans(
                _with_piece_text(pieces_to_search.filter("NOT crowded"), texts),
                min_bytes,
                slack,
            )
        )
        if not slack or unresolved_anchors.filter("crowded").isEmpty():
            break
        fragments = _with_piece_text(pieces_to_search.filter("crowded"), texts).select(
            fragments.columns
        )
        slack = slack // 4
    repeated_spans = reduce(DataFrame.union, span_dfs)
    if shared_words is None:
        return _remove_spans(texts, repeated_spans)
    overlaps = find_overlapping_texts(texts, _KEY_COLUMNS, shared_words).withColumn(
        "shares", F.lit(True)
    )
    return _remove_spans(
        texts.join(overlaps, _KEY_COLUMNS, "left"),
        repeated_spans,
        F.isnotnull("shares").alias("shares_passage"),
    )


def _occurrence_count() -> Column:
    """Count occurrences. A piece with ``echo > 0`` represents two or more identical pieces and counts twice."""
    return F.sum(F.when(F.col("echo") > 0, 2).otherwise(1)).alias("occurrences")


def _split_into_pieces(fragments: DataFrame, window_size: int, slack: int) -> DataFrame:
    """Split fragments into pieces. Each anchor is ``slack`` bytes shorter than a window, at piece offset ``lead``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 1 << 18):
            data, offsets = flatten(batch["text"])
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
            )
            if not len(window_starts):
                continue
            minimizers = _select_minimizers(data, window_size - slack, slack)[
                window_starts
            ]
            piece_offsets = run_offsets(minimizers)
            for i in range(0, len(piece_offsets) - 1, _PIECES_PER_BATCH):
                bounds = piece_offsets[i : i + _PIECES_PER_BATCH + 1]
                starts = window_starts[bounds[:-1]]
                ends = window_starts[bounds[1:] - 1] + window_size
                anchors = minimizers[bounds[:-1]]
                yield _build_piece_batch(
                    batch,
                    data,
                    offsets,
                    starts,
                    ends,
                    anchors.astype(np.int64),
                    window_size - slack,
                )

    schema = "id long, tag int, start int, length int, lead int, echo int, anchor long, content long"
    return fragments.mapInArrow(split_batches, schema)


def _select_minimizers(data: np.ndarray, anchor_bytes: int, slack: int) -> np.ndarray:
    """Return, for each window, the start of the anchor with the lowest prefix hash, taking the leftmost on ties."""
    keys = eight_byte_view(data) << np.uint64(8 * max(8 - anchor_bytes, 0))
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys.view("<u4")[::2] = np.arange(len(keys), dtype=np.uint32)
    lookahead = 0
    while lookahead < slack:
        step = min(lookahead + 1, slack - lookahead)
        keys = np.minimum(keys[:-step], keys[step:])
        lookahead = lookahead + step
    return keys.astype(np.uint32)


def _build_piece_batch(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    anchor_bytes: int,
) -> pa.RecordBatch:
    """Build a record batch of pieces, collapsing the runs of identical pieces that periodic text produces.

    Only the first piece of a run is kept; ``echo`` is the number of bytes the run extends past it.
    """
    base_offset = starts[0]
    data = data[starts[0] : ends[-1]]
    rows, hashes = offsets.searchsorted(starts, "right") - 1, hash_spans(
        data, starts - base_offset, ends - base_offset
    )
    runs = np.union1d(run_offsets(hashes), run_offsets(rows))
    run_ends = ends[runs[1:] - 1]
    rows, hashes, starts, ends, anchors = (
        values[runs[:-1]] for values in (rows, hashes, starts, ends, anchors)
    )
    position_columns = {
        "start": starts - offsets[rows] + batch["start"].to_numpy()[rows],
        "length": ends - starts,
        "lead": anchors - starts,
        "echo": run_ends - ends,
    }
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in _KEY_COLUMNS},
            **{
                name: values.astype(np.int32)
                for name, values in position_columns.items()
            },
            "anchor": hash_spans(
                data, anchors - base_offset, anchors - base_offset + anchor_bytes
            ).view(np.int64),
            "content": hashes.view(np.int64),
        }
    )


def _with_piece_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's bytes as ``text``. Each document is joined once, regardless of how many pieces it has."""
    piece_struct = F.struct("anchor", "start", "length", "lead")
    pieces_by_doc = materialize_for_join(
        pieces.groupBy(_KEY_COLUMNS).agg(F.collect_list(piece_struct).alias("pieces"))
    )
    pieces_with_text = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "text", F.substring("text", piece.start + 1, piece.length)
        ),
    )
    return texts.join(pieces_by_doc, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, F.inline(pieces_with_text)
    )


def _find_repeated_spans(pieces: DataFrame, window_size: int, slack: int) -> DataFrame:
    """Return the spans of windows that occur in at least two distinct pieces with the same anchor."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            group_offsets = run_offsets(batch["anchor"].to_numpy())
            bounds = np.union1d(
                group_offsets[
                    group_offsets.searchsorted(
                        np.arange(0, len(batch), _COLLECTION_PIECES)
                    )
                ],
                len(batch),
            )
            for start, end in pairwise(bounds):
                yield _search_collection(
                    batch.slice(start, end - start), window_size, slack
                )

    prefix = F.substring("text", 1, "lead")
    suffix = F.substring("text", F.col("lead") + window_size - slack + 1, slack)
    compact_text = F.concat(prefix, F.lit(bytes(_ANCHOR_SYMBOLS)), suffix).alias("text")
    partitioned = pieces.select(
        "anchor", *_KEY_COLUMNS, "start", "lead", compact_text
    ).repartition(get_parallelism(pieces), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_batches, "id long, tag int, start int, end int"
    )


def _search_collection(
    pieces: pa.RecordBatch, window_size: int, slack: int
) -> pa.RecordBatch:
    # Adding 1 wraps the 0xFF separator before each piece to symbol 0. No valid UTF-8 byte maps to the anchor marker.
    data, offsets = flatten(pieces["text"], before=b"\xff")
    symbols = data + np.uint8(1)
    marker_positions = offsets[:-1] + 1 + pieces["lead"].to_numpy()
    group_offsets = run_offsets(pieces["anchor"].to_numpy())
    high, low = np.divmod(
        np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets)),
        _ANCHOR_BASE,
    )
    (
        symbols[marker_positions],
        symbols[marker_positions + 1],
        symbols[marker_positions + 2],
    ) = (_ANCHOR_MARK, high + 1, low + 1)

    repeat_starts = find_repeat_starts(symbols, offsets, slack + _ANCHOR_SYMBOLS)
    runs = run_offsets(repeat_starts - np.arange(len(repeat_starts)))
    rows = offsets.searchsorted(repeat_starts[runs[:-1]], "right") - 1
    span_starts = (
        pieces["start"].to_numpy()[rows] + repeat_starts[runs[:-1]] - offsets[rows] - 1
    ).astype(np.int32)
    span_ends = span_starts + np.diff(runs).astype(np.int32) - 1 + window_size
    return pa.record_batch(
        {
            **{name: pieces[name].take(rows) for name in _KEY_COLUMNS},
            "start": span_starts,
            "end": span_ends,
        }
    )


def _remove_spans(
    texts: DataFrame, repeated_spans: DataFrame, *extra_columns: Column
) -> DataFrame:
    doc_window = Window.partitionBy(_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = repeated_spans.withColumn(
        "opens",
        F.when(F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")),
    )
    runs = with_run_starts.select(
        *_KEY_COLUMNS, F.max("opens").over(doc_window).alias("start"), "end"
    )
    merged = runs.groupBy(*_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))
    spans_by_doc = materialize_for_join(
        merged.groupBy(_KEY_COLUMNS).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )

    spans = F.coalesce("spans", F.array())
    n_bytes = F.length("text")
    gap_starts = F.concat(F.array(F.lit(0)), spans.getField("end"))
    gap_ends = F.concat(spans.getField("start"), F.array(n_bytes))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    retained_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return texts.join(spans_by_doc, _KEY_COLUMNS, "left").select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        spans.alias("spans"),
        retained_bytes.alias("kept"),
        *extra_columns,
    )
