"""Find texts that share a word n-gram with another text, regardless of its length in bytes.

Each window of words selects as its *anchor* (a minimizer) the shorter n-gram within it that has the lowest hash, so
identical windows have identical anchors. Consecutive windows with the same anchor form a *piece*, and there are far
fewer pieces than windows.

1. Discard pieces with a unique anchor, since they cannot be shared.
2. Match texts that have an identical piece. This resolves large groups of duplicates with a single count.
3. Count windows only for the anchors of still unmatched texts, using one representative of each distinct piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    rebatch_by_bytes,
    extend_hash,
    find_words,
    flatten,
    is_whitespace,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from churnlens.llm.corpus import materialize_for_join
from churnlens.sources.scratch import temporary_tables


def find_overlapping_texts(
    texts: DataFrame, key_columns: list[str], min_words: int
) -> DataFrame:
    """Return the distinct keys of rows that share ``min_words`` consecutive words with another row.

    The result is materialized for a join. ``text`` must not be null, and rows with the same key must have the same
    text. Matching is case-sensitive and ignores differences in whitespace between words.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = texts.select(*key_columns, "text")
    with temporary_tables(texts.sparkSession) as materialize:

        def filter_repeated(df: DataFrame, column: str) -> DataFrame:
            return df.join(
                materialize(
                    df.groupBy(column).count().filter("count > 1").select(column)
                ),
                column,
                "left_semi",
            )

        candidates = materialize(
            filter_repeated(
                materialize(_split_into_pieces(texts, key_columns, min_words)), "anchor"
            )
        )
        representative = F.min(F.struct(*key_columns)).alias("example")
        distinct_pieces = materialize(
            candidates.groupBy("anchor", "content").agg(
                F.count("*").alias("texts"), representative
            )
        )
        matched_keys = materialize(
            candidates.join(distinct_pieces.filter("texts > 1"), "content", "left_semi")
            .select(key_columns)
            .distinct()
        )

        unresolved_anchors = materialize(
            candidates.join(matched_keys, key_columns, "left_anti")
            .select("anchor")
            .distinct()
        )
        pieces_to_search = distinct_pieces.join(
            unresolved_anchors, "anchor", "left_semi"
        ).select("example.*", "anchor")
        anchors_by_doc = materialize_for_join(
            pieces_to_search.groupBy(key_columns).agg(
                F.collect_set("anchor").alias("anchors")
            )
        )
        windows = materialize(
            _anchored_windows(
                texts.join(anchors_by_doc, key_columns), key_columns, min_words
            )
        )
        return materialize_for_join(
            filter_repeated(windows, "window")
            .select(key_columns)
            .union(matched_keys)
            .distinct()
        )


def _split_into_pieces(
    texts: DataFrame, key_columns: list[str], window_size: int
) -> DataFrame:
    """Return the distinct pieces of each text. A piece's ``content`` is the sum of its window hashes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 1 << 18):
            rows, windows, anchors = _hash_windows(batch["text"], window_size)
            piece_offsets = np.union1d(run_offsets(anchors), run_offsets(rows))
            rows = rows[piece_offsets[:-1]]
            anchors = anchors[piece_offsets[:-1]]
            content_hashes = segment_sums(windows, piece_offsets)
            pieces = (
                batch.select(key_columns)
                .take(rows)
                .append_column("anchor", anchors)
                .append_column("content", content_hashes)
            )
            yield pieces.take(_first_occurrences_per_row(rows, content_hashes))

    return texts.mapInArrow(
        split_batches,
        texts.select(key_columns).schema.add("anchor", "long").add("content", "long"),
    )


def _anchored_windows(
    texts: DataFrame, key_columns: list[str], window_size: int
) -> DataFrame:
    """Return each text's distinct windows whose anchor is in its ``anchors`` column."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 1 << 18):
            rows, windows, anchors = _hash_windows(batch["text"], window_size)
            anchor_lists = batch["anchors"]
            target_hashes = _hash_with_row(
                anchor_lists.value_parent_indices().to_numpy(),
                anchor_lists.flatten().to_numpy(),
            )
            mask = np.isin(_hash_with_row(rows, anchors), target_hashes)
            rows, windows = rows[mask], windows[mask]
            yield batch.select(key_columns).take(rows).append_column(
                "window", windows
            ).take(_first_occurrences_per_row(rows, windows))

    return texts.mapInArrow(
        extract_windows, texts.select(key_columns).schema.add("window", "long")
    )


def _hash_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, window hash and anchor hash of every window of ``window_size`` words."""
    data, offsets = flatten(texts, after=b" ")
    words = find_words(data, offsets, is_whitespace(data))
    slack = 2 * window_size // 5
    window_counts = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    ngrams = _sliding_reduce(extend_hash, words.hashes(), window_size - slack)
    # The first and last n-grams of a window together cover all of its words.
    windows = extend_hash(ngrams[starts], ngrams[starts + slack])
    anchors = _sliding_reduce(np.minimum, ngrams, slack + 1)[starts]
    return (
        offsets_to_segment_ids(sizes_to_offsets(window_counts)),
        windows.view(np.int64),
        anchors.view(np.int64),
    )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeatedly combining two halves, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _hash_with_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return extend_hash(rows.astype(np.uint64), hashes.view(np.uint64))


def _first_occurrences_per_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each (row, hash) pair."""
    return np.sort(np.unique(_hash_with_row(rows, hashes), return_index=True)[1])
