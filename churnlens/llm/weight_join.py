"""Sum word or n-gram weights per document, using a weight table of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import CHUNK_BYTES, rebatch_by_bytes
from churnlens.sources.scratch import materialize_with_stats

# About 25 MB of keys and weights.
HEAD_KEYS = 1_600_000

# Weights are summed as integer multiples of this unit, so totals do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-34
_MAX_FILTER_WORDS = 1 << 21

# Maps a batch of documents to (output columns, flattened 64-bit keys, per-document key offsets).
KeyExtractor = Callable[[pa.RecordBatch], tuple[dict, np.ndarray, np.ndarray]]


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    extract_keys: KeyExtractor,
    schema: str,
    *,
    head_keys: int = HEAD_KEYS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's ``extract_keys`` columns, matched key count (``n_found``) and weight sum (``total``).

    ``weights(key, weight, uses)`` is a persisted table. Up to ``head_keys`` of its most frequent keys are sent to
    every task, which keeps hot keys out of the shuffle. The rest stay partitioned and are joined, after a bounded
    Bloom filter drops most keys that would not match. Neither size limit affects the result.
    """
    scaled_weights = weights.select(
        "key",
        F.round(F.col("weight") / _FIXED_POINT_UNIT).cast("long").alias("units"),
        "uses",
    )
    in_head = _hot_key_filter(scaled_weights, head_keys)
    head = scaled_weights.where(in_head).select("key", "units").toArrow()
    tail = scaled_weights.where(~in_head).select("key", "units")
    hot_keys = head["key"].to_numpy()
    hot_units = np.append(head["units"].to_numpy(), 0)
    tail_filter = _build_bloom_filter(tail)

    def look_up_head_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(hot_keys)
        for chunk in rebatch_by_bytes(batches, chunk_bytes):
            columns, keys, offsets = extract_keys(chunk)
            keys = keys.view(np.int64)
            positions = index.get_indexer(keys)
            hits = np.flatnonzero(positions >= 0)
            misses = np.flatnonzero(positions < 0)
            tail_candidates = misses[_might_contain(tail_filter, keys[misses])]
            hit_offsets = hits.searchsorted(offsets)
            columns["head_found"] = np.diff(hit_offsets)
            columns["head_units"] = np.diff(
                np.append(0, hot_units[positions[hits]].cumsum())[hit_offsets]
            )
            columns["asked"] = pa.ListArray.from_arrays(
                tail_candidates.searchsorted(offsets), keys[tail_candidates]
            )
            yield pa.record_batch(columns)

    head_totals = docs.mapInArrow(
        look_up_head_weights,
        f"{schema}, head_found long, head_units long, asked array<long>",
    )
    indexed_docs = materialize_with_stats(
        head_totals.withColumn("row", F.monotonically_increasing_id())
    )
    tail_totals = (
        indexed_docs.select("row", F.explode("asked").alias("key"))
        .join(tail, "key")
        .groupBy("row")
        .agg(F.count("*").alias("tail_found"), F.sum("units").alias("tail_units"))
    )
    return indexed_docs.join(tail_totals, "row", "left").select(
        *head_totals.columns[:-3],
        (F.col("head_found") + F.zeroifnull("tail_found")).alias("n_found"),
        ((F.col("head_units") + F.zeroifnull("tail_units")) * _FIXED_POINT_UNIT).alias(
            "total"
        ),
    )


def _hot_key_filter(weights: DataFrame, limit: int) -> Column:
    """Return a predicate for at most ``limit`` hot keys, bucketed by log2 of ``uses`` with 64 tie-breaking buckets."""
    bucket = F.length(F.bin("uses")) * 64 + F.shiftrightunsigned("key", 58)
    for bucket_id, count in sorted(
        weights.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return bucket > bucket_id
    return F.lit(True)


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter where each key sets two bits of one 64-bit word. Keys are hashes, so need no rehashing."""
    num_words = min(_MAX_FILTER_WORDS, 1 << (keys.count() // 4).bit_length())
    word_index = (
        F.shiftright("key", 12).bitwiseAND(num_words - 1).cast("int").alias("word")
    )
    bitmask = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    nonzero_words = (
        keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bloom_filter[keys >> 12 & len(bloom_filter) - 1]
    return (word >> (keys & 63)) & (word >> (keys >> 6 & 63)) & 1 == 1
