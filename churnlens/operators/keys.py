"""Skew-tolerant deduplication by key and surrogate id generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of interleaved sequences used to assign new ids in parallel. A small batch leaves roughly
# this many ids unused.
ID_LANES = 1 << 10

# Used ids are summarized in bands of 2^56. A free range of half a band is enough for any job.
_BAND_BITS = 56
_AMPLE_IDS = 1 << 55


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort first), using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*key_columns)
        .agg(latest.alias("_latest"))
        .select(*key_columns, "_latest.*")
    )


def get_used_id_ranges(ids: DataFrame) -> list[tuple[int, int]]:
    """Return at most 128 (min, max) ranges covering all positive values in a single-column DataFrame."""
    positive_ids = ids.toDF("id").filter("id > 0")
    bands = positive_ids.groupBy(F.shiftright("id", _BAND_BITS)).agg(
        F.min("id"), F.max("id")
    )
    return [band[1:] for band in bands.collect()]


def find_unused_id_range(used_ranges: Sequence[tuple[int, int]]) -> range:
    """Return a range of positive 64-bit ids outside ``used_ranges``.

    Prefers the highest gap of at least ``_AMPLE_IDS`` ids (usually above all used ids), otherwise the widest gap.
    """
    gaps, start = [], 1
    for min_id, max_id in [*sorted(used_ranges), (2**63, 2**63)]:
        gaps.append(range(start, min_id))
        start = max(start, max_id + 1)
    return max(reversed(gaps), key=lambda gap: min(len(gap), _AMPLE_IDS))


def nth_free_id(free_ids: range, offset: Column) -> Column:
    """Return the free id at a zero-based ``offset``. Fails the job if the range is exhausted."""
    return F.when(offset < len(free_ids), offset + free_ids.start).otherwise(
        F.raise_error(f"no unused id is left in {free_ids}")
    )


def with_new_ids(
    df: DataFrame, unique_by: Sequence[str], free_ids: range, id_column: str = "id"
) -> DataFrame:
    """Assign unique ids from ``free_ids`` that depend only on the set of ``unique_by`` values.

    A 64-bit hash would start to collide at a few billion rows, so the hash only selects a bucket, and
    rows are numbered sequentially within each bucket.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*unique_by))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*unique_by), F.lit(ID_LANES)))
        .withColumn(
            id_column, nth_free_id(free_ids, row_index * ID_LANES + F.col("_lane"))
        )
        .drop("_lane")
    )
