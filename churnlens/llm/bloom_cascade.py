"""Bloom filter cascade for exact membership tests over a known key universe, built and probed entirely in Spark SQL.

The first level encodes the listed keys, the second encodes the first level's false positives (unlisted keys), the
third encodes the second level's false positives (listed keys), and so on until a level has no false positives
(Larisch et al., "CRLite", 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.scratch import materialize


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. Hashes are seeded by depth so that false positives are independent across levels."""

    depth: int
    hashes: int
    bits: bytes

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(position: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, 1
            )
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), 7 - position % 8) == 1
            )

        return F.forall(
            _bit_positions(key, self.depth, self.hashes, 8 * len(self.bits)), is_bit_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is listed.

        Levels alternate between listed and unlisted keys, so the parity of the first level that rejects the key
        determines the result.
        """
        level_results = (
            F.when(~level.might_contain(key), level.depth % 2 == 1)
            for level in self.levels
        )
        return F.coalesce(*level_results, F.lit(len(self.levels) % 2 == 1))


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes ``listed_keys`` from all other keys in ``universe``.

    Both inputs must have a ``key`` column; nulls and duplicates are ignored. Only listed keys that occur in the
    universe are encoded. Each takes about 1.44 log2(unlisted / listed) + 5 bits.
    """
    labelled = listed_keys.select("key", F.lit(True).alias("listed")).union(
        universe.select("key", F.lit(False))
    )
    keys = (
        labelled.dropna()
        .groupBy("key")
        .agg(F.bool_or("listed").alias("listed"), F.bool_and("listed").alias("unseen"))
    )
    candidates = keys.filter("NOT unseen").select("key", "listed")
    levels = []
    while True:
        candidates = materialize(candidates)
        is_member = F.col("listed") == (len(levels) % 2 == 0)
        num_members, num_non_members = candidates.agg(
            F.count_if(is_member), F.count_if(~is_member)
        ).first()
        if not num_members:
            return BloomCascade(tuple(levels))
        levels.append(
            _build_level(
                candidates.filter(is_member), len(levels), num_members, num_non_members
            )
        )
        candidates = candidates.filter(
            is_member | levels[-1].might_contain(F.col("key"))
        )


def _build_level(
    keys: DataFrame, depth: int, num_members: int, num_non_members: int
) -> BloomLevel:
    """Build a Bloom filter sized for fewer false positives than members and a false positive rate of at most 50%."""
    num_hashes = math.ceil(
        math.log2(max(2, math.sqrt(2) * num_non_members / num_members))
    )
    num_words = math.ceil(num_members * num_hashes / math.log(2) / 64)
    positions = keys.select(
        F.explode(
            _bit_positions(F.col("key"), depth, num_hashes, 64 * num_words)
        ).alias("position")
    )
    bit_masks = positions.selectExpr(
        "position div 64 AS word", "shiftleft(1L, int(63 - position % 64)) AS bits"
    )
    zero_words = keys.sparkSession.range(num_words).selectExpr("id", "0L")
    hex_words = (
        bit_masks.union(zero_words)
        .groupBy("word")
        .agg(F.lpad(F.hex(F.bit_or("bits")), 16, "0").alias("digits"))
    )
    ordered_hex = F.sort_array(F.collect_list(F.struct("word", "digits"))).getField(
        "digits"
    )
    return BloomLevel(
        depth,
        num_hashes,
        bytes(hex_words.agg(F.unhex(F.array_join(ordered_hex, ""))).first()[0]),
    )


def _bit_positions(key: Column, depth: int, num_hashes: int, num_bits: int) -> Column:
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(depth), F.lit(seed), key), F.lit(num_bits))
            for seed in range(num_hashes)
        )
    )
