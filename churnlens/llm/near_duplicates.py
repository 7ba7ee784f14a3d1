"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), with every match verified on the full shingle sets.

1. A single scan computes each document's LSH band keys and a packed signature of the low bits of its MinHash values.
2. Documents with identical shingle sets are deduplicated, keeping the smallest id.
3. Documents that share a band key are compared by signature popcount. Candidate pairs form clusters.
4. Each clustered document's full shingle set is shuffled once, to its cluster, where the matches are verified.

Thousands of pages generated from one template share band keys and look similar without being duplicates. These skewed
groups use prefix filtering instead of blockwise comparison: documents are compared only if they share one of their
rarest shingles, which loses no matches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    extend_hash,
    flatten,
    tokenize_lowercase,
    sizes_to_offsets,
    offsets_to_segment_ids,
    mix64,
    sorted_distinct,
)
from churnlens.llm.corpus import materialize_for_join, sanitized_text
from churnlens.llm.linking import link_within_groups
from churnlens.sources.scratch import materialize_with_stats, temporary_tables

# A set counts as one extra document in a block per this many shingles, which bounds the block's size in bytes.
_SHINGLES_PER_LOAD = 2048
_BITMAP_BITS_PER_SHINGLE = 8

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    The number of bands and the tolerance of the estimate are derived from ``miss_probability``: each stage misses a
    pair exactly at the threshold with at most that probability, and a more similar pair far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    bits: int = 4
    miss_probability: float = 1e-6
    block_documents: int = 512

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_probability
        )
        return math.ceil(math.log(self.miss_probability, band_miss_probability))

    @property
    def minima(self) -> int:
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short texts are padded to one full shingle."""
        padding = self.shingle_words - 1
        words = tokenize_lowercase(texts, last=b"\xff " * padding)
        shingles = hashes = words.hashes()
        for position in range(1, self.shingle_words):
            shingles = extend_hash(shingles[:-1], hashes[position:])
        spans = (
            (start, end - padding) for start, end in pairwise(words.offsets.tolist())
        )
        return [
            sorted_distinct(shingles[start : max(end - padding, min(start + 1, end))])
            for start, end in spans
        ]

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
        """Return each set's band keys and signature. A signature has one packed bit plane per retained MinHash bit."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.minima + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(shingle_sets), self.minima), np.uint64)
        minhashes[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = extend_hash(
                keys, minhashes[:, row * self.bands : (row + 1) * self.bands]
            )
        planes = np.packbits(
            minhashes[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None]
            & np.uint64(1)
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        band_keys = pa.ListArray.from_arrays(
            row_offsets * self.bands, keys.view(np.int64).ravel()
        )
        return band_keys, to_binary_array(
            planes, row_offsets * (self.bits * self.minima // 8)
        )

    def estimator(
        self, signatures: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that estimates the Jaccard similarity of row pairs from their signatures."""
        planes = (
            flatten(signatures)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )

        def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            num_mismatches = np.bitwise_count(
                np.bitwise_or.reduce(planes[left] ^ planes[right], axis=1)
            ).sum(1)
            return self._corrected(self.minima - num_mismatches)

        return estimate_jaccard

    def likely(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that accepts pairs whose estimated similarity meets the threshold, within tolerance."""
        p_collision, n = 0.5**self.bits, self.minima
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        min_estimate = self._corrected(
            sum(probability <= self.miss_probability for probability in cdf)
        )
        estimate_jaccard = self.estimator(batch["signature"])
        return lambda left, right: estimate_jaccard(left, right) >= min_estimate

    def confirmed(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that verifies candidate pairs by exact Jaccard similarity.

        Each bit that differs between two bitmaps implies a shingle missing from one set, so most merges can be skipped.
        """
        data, offsets = flatten(batch["shingles"])
        shingles = data.copy().view(np.uint64)
        sizes = np.diff(offsets) // 8
        shingle_sets = np.split(shingles, offsets[1:-1] // 8)
        bitmaps = _build_bitmaps(shingles, sizes)
        is_candidate = self.likely(batch)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            total_size = sizes[left] + sizes[right]
            overlap = np.zeros(len(left), np.int64)
            min_overlap = -(-self.percent * total_size // (100 + self.percent))
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                1, np.int64
            )
            feasible_pairs = np.flatnonzero(
                total_size - hamming_distance >= 2 * min_overlap
            )
            for pair in feasible_pairs[
                is_candidate(left[feasible_pairs], right[feasible_pairs])
            ].tolist():
                merged = np.concatenate(
                    [shingle_sets[left[pair]], shingle_sets[right[pair]]]
                )
                merged.sort(kind="stable")
                overlap[pair] = np.count_nonzero(merged[1:] == merged[:-1])
            return overlap >= min_overlap

        return meets_threshold

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a count of matching MinHash values to a Jaccard estimate, correcting for b-bit collisions."""
        p_collision = 0.5**self.bits
        return (num_matches / self.minima - p_collision) / (1 - p_collision)


def group_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its connected component's min id) and ``kept``.

    Words are split on whitespace, and A-Z are lowercased. A row with no words or a null id matches nothing and is
    kept. Rows with the same id and text all get the same result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    sketches = materialize_with_stats(_compute_sketches(texts, method))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicate_sets = materialize_for_join(
        canonical_ids.filter("copies > 1").drop("copies")
    )
    # Duplicate rows always share a fingerprint, so only rows with a repeated one are shuffled for deduplication.
    canonical = (
        eligible.join(duplicate_sets, "fingerprint")
        .filter("node = doc_id")
        .select(eligible.columns)
        .distinct()
    )
    deduped = eligible.join(duplicate_sets, "fingerprint", "left_anti").unionByName(
        materialize_with_stats(canonical)
    )
    deduped = deduped.withColumnRenamed("doc_id", "node")

    bucket_members = deduped.select(F.explode("bands").alias("group"), "node")
    shared_buckets = materialize_for_join(
        bucket_members.groupBy("group").count().filter("count > 1").drop("count")
    )
    candidates = materialize_with_stats(
        bucket_members.join(shared_buckets, "group", "left_semi")
    ).withColumn("load", F.lit(1))
    signatures = deduped.select("node", "signature")
    regroup = partial(_group_by_rarest_shingles, texts, method)
    clusters = link_within_groups(
        candidates, signatures, method.likely, method.block_documents, regroup
    )

    cluster_ids = materialize_for_join(
        clusters.select(
            F.col("node").alias("doc_id"), F.col("component").alias("group")
        )
    )
    shingle_sets = materialize_with_stats(
        _compute_shingle_sets(texts.join(cluster_ids, "doc_id"), method)
    )
    members = shingle_sets.select("group", "node", "load").distinct()
    payloads = shingle_sets.select("node", "signature", "shingles")
    components = link_within_groups(
        materialize_with_stats(members),
        payloads,
        method.confirmed,
        method.block_documents,
        regroup,
    )

    nodes = sketches.join(duplicate_sets, "fingerprint", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    return nodes.join(materialize_for_join(components), "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep each group's lowest-id document, with all its columns. Rows with the same id and text are deduplicated."""
    by_id = group_near_duplicates(docs, method).groupBy("doc_id")
    id_summary = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = materialize_for_join(id_summary.filter("NOT kept OR rows > 1"))
    unaffected_rows = docs.join(affected_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_rows = docs.join(
        affected_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return unaffected_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"])).to(
        docs.schema
    )


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one packed bitmap row for each of the sets concatenated in ``shingles``."""
    width = 64 * (_BITMAP_BITS_PER_SHINGLE * len(shingles) // (64 * len(sizes)) + 1)
    bits = np.zeros((len(sizes), width), bool)
    bits[
        offsets_to_segment_ids(sizes_to_offsets(sizes)), shingles % np.uint64(width)
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            shingle_sets = method.shingle_sets(chunk["text"])
            fingerprints = [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ]
            columns = [
                chunk["doc_id"],
                pa.array(map(len, shingle_sets), pa.int64()),
                fingerprints,
                *method.sketch(shingle_sets),
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "n_shingles", "fingerprint", "bands", "signature"],
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(clustered_texts: DataFrame, method: MinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            shingle_sets = method.shingle_sets(chunk["text"])
            loads = [
                1 + len(shingles) // _SHINGLES_PER_LOAD for shingles in shingle_sets
            ]
            columns = [
                chunk["group"],
                chunk["doc_id"],
                loads,
                method.sketch(shingle_sets)[1],
                [s.tobytes() for s in shingle_sets],
            ]
            yield pa.record_batch(
                columns, names=["group", "node", "load", "signature", "shingles"]
            )

    return clustered_texts.mapInArrow(
        shingle_batches,
        "group long, node long, load long, signature binary, shingles binary",
    )


def _group_by_rarest_shingles(
    texts: DataFrame, method: MinHash, nodes: DataFrame
) -> DataFrame:
    """Group ``nodes`` by prefix filtering (Xiao, Wang, Lin and Yu, 2008), returning ``(group, node, active)`` rows.

    Each document's shingles are ranked by descending document frequency. A matching pair shares at least ``percent``
    of each set, so its rarest shared shingle ranks at least that far down in both. The bound is tighter for the
    smaller set, and ``active`` marks where a document could be the smaller one. Shingles with identical posting lists
    are merged into one group.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            shingle_sets = method.shingle_sets(chunk["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            columns = [
                np.repeat(values, sizes)
                for values in (chunk["doc_id"].to_numpy(), sizes)
            ]
            yield pa.record_batch(
                [*columns, np.concatenate(shingle_sets).view(np.int64)],
                names=["node", "size", "shingle"],
            )

    selected_texts = texts.join(
        materialize_for_join(nodes.toDF("doc_id")), "doc_id", "left_semi"
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("node", "size").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    is_active = (100 + method.percent) * F.col("rank") >= 2 * method.percent * F.col(
        "size"
    )
    with temporary_tables(texts.sparkSession) as save:
        shingles = save(
            selected_texts.mapInArrow(
                explode_shingles, "node long, size long, shingle long"
            )
        )
        ranked = shingles.join(
            save(shingles.groupBy("shingle").count().filter("count > 1")), "shingle"
        ).withColumn("rank", rank)
        prefixes = ranked.filter(100 * F.col("rank") >= method.percent * F.col("size"))
        postings = save(
            prefixes.groupBy("shingle", "node").agg(
                F.bool_or(is_active).alias("active")
            )
        )
        group_key = F.bit_xor(F.xxhash64("node", "active"))
        has_pairs = (F.count("*") > 1) & F.bool_or("active")
        groups = save(
            postings.groupBy("shingle")
            .agg(group_key.alias("group"), has_pairs.alias("useful"))
            .filter("useful")
        )
        return materialize_with_stats(
            postings.join(groups, "shingle")
            .select("group", "node", "active")
            .distinct()
        )
