"""Perplexity-based quality scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is trained on trusted text. A text's log probability is a constant per token plus the weights of all its
contexts and n-grams. A context's weight is its log back-off weight. An n-gram's weight is the log ratio of its
interpolated probability to its back-off term alone. Scoring therefore needs no chain of back-off lookups.

A table of all weights would be several times the size of the trusted text, so only those that cannot be computed within
one shard are stored. These are the *shared* n-grams: unigrams, and bigrams that begin with a common word. The task that
scores a shard recounts the remaining, shard-local n-grams from the materialized text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from churnlens.llm.corpus import materialize_for_join, sanitized_text
from churnlens.llm.ngram_shards import (
    PACKET_SCHEMA,
    ShardPlan,
    ShardLimits,
    read_shard_packets,
    shuffle_by_shard,
    ngram_keys,
    build_packets,
    encode_padded_words,
    plan_shards,
    hash_to_shard,
    unpack_packets,
)
from churnlens.llm.weight_join import HEAD_KEYS, sum_weights
from churnlens.session import get_parallelism
from churnlens.sources.scratch import (
    materialize_with_stats,
    short_lived_shuffles,
    temporary_tables,
)

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Thresholds are quantiles of log10 perplexity over all documents, rounded up to this many steps per unit.
_STEPS = 10_000
# Weights are summed in fixed point with this many fractional bits, so results do not depend on summation order.
_FRACTION_BITS = 34
_LOW_BITS = 20
# Approximate maximum number of texts whose running totals a task holds in memory.
_TAGS_PER_GROUP = 1 << 18


@dataclass(frozen=True)
class NgramModel:
    """A fitted Kneser-Ney model.

    ``weights(key, weight, uses)`` is keyed by shared n-gram hash, and ``unknown`` is the log10 probability of an
    out-of-vocabulary word. Shard-local weights are derived from the materialized ``texts``, the per-order
    ``discounts``, and ``probabilities``, which holds one packet of shared n-gram probabilities per shard.
    """

    sharding: ShardPlan
    weights: DataFrame
    unknown: float
    texts: DataFrame
    discounts: dict[int, Sequence[float]]
    probabilities: DataFrame

    @property
    def order(self) -> int:
        return self.sharding.order


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one order, sorted by key.

    ``counts`` are raw counts (``uses``) at the highest order and continuation counts (distinct preceding words) at
    lower orders. ``suffixes`` indexes into the next lower level for each n-gram that is not ``shared``.
    """

    keys: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    uses: np.ndarray
    shared: np.ndarray
    suffixes: np.ndarray | None


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct ``(text, label)`` rows of documents labelled 1 in ``labels(doc_id, label)``."""
    trusted = docs.join(
        materialize_for_join(labels.where("label = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return trusted.select(sanitized_text(), F.lit(1).alias("label")).distinct()


def fit_kneser_ney(
    trusted: DataFrame, order: int = 3, limits: ShardLimits = ShardLimits()
) -> NgramModel:
    """Fit an unpruned model on the ``text`` column. The model stays distributed regardless of its size.

    Tokens are ASCII-lowercased words plus an end-of-text token. With no training text, every perplexity is 1.
    """
    spark = trusted.sparkSession
    with short_lived_shuffles(spark), temporary_tables(spark) as save:
        texts = materialize_with_stats(trusted.select(sanitized_text()), "zstd")
        sharding, n_tokens = plan_shards(texts, order, limits)
        parts = [
            save(_count_shards(ngrams, sharding, shards))
            for shards, (ngrams,) in sharding.deals(n_tokens, texts)
        ]
        shard_counts = reduce(DataFrame.union, parts)
        shared = shard_counts.where("gram1 IS NOT NULL")
        counts = _aggregate_shared_counts(shared, order, save)
        discounts = _estimate_discounts(
            counts, shard_counts.where("gram1 IS NULL"), order
        )
        weights, probabilities, unknown_prob = _estimate_shared(counts, discounts, save)
        wave_packets = [
            materialize_with_stats(
                _scatter_shared_probabilities(
                    probabilities, _filter_shards(shared, wave)
                )
            )
            for wave in sharding.waves(n_tokens)
        ]
        shard_probabilities = reduce(DataFrame.union, wave_packets)
        return NgramModel(
            sharding,
            materialize_with_stats(weights),
            math.log10(unknown_prob),
            texts,
            discounts,
            shard_probabilities,
        )


def score_perplexity(
    docs: DataFrame, model: NgramModel, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity`` for each row.

    A null or empty text has only the end-of-text token. ``docs`` is scanned once for the shared n-grams and once per
    wave of shards.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), sanitized_text()
    )
    texts = texts.withColumn("tag", F.xxhash64("doc_id", "text"))
    with short_lived_shuffles(docs.sparkSession):
        shared_totals = materialize_with_stats(
            _sum_shared_weights(texts, model, head_keys)
        )
        n_rows, n_tokens = shared_totals.agg(
            F.count("*"), F.zeroifnull(F.sum("n_tokens"))
        ).first()
        shard_means = _average_shard_weights(
            texts.select("tag", "text"), model, n_rows, n_tokens
        )
    perplexity = F.pow(
        10, -F.col("total") / F.col("n_tokens") - F.col("mean") - model.unknown
    )
    return shared_totals.join(shard_means, "tag", "left").select(
        "doc_id", "lang", "n_tokens", perplexity.alias("perplexity")
    )


def evaluate_perplexity(
    docs: DataFrame, model: NgramModel, keep_share: float = 0.9
) -> DataFrame:
    """Return the output of `score_perplexity` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the lowest that keeps ``keep_share`` of the language's rows, and ties are all kept. Rows with a
    null language form their own group. Training texts have far lower perplexity than comparable unseen texts.
    """
    scores = materialize_with_stats(
        score_perplexity(docs, model).withColumn(
            "step", F.ceil(F.log10("perplexity") * _STEPS)
        )
    )
    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    eligible_steps = (
        scores.groupBy("lang", "step")
        .count()
        .withColumn("share", cumulative_share)
        .where(F.col("share") >= keep_share)
    )
    thresholds = materialize_for_join(
        eligible_steps.groupBy(F.col("lang").alias("language")).agg(
            F.min("step").alias("limit")
        )
    )
    return scores.join(thresholds, F.col("lang").eqNullSafe(F.col("language"))).select(
        *scores.columns[:-1],
        F.pow(10, F.col("limit") / _STEPS).alias("threshold"),
        (F.col("step") <= F.col("limit")).alias("kept"),
    )


def _filter_shards(df: DataFrame, shards: range) -> DataFrame:
    return df.where(F.col("shard").between(shards.start, shards.stop - 1))


def _deduplicate_ngrams(
    words: np.ndarray, uses: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, words and summed uses of the distinct n-grams, sorted by key, plus the inverse indices."""
    keys, inverse = np.unique(ngram_keys(words), return_inverse=True)
    unique_indices = np.empty(len(keys), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return (
        keys,
        words.take(unique_indices, axis=1),
        np.bincount(inverse, uses).astype(np.int64),
        inverse,
    )


def _count_ngram_levels(
    ngrams: Iterable[np.ndarray], sharding: ShardPlan
) -> dict[int, _NgramLevel]:
    """Count one shard's n-grams at every order, deduplicating incrementally so repeats use no extra memory."""
    words = np.empty((sharding.order, 0), np.uint64)
    uses = np.empty(0)
    for chunk in ngrams:
        keys, words, uses, _ = _deduplicate_ngrams(
            np.hstack([words, chunk]), np.append(uses, np.ones(chunk.shape[1]))
        )
    levels, counts = {}, uses
    for n in range(sharding.order, 1, -1):
        is_shared = (
            sharding.is_common(ngram_keys(words[1:]))
            if n == 2
            else np.zeros(len(keys), bool)
        )
        *lower_order, suffixes = _deduplicate_ngrams(
            words[:-1].compress(~is_shared, axis=1), uses[~is_shared]
        )
        levels[n] = _NgramLevel(keys, words, counts, uses, is_shared, suffixes)
        (keys, words, uses), counts = lower_order, np.bincount(suffixes)
    return {
        **levels,
        1: _NgramLevel(keys, words, counts, uses, np.ones(len(keys), bool), None),
    }


def _count_shards(packets: DataFrame, sharding: ShardPlan, shards: range) -> DataFrame:
    """Compute each shard's partial ``count`` and ``uses`` for the shared n-grams.

    Rows with a null ``gram1`` hold counts of counts: ``uses`` is the number of shard-local n-grams with that ``count``.
    """
    column_names = ("shard", "n", "gram1", "gram2", "context2", "count", "uses")

    def build_batch(shard: int, n: int, **columns: np.ndarray) -> pa.RecordBatch:
        size = len(columns["count"])
        columns |= {"shard": np.full(size, shard), "n": np.full(size, n)}
        return pa.record_batch(
            {
                name: columns.get(name, pa.nulls(size, pa.int64()))
                for name in column_names
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _, ngrams in read_shard_packets(batches):
            for n, (keys, words, counts, uses, is_shared, _) in _count_ngram_levels(
                ngrams, sharding
            ).items():
                bigram_columns = (
                    {
                        "gram2": keys[is_shared],
                        "context2": ngram_keys(words[1:, is_shared]),
                    }
                    if n == 2
                    else {}
                )
                gram1 = ngram_keys(words[:1, is_shared])
                yield build_batch(
                    shard,
                    n,
                    gram1=gram1,
                    **bigram_columns,
                    count=counts[is_shared],
                    uses=uses[is_shared],
                )
                counts_of_counts = np.bincount(
                    counts[~is_shared & (counts <= 4)], minlength=5
                )
                yield build_batch(shard, n, count=np.arange(5), uses=counts_of_counts)

    return shuffle_by_shard(len(shards), packets).mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in column_names)
    )


def _aggregate_shared_counts(
    partial_counts: DataFrame, order: int, save: Callable
) -> dict[int, DataFrame]:
    """Sum the partial counts across shards.

    A shared bigram may occur in several shards, so it adds to its last word's continuation count only once aggregated.
    """
    sums = F.sum("count").alias("count"), F.sum("uses").alias("uses")
    unigrams = partial_counts.where("n = 1").select("gram1", "count", "uses")
    counts = {}
    if order > 1:
        counts[2] = save(
            partial_counts.where("n = 2")
            .groupBy("gram2", "gram1", "context2")
            .agg(*sums)
        )
        unigrams = unigrams.union(counts[2].select("gram1", F.lit(1), "uses"))
    return {**counts, 1: save(unigrams.groupBy("gram1").agg(*sums))}


def _estimate_discounts(
    counts: dict[int, DataFrame], histogram: DataFrame, order: int
) -> dict[int, Sequence[float]]:
    """Estimate each order's discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    rare_ngrams = (
        level.where("count <= 4").select(F.lit(n), "count", F.lit(1))
        for n, level in counts.items()
    )
    histogram = (
        reduce(DataFrame.union, rare_ngrams, histogram.select("n", "count", "uses"))
        .groupBy("n", "count")
        .sum("uses")
    )
    counts_of_counts = Counter(
        {(n, k): n_ngrams for n, k, n_ngrams in histogram.collect()}
    )
    discounts = {}
    for n in range(1, order + 1):
        order_discounts = FALLBACK_DISCOUNTS
        if all(counts_of_counts[n, k] for k in (1, 2, 3, 4)):
            scale = counts_of_counts[n, 1] / (
                counts_of_counts[n, 1] + 2 * counts_of_counts[n, 2]
            )
            estimates = [
                k
                - (k + 1) * scale * counts_of_counts[n, k + 1] / counts_of_counts[n, k]
                for k in (1, 2, 3)
            ]
            order_discounts = estimates if min(estimates) > 0 else order_discounts
        discounts[n] = order_discounts
    return discounts


def _estimate_shared(
    counts: dict[int, DataFrame], discounts: dict[int, Sequence[float]], save: Callable
) -> tuple[DataFrame, DataFrame, float]:
    """Return the shared n-gram and context weights, the n-gram probabilities ``p`` and the unknown-word probability."""
    discount_cols = {
        n: F.lit(list(discounts[n]))[F.least("count", F.lit(3)) - 1] for n in counts
    }
    total, backoff_mass, vocab_size = (
        counts[1].agg(F.sum("count"), F.sum(discount_cols[1]), F.count("*")).first()
    )
    unknown_prob = backoff_mass / total / (vocab_size + 1) if vocab_size else 1.0

    def weight_columns(key_col: str, factor: Column, uses_col: str) -> list[Column]:
        return [
            F.col(key_col).alias("key"),
            F.log10(factor).alias("weight"),
            F.col(uses_col).alias("uses"),
        ]

    unigrams = counts[1].withColumn(
        "p", (F.col("count") - discount_cols[1]) / (total or 1) + unknown_prob
    )
    weight_parts = [
        unigrams.select(weight_columns("gram1", F.col("p") / unknown_prob, "uses"))
    ]
    probabilities = unigrams.selectExpr("gram1 AS key", "p")
    if 2 in counts:
        sums = F.sum("count").alias("total"), F.sum(discount_cols[2]).alias("freed")
        contexts = materialize_for_join(counts[2].groupBy("context2").agg(*sums))
        backoff_term = F.col("freed") * F.col("lower")
        mass = F.col("count") - discount_cols[2] + backoff_term
        joined = (
            counts[2]
            .join(contexts, "context2")
            .join(unigrams.selectExpr("gram1", "p AS lower"), "gram1")
        )
        bigrams = joined.select(
            "gram2",
            "uses",
            (mass / F.col("total")).alias("p"),
            (mass / backoff_term).alias("gain"),
        )
        bigrams = save(bigrams)
        weight_parts.append(
            bigrams.select(weight_columns("gram2", F.col("gain"), "uses"))
        )
        weight_parts.append(
            contexts.select(
                weight_columns("context2", F.col("freed") / F.col("total"), "total")
            )
        )
        probabilities = probabilities.union(bigrams.select("gram2", "p"))
    by_key = reduce(DataFrame.union, weight_parts).groupBy("key")
    return (
        by_key.agg(F.sum("weight").alias("weight"), F.max("uses").alias("uses")),
        probabilities,
        unknown_prob,
    )


def _scatter_shared_probabilities(
    probabilities: DataFrame, partial_counts: DataFrame
) -> DataFrame:
    """Build one packet per shard with the probabilities ``p`` of its shared n-grams, sorted by length and key."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("key", "ascending")])
        return pa.Table.from_batches(
            [
                build_packets(
                    table["shard"].to_numpy(),
                    table["p"].to_numpy().view(np.uint64)[None],
                )
            ]
        )

    shard_keys = partial_counts.selectExpr(
        "int(shard) AS shard", "n", "coalesce(gram2, gram1) AS key"
    )
    return (
        shard_keys.join(probabilities, "key")
        .groupBy("shard")
        .applyInArrow(pack, PACKET_SCHEMA)
    )


def _sum_shared_weights(
    texts: DataFrame, model: NgramModel, head_keys: int
) -> DataFrame:
    """Compute each row's ``n_tokens`` and the ``total`` weight of its shared n-grams and their contexts."""
    sharding = model.sharding

    def extract_keys(chunk: pa.RecordBatch) -> tuple[dict, np.ndarray, np.ndarray]:
        # Padding has only a context weight. No bigram ends with it, so a bigram spanning two texts has zero weight.
        words, _, n_tokens = encode_padded_words(chunk["text"], 1)
        keys = ngram_keys([words])
        offsets = sizes_to_offsets(n_tokens + 1)
        bigram_starts = np.flatnonzero(sharding.is_common(keys[:-1]))
        keys = np.insert(
            keys,
            bigram_starts,
            ngram_keys([words[bigram_starts + 1], words[bigram_starts]]),
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "lang": chunk["lang"],
            "tag": chunk["tag"],
            "n_tokens": n_tokens,
        }
        return columns, keys, offsets + bigram_starts.searchsorted(offsets)

    schema = "doc_id long, lang string, tag long, n_tokens long"
    return sum_weights(texts, model.weights, extract_keys, schema, head_keys=head_keys)


def _estimate_shard(
    levels: dict[int, _NgramLevel],
    shared_probabilities: np.ndarray,
    discounts: dict[int, Sequence[float]],
) -> Iterator[tuple[slice, pd.Index, np.ndarray]]:
    """Interpolate each order with the next lower one, yielding lookup tables of context and n-gram weights.

    Each table is ``(word_slice, keys, weights)``, where the slice selects the words that form the key. The last weight
    is 0 and serves as the default for missing keys.
    """

    def build_lookup(
        word_slice: slice, keys: np.ndarray, factors: np.ndarray
    ) -> tuple[slice, pd.Index, np.ndarray]:
        return (
            word_slice,
            pd.Index(keys),
            np.append(np.rint(np.log10(factors) * 2.0**_FRACTION_BITS), 0).astype(
                np.int64
            ),
        )

    lower_probs, shared_bigram_probs = np.split(
        shared_probabilities, [len(levels[1].keys)]
    )
    for n in range(2, len(levels) + 1):
        level, is_local = levels[n], ~levels[n].shared
        context_ids, context_keys = pd.factorize(ngram_keys(level.words[1:])[is_local])
        counts = level.counts[is_local]
        discount = np.array(discounts[n])[np.minimum(counts, 3) - 1]
        total = np.bincount(context_ids, counts)
        backoff_mass = np.bincount(context_ids, discount)
        backoff_term = backoff_mass[context_ids] * lower_probs[level.suffixes]
        mass = counts - discount + backoff_term
        yield build_lookup(slice(1, n), context_keys, backoff_mass / total)
        yield build_lookup(slice(0, n), level.keys[is_local], mass / backoff_term)
        lower_probs = np.empty(len(is_local))
        lower_probs[is_local] = mass / total[context_ids]
        if n == 2:
            lower_probs[level.shared] = shared_bigram_probs


def _sum_shard_weights(
    trusted_packets: DataFrame,
    scoring_packets: DataFrame,
    model: NgramModel,
    shards: range,
    n_groups: int,
) -> DataFrame:
    """Compute partial ``(tag, weight, token count)`` sums for each of ``shards``.

    The result has `PACKET_SCHEMA`, with tags hashed into ``n_groups`` groups.
    """
    sharding = model.sharding
    discounts = model.discounts
    probability_side, trusted_side = 0, 1

    def sum_by_tag(columns: np.ndarray, lookups: list) -> pa.RecordBatch:
        *words, tags = columns
        token_weights = np.zeros(len(tags), np.int64)
        offsets = run_offsets(tags)
        for word_slice, keys, weights in lookups:
            token_weights += weights[keys.get_indexer(ngram_keys(words[word_slice]))]
        tags = tags[offsets[:-1]].view(np.int64)
        return build_packets(
            hash_to_shard(tags, n_groups),
            np.stack([tags, segment_sums(token_weights, offsets), np.diff(offsets)]),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {}
        for shard, side, payloads in read_shard_packets(batches):
            if side == probability_side:
                probabilities = next(payloads)[0].view(np.float64)
            elif side == trusted_side:
                lookups = {
                    shard: list(
                        _estimate_shard(
                            _count_ngram_levels(payloads, sharding),
                            probabilities,
                            discounts,
                        )
                    )
                }
            else:
                yield from (
                    sum_by_tag(columns, lookups.get(shard, [])) for columns in payloads
                )

    return shuffle_by_shard(
        len(shards),
        _filter_shards(model.probabilities, shards),
        trusted_packets,
        scoring_packets,
    ).mapInArrow(score_partition, PACKET_SCHEMA)


def _group_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group's distinct tags with their summed high weight bits, low weight bits and token counts.

    The first input side comes from `_sum_shard_weights`. The optional second holds running totals from earlier shards.
    """
    for group, sides in groupby(read_shard_packets(batches), itemgetter(0)):
        totals = np.empty((4, 0), np.int64)
        for _, is_running_total, payloads in sides:
            for tags, *weight, n_tokens in (
                columns.view(np.int64) for columns in payloads
            ):
                high, low = (
                    weight if is_running_total else np.divmod(*weight, 1 << _LOW_BITS)
                )
                sums = (
                    pd.DataFrame(np.hstack([totals, [tags, high, low, n_tokens]]).T)
                    .groupby(0, sort=False)
                    .sum()
                )
                totals = sums.reset_index().to_numpy().T
        yield group, totals


def _average_shard_weights(
    texts: DataFrame, model: NgramModel, n_rows: int, n_tokens: int
) -> DataFrame:
    """Return the ``mean`` shard-local weight per token for each ``tag``.

    A text's tokens are spread across all waves and bundles of shards, which accumulate into one running total.
    Duplicate rows share a tag and scale its weight and token count equally, so they do not affect the mean.
    """
    n_tasks = min(get_parallelism(texts), len(model.sharding.waves(n_tokens)[0]))
    n_groups = max(n_tasks, math.ceil(n_rows / _TAGS_PER_GROUP))

    def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, totals in _group_totals(batches):
            yield build_packets(np.full(totals.shape[1], group), totals)

    def compute_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tags, high, low, counts in (
            totals.view(np.int64) for totals in unpack_packets(batches)
        ):
            yield pa.record_batch(
                {
                    "tag": tags,
                    "mean": (high * 2.0**_LOW_BITS + low)
                    / counts
                    / 2.0**_FRACTION_BITS,
                }
            )

    with ExitStack() as cleanup_stack:
        running_totals = []
        for shards, sides in model.sharding.deals(n_tokens, model.texts, texts):
            partial_sums = shuffle_by_shard(
                n_groups,
                _sum_shard_weights(*sides, model, shards, n_groups),
                *running_totals,
            )
            # Drop the previous totals as soon as the new ones are saved.
            with cleanup_stack.pop_all():
                save = cleanup_stack.enter_context(temporary_tables(texts.sparkSession))
                running_totals = [
                    save(partial_sums.mapInArrow(merge_totals, PACKET_SCHEMA))
                ]
        return materialize_with_stats(
            running_totals[0].mapInArrow(compute_means, "tag long, mean double")
        )
