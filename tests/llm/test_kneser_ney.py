import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.llm import ngram_shards, queries
from churnlens.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    evaluate_perplexity,
    score_perplexity,
    select_trusted_texts,
)
from churnlens.llm.ngram_shards import ShardLimits, build_packets, plan_shards
from churnlens.sources import scratch
from tests.llm.texts import to_multiset, prose, split_words

TRUSTED_DOCS = [(i, prose(i + 2, 150)) for i in range(40)] + [(90, None), (91, "one")]


class ReferenceModel:
    """Dictionary-based reference implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts, discounts = Counter(counts.values()), [0]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                discounts = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = [0] * (self.order - 1) + split_words(text, lower=True) + [1]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * backoff_prob
        ) / self.totals[context]

    def perplexity(self, text):
        ngrams = self.grams(text)
        return 10 ** (
            -sum(math.log10(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in TRUSTED_DOCS], 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in [(0, 0), ("ba", "ce"), ("never", "seen")]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_keys"), [(1, 10**6), (3, 500), (4, 0)])
def test_perplexity_matches_reference(frame, odd_docs, odd_pairs, order, head_keys):
    reference = ReferenceModel([text for _, text in TRUSTED_DOCS], order)
    rows = score_perplexity(
        odd_docs, fit_kneser_ney(frame(TRUSTED_DOCS), order), head_keys
    ).collect()
    assert len(rows) == len(odd_pairs)
    for row in rows:
        assert row.perplexity == pytest.approx(
            reference.perplexity(dict(odd_pairs)[row.doc_id]), rel=1e-7
        )


@pytest.mark.parametrize("order", [2, 3])
def test_perplexity_matches_reference_with_multiple_waves_and_skewed_words(
    frame, odd_docs, odd_pairs, order
):
    extra_pairs = [
        (92, "la " * 900),
        (93, prose(7, 400).replace(" ", " ba ")),
        (94, "a a\0 \0a 1234567 12345678"),
    ]
    trusted_pairs = [*TRUSTED_DOCS, *extra_pairs]
    pairs = [*odd_pairs, *extra_pairs]
    reference = ReferenceModel([text for _, text in trusted_pairs], order)
    model = fit_kneser_ney(
        frame(trusted_pairs),
        order,
        ShardLimits(shard_tokens=700, wave_tokens=1, max_waves=2),
    )
    assert model.sharding.common.sum() == 2
    rows = score_perplexity(odd_docs.union(frame(extra_pairs)), model).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        assert row.perplexity == pytest.approx(
            reference.perplexity(dict(pairs)[row.doc_id]), rel=1e-7
        )


def test_skewed_word_is_balanced_across_shards(frame):
    texts = frame(
        [(i, " ".join(f"the w{i}x{j}" for j in range(200))) for i in range(40)], 1
    ).select("text")
    sharding, _ = plan_shards(texts, 3, ShardLimits(shard_tokens=1000))
    sizes = [
        size
        for (size,) in sharding.deal(texts, range(sharding.shards))
        .select(F.length("packet"))
        .collect()
    ]
    assert len(sizes) == 17 and max(sizes) < 2 * min(sizes)


def test_persisted_model_and_scores_are_smaller_than_input(
    frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    pairs = [(i, prose(i, 2000)) for i in range(100)]
    assert (
        evaluate_perplexity(frame(pairs), fit_kneser_ney(frame(pairs))).count() == 100
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < sum(len(text) for _, text in pairs)
    )


def test_wave_count_does_not_affect_scores_or_persisted_row_count(
    frame, monkeypatch, tmp_path
):
    docs = frame([*TRUSTED_DOCS, TRUSTED_DOCS[0]])
    row_counts = []
    scores = []
    models = [
        fit_kneser_ney(docs, limits=ShardLimits(wave_tokens=1, max_waves=waves))
        for waves in (1, 3)
    ]
    for model, scratch_dir in zip(models, (tmp_path / "one", tmp_path / "three")):
        monkeypatch.setattr(
            scratch,
            "shared_folder",
            lambda spark, scratch_dir=scratch_dir: str(scratch_dir),
        )
        scores.append(to_multiset(score_perplexity(docs, model)))
        row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in scratch_dir.rglob("*.parquet")
            )
        )
    assert scores[0] == scores[1]
    assert row_counts[0] == row_counts[1] > 0


def test_large_wave_is_split_into_bundles_without_changing_perplexity(
    frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(ngram_shards, "shared_folder", lambda spark: str(tmp_path))
    limits = ShardLimits(shard_tokens=300, wave_tokens=1, max_waves=2, bundle_shards=2)
    model = fit_kneser_ney(frame(TRUSTED_DOCS), 3, limits)
    reference = ReferenceModel([text for _, text in TRUSTED_DOCS], 3)
    bundles = [shards for shards, _ in model.sharding.deals(100, model.texts)]
    assert [len(shards) for shards in bundles] == [2, 2, 2, 2, 2, 3, 3, 3, 2]
    assert [shard for shards in bundles for shard in shards] == list(
        range(model.sharding.shards)
    )
    pairs = [*TRUSTED_DOCS, TRUSTED_DOCS[0], (None, prose(500, 300))]
    rows = score_perplexity(frame(pairs), model).collect()
    assert len(rows) == len(pairs) and not any(tmp_path.iterdir())
    for row in rows:
        assert row.perplexity == pytest.approx(
            reference.perplexity(dict(pairs)[row.doc_id]), rel=1e-7
        )


@pytest.mark.parametrize(
    ("distinct", "shape"), [(1, (1, 1)), (1, (4, 9)), (3, (2, 8)), (10**5, (3, 70_001))]
)
def test_packet_round_trip_preserves_columns(distinct, shape):
    rng = np.random.default_rng(distinct)
    columns = rng.choice(rng.integers(2**64, size=distinct, dtype=np.uint64), shape)
    (unpacked,) = ngram_shards.unpack_packets(
        [build_packets(np.zeros(shape[1], int), columns)]
    )
    assert np.array_equal(unpacked, columns)


def test_packet_uses_under_nine_bytes_per_distinct_value_run():
    runs = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64).repeat(7)
    (packet,) = build_packets(np.zeros(len(runs), int), runs[None])[
        "packet"
    ].to_pylist()
    assert len(packet) < 9 * 200


def test_model_counts_every_distinct_trusted_text(frame, label_frame):
    texts = [(i, f"word{i}") for i in range(3500)]
    docs = frame([*texts, (4000, "word0"), (4001, "distrusted"), (4002, "unlabelled")])
    labels = label_frame(
        [
            *((doc_id, 1) for doc_id, _ in texts),
            (4000, 1),
            (4001, 0),
            (5000, 1),
            (None, 1),
        ]
    )
    model = fit_kneser_ney(select_trusted_texts(docs, labels), order=1)
    # Each word occurs once; the end-of-text token occurs once per distinct text.
    assert dict(model.weights.groupBy("uses").count().collect()) == {1: 3500, 3500: 1}


def test_keep_share_is_applied_per_language(frame):
    docs = frame(
        [(i, prose(1000 + i, 60) + " strange" * (i % 3 * 30)) for i in range(60)]
    )
    rows = evaluate_perplexity(
        docs, fit_kneser_ney(frame(TRUSTED_DOCS), 2), keep_share=0.75
    ).collect()
    assert Counter(row.lang for row in rows if row.kept) == {
        "en": 15,
        "de": 15,
        None: 15,
    }
    assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)


def test_empty_training_set_keeps_all_rows_with_equal_perplexity(frame, no_docs):
    model = fit_kneser_ney(no_docs, 2)
    rows = evaluate_perplexity(frame([(1, "a b"), (2, None)]), model).collect()
    assert [(row.perplexity, row.kept) for row in rows] == [(1, True)] * 2
    assert evaluate_perplexity(no_docs, model).count() == 0


def test_keeps_good_held_out_documents_and_drops_most_bad_ones(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels = queries.read_labels(spark, sample_dir, "quality")
    verdicts = evaluate_perplexity(
        docs,
        fit_kneser_ney(select_trusted_texts(docs, labels.filter("doc_id % 2 = 0"))),
    )
    held_out = verdicts.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "label", "int(kept) AS kept"
    )
    keep_rates = dict(held_out.groupBy("label").avg("kept").collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.5
