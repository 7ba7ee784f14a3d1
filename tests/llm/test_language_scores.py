import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm import queries
from churnlens.llm.context_mixing import fit_mixing_model
from churnlens.llm.fitting import sigmoid
from churnlens.llm.language_scores import count_tokens, score_language
from churnlens.llm.sql import WORD_COUNT_SCORES_SQL
from tests.llm.texts import assert_matches_sql, prose, split_words

TRAINING_DOCS = [(i, prose(100 + i, 400)) for i in range(120)] + [
    (500, None),
    (501, ""),
]


def fit(docs):
    return fit_mixing_model(docs, table_bits=18, shard_bytes=100_000)


@pytest.fixture(scope="module")
def model(frame):
    return fit(frame(TRAINING_DOCS))


def test_bit_cost_is_near_entropy_for_unseen_prose_and_high_for_noise(model):
    text = prose(7, 2000)
    # Shuffle the text to get noise with the same character distribution.
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    entropy = 2000 * (math.log2(3) + 2 * math.log2(16))
    bits = model.bits_of(pa.array([text, shuffled]))
    assert entropy < bits[0] < 1.15 * entropy and bits[1] > 3 * entropy


def test_next_byte_probabilities_sum_to_one(model):
    context = model.windows_of(pa.array(["bace d"]))[0][-2] & np.uint64(2**56 - 1)
    prediction = model.predict(
        context | np.arange(256, dtype=np.uint64) << np.uint64(56)
    )
    bit_probs = sigmoid(
        np.where(prediction.bits, prediction.logits, -prediction.logits)
    )
    assert bit_probs.prod(0).sum() == pytest.approx(1, abs=1e-5)


def test_fit_counts_every_bit_and_is_independent_of_partitioning(frame, model):
    training_bytes = sum(len((text or "").encode()) + 1 for _, text in TRAINING_DOCS)
    assert model.counts.sum(dtype=np.float64) == 8 * training_bytes * len(model.orders)
    refitted = fit(frame(TRAINING_DOCS[::-1], partitions=7))
    assert np.array_equal(refitted.counts, model.counts) and np.allclose(
        refitted.weights, model.weights
    )


@pytest.mark.parametrize("head_keys", [0, 300, 10**6])
def test_word_counts_are_exact_regardless_of_head_keys(
    frame, odd_docs, odd_pairs, model, head_keys
):
    counts = Counter(
        token
        for _, text in TRAINING_DOCS
        for token in [*split_words(text, lower=True), None]
    )
    rows = score_language(
        odd_docs, model, count_tokens(frame(TRAINING_DOCS)), head_keys
    ).collect()
    assert len(rows) == len(odd_pairs)
    for row in rows:
        freqs = [
            counts[token]
            for token in [*split_words(dict(odd_pairs)[row.doc_id], lower=True), None]
        ]
        expected = sum(
            math.log10((freq + 1) / (counts.total() + len(counts) + 1))
            for freq in freqs
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        assert (
            row.base_score == pytest.approx(expected, rel=1e-9)
            and -math.inf < row.score < 0
        )


def test_empty_training_set_scores_eight_bits_per_byte(frame, no_docs):
    model = fit(no_docs)
    counts = count_tokens(no_docs)
    row = score_language(frame([(1, "some text")]), model, counts).first()
    assert (row.bits_per_byte, row.n_known, row.base_score) == (pytest.approx(8), 0, 0)
    assert score_language(no_docs, model, counts).count() == 0


def test_query_matches_sql(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores.collect()
    )
    assert_matches_sql(scores, sample_dir, WORD_COUNT_SCORES_SQL)
