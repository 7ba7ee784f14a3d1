import random
import zlib

import pytest

from churnlens.llm import queries
from churnlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import to_multiset, prose

# Synthetic placeholders for toxic words.
INSULTS = ["zork", "qwyx", "Wrzzt"]


def make_labelled_data(count):
    rng = random.Random(0)
    labels = [int(i % 4 == 0) for i in range(count)]
    texts = [
        f"{prose(i, 40)} {rng.choice(INSULTS) * labels[i]} {prose(count + i, 20)}"
        for i in range(count)
    ]
    return list(enumerate(texts)), list(enumerate(labels))


@pytest.fixture(scope="module")
def model(frame, label_frame):
    texts, labels = make_labelled_data(200)
    return fit_toxicity(
        frame(texts), label_frame([*labels, (None, 1), (3, None), (999, 1), (0, 1)])
    )


def test_detects_insult_at_end_of_long_text(frame, model):
    clean = prose(9000, 30_000)
    scores = dict(
        score_toxicity(frame([(1, clean), (2, clean + " ZORK")]), model).collect()
    )
    assert scores[1] < 0.1 and scores[2] > 0.7


def test_every_edge_case_row_gets_low_score(odd_docs, odd_pairs, model):
    rows = score_toxicity(odd_docs, model).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        pair[:1] for pair in odd_pairs
    )
    assert all(0 <= row.score < 0.3 for row in rows)


def test_model_is_independent_of_partitioning(frame, label_frame):
    texts, labels = make_labelled_data(200)
    model_a, model_b = (
        fit_toxicity(frame(texts, partitions), label_frame(labels), max_examples=150)
        for partitions in (1, 5)
    )
    assert (model_a.buckets.tolist(), model_a.weights.tolist()) == (
        model_b.buckets.tolist(),
        model_b.weights.tolist(),
    )


def test_ignores_word_seen_in_only_three_toxic_texts(frame, label_frame):
    texts = [
        (i, f"{prose(i, 30)} {'zork' * (i < 20)} {'xylyl' * (i < 3)}")
        for i in range(200)
    ]
    model = fit_toxicity(
        frame(texts), label_frame((i, int(i < 20)) for i in range(200))
    )
    scores = dict(
        score_toxicity(frame([(1, ""), (2, "xylyl"), (3, "zork")]), model).collect()
    )
    assert scores[1] == scores[2] < 0.1 and scores[3] > 0.7


def test_empty_training_set_falls_back_to_prior(odd_docs, no_docs, label_frame):
    model = fit_toxicity(no_docs, label_frame([]))
    assert {
        round(row.score, 2) for row in score_toxicity(odd_docs, model).collect()
    } == {0.1}
    assert score_toxicity(no_docs, model).count() == 0


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).join(
        queries.read_labels(spark, large_dir, "toxic"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = to_multiset(
        (row.label, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
