import itertools
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import queries
from churnlens.llm.line_crf import LineCrf, fit_crf
from churnlens.llm.quality_rules import (
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
)
from churnlens.llm.sql import QUALITY_COUNTS_SQL
from tests.llm.texts import assert_matches_sql, to_multiset, prose, split_words


def menu(seed, words):
    """Generate synthetic navigation-menu boilerplate."""
    return prose(seed, words).replace(" ", " | ").replace(".", "")


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_path(model, features, path):
    return features @ model.weights @ path + sum(
        model.transitions[step] for step in itertools.pairwise(path)
    )


@pytest.fixture(scope="module")
def model(frame, label_frame):
    texts = [(i, (prose if i % 3 else menu)(i, 100)) for i in range(60)]
    return fit_line_model(
        frame(texts), label_frame((i, min(i % 3, 1)) for i in range(60))
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for _ in range(50):
        model, features = LineCrf(
            rng.normal(size=3), 2 * rng.normal(size=(2, 2))
        ), rng.normal(size=(9, 3))
        decoded = model.decode(features, np.array([0, 0, 1, 9]))
        best_path = max(
            itertools.product((0, 1), repeat=8),
            key=lambda path: score_path(model, features[1:], path),
        )
        assert decoded.tolist() == [features[0] @ model.weights >= 0, *best_path]


def test_fit_crf_maximizes_regularized_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6, 4, 2))
    labels = rng.integers(0, 2, (6, 4))

    def objective(params):
        model = LineCrf(params[:2], params[2:].reshape(2, 2))
        paths = list(itertools.product((0, 1), repeat=4))
        log_norms = [
            np.logaddexp.reduce([score_path(model, chain, path) for path in paths])
            for chain in features
        ]
        return (
            sum(score_path(model, *pair) for pair in zip(features, labels))
            - sum(log_norms)
            - params @ params / 2
        )

    fitted = fit_crf(features, labels, penalty=1.0)
    optimum = np.append(fitted.weights, fitted.transitions)
    assert all(
        objective(optimum) > objective(optimum + delta)
        for delta in 0.02 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_counts_match_reference_on_edge_cases(odd_docs, odd_pairs, model):
    rows = evaluate_quality(odd_docs, model).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in odd_pairs
    )
    assert not any(row.kept and row.base_failed for row in rows)
    filtered_docs = filter_by_quality(odd_docs, model)
    assert filtered_docs.columns == odd_docs.columns
    assert to_multiset(filtered_docs.select("doc_id")) == to_multiset(
        row[:1] for row in rows if row.kept
    )


def test_content_ratio_determines_whether_document_is_kept(frame, model):
    article = "\n".join([menu(100, 12), "", prose(101, 120), menu(102, 24)])
    portal = "\n".join([menu(103, 96), prose(104, 24)])
    rows = {
        row.doc_id: row
        for row in evaluate_quality(frame([(1, article), (2, portal)]), model).collect()
    }
    assert (rows[1].boilerplate_lines, rows[1].kept) == ([0, 12, 13], True)
    assert (rows[2].boilerplate_lines, rows[2].base_failed, rows[2].kept) == (
        list(range(8)),
        False,
        False,
    )


def test_empty_training_set_applies_only_count_based_rules(frame, no_docs, label_frame):
    model = fit_line_model(no_docs, label_frame([]))
    docs = frame([(1, menu(1, 100)), (2, None)])
    assert to_multiset(
        evaluate_quality(docs, model).select("doc_id", "kept")
    ) == to_multiset([(1, True), (2, False)])
    assert (
        evaluate_quality(no_docs, model).count()
        == filter_by_quality(no_docs, model).count()
        == 0
    )


def test_query_matches_sql_and_held_out_labels(spark, sample_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, sample_dir), sample_dir, QUALITY_COUNTS_SQL
    )
    docs = queries.read_documents(spark, sample_dir)
    labels = queries.read_labels(spark, sample_dir, "quality")
    verdicts = evaluate_quality(
        docs, fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    )
    rows = (
        verdicts.filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.label for row in rows]) > 0.97
