import math
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import queries
from churnlens.llm.decontamination import (
    LeakThresholds,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from churnlens.llm.wand import BlockMaxIndex
from tests.llm.texts import to_multiset, apply_word_edits, prose

# Synthetic benchmark items.
ITEMS = [(i, prose(700 + i, 30), prose(800 + i, 10)) for i in range(20)]
EDGE_CASE_ITEMS = [
    (20, prose(900, 400), None),
    (21, None, None),
    (22, "ba", "ce"),
    (None, None, prose(901, 20)),
    ITEMS[0],
]
ITEM_SCHEMA = "item_id long, question string, answer string"


def tokenize_words(text):
    return re.findall(r"\w+", text.lower())


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 301) ** 0.8
    weights = rng.random((150, 300)) * (rng.random((150, 300)) < frequency)
    weights[0, -1] = 1
    weights /= weights.sum(1, keepdims=True)
    query_term_mask = (rng.random((200, 300)) < 3 * frequency) | (
        weights[rng.integers(150, size=200)] > 0.1
    )
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[entries, terms])
    hits = index.search(
        np.nonzero(query_term_mask)[1],
        np.append(0, query_term_mask.sum(1).cumsum()),
        threshold,
    )
    scores = query_term_mask @ weights.T
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold).tolist()
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [10**6, 500])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(
    spark, frame, odd_pairs, shard_words
):
    items = spark.createDataFrame(ITEMS + EDGE_CASE_ITEMS, ITEM_SCHEMA)
    item_text = " ".join(ITEMS[0][1:])
    contaminated = {
        100
        + offset: f"{prose(offset, offset)} {item_text} {prose(offset + 1, 200 - offset)}"
        for offset in range(140)
    }
    contaminated |= {
        300: prose(9, 20_000) + " “" + item_text.upper().replace(" ", ",\u00a0") + "”",
        301: ITEMS[1][1],
        302: apply_word_edits(" ".join(ITEMS[2][1:]), 0, 3),
        303: " ".join(EDGE_CASE_ITEMS[0][1].split()[150:260]),
        304: EDGE_CASE_ITEMS[3][2],
    }
    clean = [
        *odd_pairs,
        (400, " ".join(sorted(item_text.split()))),
        (401, " ".join(item_text.split()[:8])),
    ]
    docs = frame([*clean, *contaminated.items()])
    thresholds = LeakThresholds(shard_words=shard_words)
    rows = flag_leaks(docs, items, thresholds).collect()
    assert to_multiset(row[:1] for row in rows if not row.contaminated) == to_multiset(
        pair[:1] for pair in clean
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert {rows_by_id[doc_id][2:] for doc_id in contaminated if doc_id <= 300} == {
        (1, 0, 1.0, 1.0, 1.0)
    }
    assert (
        rows_by_id[301].item_id,
        rows_by_id[301].question_overlap,
        rows_by_id[301].answer_overlap,
    ) == (1, 1.0, 0.0)
    assert [rows_by_id[doc_id].item_id for doc_id in (302, 303, 304)] == [2, 20, None]
    assert to_multiset(
        drop_leaks(docs, items, thresholds).select("doc_id", "text")
    ) == to_multiset(clean)


def test_score_is_normalized_by_item_bm25_self_score(spark, frame):
    term_counts = [
        Counter(tokenize_words(f"{question} {answer}")) for _, question, answer in ITEMS
    ]

    def bm25_weight(term):
        doc_freq = sum(term in counts for counts in term_counts)
        return (
            math.log(1 + (20 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_counts[1][term]
            * 2.2
            / (term_counts[1][term] + 1.2)
        )

    leak = find_leaks(
        frame([(1, ITEMS[1][1])]), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    ).first()
    assert leak.score == pytest.approx(
        sum(map(bm25_weight, set(tokenize_words(ITEMS[1][1]))))
        / sum(map(bm25_weight, term_counts[1]))
    )


def test_empty_documents_or_benchmark_produce_no_leaks(spark, frame, no_docs):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert flag_leaks(no_docs, items).count() == 0
    assert (
        not flag_leaks(frame([(1, ITEMS[0][1])]), items.limit(0)).first().contaminated
    )


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, sample_dir):
    items = [
        " ".join(tokenize_words(row.text))
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    docs = queries.read_documents(spark, sample_dir)
    rows = queries.benchmark_leaks(spark, sample_dir).join(docs, "doc_id").collect()
    expected = [
        any(map(" ".join(tokenize_words(row.text)).__contains__, items)) for row in rows
    ]
    assert any(expected) and [row.contaminated for row in rows] == expected
