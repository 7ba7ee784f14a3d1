import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm import queries
from churnlens.llm.collection_bwt import build_collection_bwt
from churnlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import to_multiset, apply_word_edits, prose, split_words


def compute_reference_removals(pairs, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in pairs]
    window_counts = Counter(
        hash(text[i : i + width])
        for _, text in texts
        for i in range(len(text) - width + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[hash(text[i : i + width])] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def compute_reference_flags(pairs, width):
    """Return whether each text shares an n-gram of ``width`` words with another text."""
    tokenized = (split_words(text) for _, text in pairs)
    ngram_sets = [
        {hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)}
        for words in tokenized
    ]
    doc_freqs = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [any(doc_freqs[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets]


def assert_flags_match_reference(frame, pairs, width):
    flags = compute_reference_flags(pairs, width)
    expected = [
        (doc_id, len((text or "").encode()), flag)
        for (doc_id, text), flag in zip(pairs, flags)
    ]
    actual = remove_repeated_passages(frame(pairs), shared_words=width).select(
        "doc_id", "n_bytes", "shares_passage"
    )
    assert set(flags) == {False, True}
    assert to_multiset(actual) == to_multiset(expected)


def collect_removals(docs, *args):
    rows = remove_repeated_passages(docs, *args).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=6))
def test_bwt_and_lcp_array_match_naive_suffix_sort(strings):
    padded = [[0, *string] for string in strings]
    suffixes = sorted(
        (row[i + 1 :], row_idx, row[i])
        for row_idx, row in enumerate(padded)
        for i in range(len(row))
    )
    offsets = np.cumsum([0, *map(len, padded)])
    bwt, lcp = build_collection_bwt(np.concatenate(padded).astype(np.uint8), offsets)
    assert bwt.tolist() == [suffix[2] for suffix in suffixes]
    assert lcp.tolist() == [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


def test_removals_match_reference_on_edge_cases_and_boundary_lengths(frame, odd_pairs):
    exact, short = (
        prose(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in [(30, 400), (31, 399)]
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        f"{short}é",
        f"{short}è",
        "b" * 400,
        "c" * 401,
    ]
    pairs = [
        *odd_pairs,
        *enumerate(texts, 100),
        (200, prose(32, 100) + "-" + prose(32, 100)),
    ]
    assert collect_removals(frame(pairs)) == to_multiset(
        compute_reference_removals(pairs, 400)
    )


@pytest.mark.parametrize(
    ("width", "max_anchor_pieces"), [(1, 4096), (13, 4096), (13, 3), (40, 5)]
)
def test_removes_dense_overlapping_repeats_even_with_skewed_anchors(
    frame, width, max_anchor_pieces
):
    rng = random.Random(width)
    blocks = [
        "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=rng.randint(1, 30)))
        for _ in range(12)
    ]
    pairs = [(i, "".join(rng.choices(blocks, k=rng.randrange(8)))) for i in range(80)]
    assert collect_removals(frame(pairs), width, max_anchor_pieces) == to_multiset(
        compute_reference_removals(pairs, width)
    )


def test_flags_shared_passage_below_removal_threshold(spark, frame, tmp_path):
    long, short, unshared = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("abc", (51, 50, 60))
    )
    flagged = [
        f"{prose(1, 90)} {long} {prose(2, 90)}",
        long.replace(" ", "\r\n"),
        f"{prose(3, 40)} {long}",
    ]
    unflagged = [
        f"{prose(4, 90)} {short} x",
        f"y {short} {prose(5, 90)}",
        f"{unshared} {unshared}",
        long.upper(),
        prose(6, 200),
    ]
    frame(enumerate(flagged + unflagged)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.repeated_passage_cuts(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "shares_passage"
    )
    assert to_multiset(actual) == to_multiset(
        (i, 0, i < len(flagged)) for i in range(len(flagged + unflagged))
    )


def test_flags_match_reference_on_edge_cases_and_near_duplicates(frame, odd_pairs):
    near_duplicates = [
        apply_word_edits(prose(40 + i % 12, 150), i, 3) for i in range(60)
    ]
    assert_flags_match_reference(
        frame, [*odd_pairs, *enumerate(near_duplicates, 100), (50, prose(60, 70))], 51
    )


@pytest.mark.parametrize("width", [1, 14])
def test_flags_match_reference_with_small_vocabulary(frame, width):
    rng = random.Random(width)
    pairs = [(i, " ".join(rng.choices("aé", k=i % 30))) for i in range(150)]
    assert_flags_match_reference(frame, pairs, width)


@pytest.mark.parametrize("texts", [[], [None, " "], ["too few words"] * 2])
def test_texts_below_passage_length_are_not_flagged(frame, texts):
    actual = remove_repeated_passages(frame(enumerate(texts)), shared_words=51)
    assert [row.shares_passage for row in actual.collect()] == [False] * len(texts)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0


def test_query_matches_brute_force_reference(spark, sample_dir):
    pairs = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            flag,
        )
        for (doc_id, size, spans, deduped), flag in zip(
            compute_reference_removals(pairs, 400), compute_reference_flags(pairs, 51)
        )
    ]
    assert to_multiset(queries.repeated_passage_cuts(spark, sample_dir)) == to_multiset(
        expected
    )
