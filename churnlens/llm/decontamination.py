"""Benchmark decontamination: find training documents that contain a full, partial or lightly edited test item.

Items are indexed with BM25 weights. Each document passage is used as a query to retrieve all candidates above a
score threshold, which are then verified by word n-gram overlap. The corpus is scanned without a shuffle.

Words are lowercased alphanumeric sequences, so matching ignores case and punctuation. Items longer than
`ENTRY_WORDS` words are split into multiple index entries. Passages are twice that length and overlap by half, so a
copy of an entry always falls within a single passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    WordSpans,
    rebatch_by_bytes,
    find_words,
    flatten,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)
from churnlens.llm.corpus import materialize_for_join, sanitized_text
from churnlens.llm.wand import BlockMaxIndex
from churnlens.sources.scratch import materialize_with_stats

ENTRY_WORDS = 64
BM25_K1, BM25_B = 1.2, 0.75

_HITS_SCHEMA = "doc_id long, entry long, score double, in_question long, in_answer long"


class LeakThresholds(NamedTuple):
    """Thresholds for leak detection.

    A passage matches an entry if its normalized BM25 score is at least ``min_score`` and shared n-grams of length
    ``run_words`` cover at least ``min_overlap`` of the entry's words. Items shorter than one n-gram never match.

    ``shard_words`` limits the index size per task; larger benchmarks need one corpus scan per index shard.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    shard_words: int = 2_000_000


def find_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per ``doc_id`` and matching item from ``items(item_id, question, answer)``.

    ``score`` is the best passage's normalized BM25 score. ``question_overlap`` and ``answer_overlap`` are the
    fractions of matched words in each field, or null if the field has no words. Null texts never match.
    """
    entries = materialize_with_stats(
        _split_into_entries(items, thresholds.run_words).withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )
    n_entries, n_words = entries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("words")))
    ).first()
    n_shards = math.ceil(n_words / thresholds.shard_words)
    index = materialize_with_stats(
        entries.join(_build_postings(entries, n_entries, n_words), "entry")
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    shards = (
        index.where(F.pmod(F.xxhash64("entry"), F.lit(n_shards)) == i).toArrow()
        for i in range(n_shards)
    )
    shard_hits = (
        materialize_with_stats(_scan(texts, shard, thresholds))
        for shard in shards
        if len(shard)
    )
    hits = reduce(
        DataFrame.union,
        shard_hits,
        docs.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0),
    )
    best_hits = hits.groupBy("doc_id", "entry").agg(
        *(F.max(name).alias(name) for name in hits.columns[2:])
    )
    return (
        best_hits.join(
            entries.select(
                "entry", "item", "item_id", "question_words", "answer_words"
            ),
            "entry",
        )
        .groupBy("doc_id", "item", "item_id")
        .agg(
            F.round(F.max("score"), 9).alias("score"),
            F.try_divide(F.sum("in_question"), F.max("question_words")).alias(
                "question_overlap"
            ),
            F.try_divide(F.sum("in_answer"), F.max("answer_words")).alias(
                "answer_overlap"
            ),
        )
        .drop("item")
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and top-scoring leak.

    Ties are broken by the smallest item id. Rows with the same ``doc_id``, including null, get the same result.
    """
    leaks = find_leaks(docs, items, thresholds)
    top_leak = F.min(F.struct(-F.col("score"), *leaks.columns[1:])).alias("best")
    leaks_by_doc = materialize_for_join(
        leaks.groupBy(F.col("doc_id").alias("leaking")).agg(
            F.count("*").alias("n_items"), top_leak
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            *(f"best.{name}" for name in leaks.columns[1:]),
        )
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows that `flag_leaks` marks as contaminated, keeping all columns."""
    contaminated_ids = materialize_for_join(
        find_leaks(docs, items, thresholds).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _tokenize(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words.

    The only non-ASCII separators are Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F).
    """
    data, offsets = flatten(pc.utf8_lower(texts), after=b" ")
    is_separator = (
        (data < 128)
        & (data - np.uint8(ord("a")) >= 26)
        & (data - np.uint8(ord("0")) >= 10)
    )
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_separator[symbols[:, None] + np.arange(2)] = is_separator[
        punctuation[:, None] + np.arange(3)
    ] = True
    return find_words(data, offsets, is_separator)


def _split_into_entries(items: DataFrame, min_words: int) -> DataFrame:
    """Split each distinct item into entries of roughly equal length, recording where the question ends in each."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            words = _tokenize(chunk["text"])
            question_lengths = np.diff(_tokenize(chunk["question"]).offsets)
            lengths = np.diff(words.offsets)
            entry_counts = -(-lengths // ENTRY_WORDS)
            item_rows = offsets_to_segment_ids(sizes_to_offsets(entry_counts))
            starts = (
                concat_ranges(0, entry_counts)
                * lengths[item_rows]
                // entry_counts[item_rows]
            )
            offsets = np.append(words.offsets[item_rows] + starts, words.offsets[-1])
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(item_rows),
                    "item_id": chunk["item_id"].take(item_rows),
                    "question_words": question_lengths[item_rows],
                    "answer_words": (lengths - question_lengths)[item_rows],
                    "asked": np.maximum(question_lengths[item_rows] - starts, 0),
                    "words": pa.ListArray.from_arrays(
                        offsets, words.hashes().view(np.int64)
                    ),
                }
            )

    question, text = (
        F.make_valid_utf8(F.concat_ws(" ", *cols))
        for cols in (["question"], ["question", "answer"])
    )
    distinct_items = items.select(
        F.col("item_id").cast("long"), question.alias("question"), text.alias("text")
    ).distinct()
    schema = "item long, item_id long, question_words long, answer_words long, asked long, words array<long>"
    entries = distinct_items.withColumn(
        "item", F.xxhash64(*distinct_items.columns)
    ).mapInArrow(split_items, schema)
    return entries.where(F.size("words") >= min_words)


def _build_postings(entries: DataFrame, n_entries: int, n_words: int) -> DataFrame:
    """Build each entry's (term, weight) ``postings``, with BM25 weights normalized to sum to 1 per entry."""
    terms = entries.select(
        "entry", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    term_freqs = terms.groupBy("entry", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    doc_freqs = (
        entries.select(F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = F.log1p((n_entries - F.col("count") + 0.5) / (F.col("count") + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") * (n_entries / max(n_words, 1))
    )
    weight = (
        idf * F.col("frequency") * (BM25_K1 + 1) / (F.col("frequency") + length_norm)
    )
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("entry"))
    weighted_terms = term_freqs.join(
        materialize_with_stats(doc_freqs), "term"
    ).withColumn("weight", normalized_weight)
    return weighted_terms.groupBy("entry").agg(
        F.collect_list(F.struct("term", "weight")).alias("postings")
    )


def _scan(texts: DataFrame, shard: pa.Table, thresholds: LeakThresholds) -> DataFrame:
    """Query one index shard with every passage and return the verified hits."""
    # Entries of similar length have similar weights, so sorting by length keeps the block-max bounds tight.
    shard = shard.take(pc.sort_indices(pc.list_value_length(shard["words"])))
    postings = shard["postings"].combine_chunks()
    entries = shard.select(["entry", "asked", "words"])
    terms, weights = (column.to_numpy() for column in postings.flatten().flatten())
    vocabulary, terms = np.unique(terms, return_inverse=True)
    index = BlockMaxIndex(
        terms, offsets_to_segment_ids(postings.offsets.to_numpy()), weights
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_lookup = pd.Index(vocabulary)
        for chunk in rebatch_by_bytes(batches):
            words = _tokenize(chunk["text"])
            hashes = words.hashes().view(np.int64)
            rows, starts, ends = _split_into_passages(words.offsets)
            queries = _extract_query_terms(
                term_lookup.get_indexer(hashes), starts, ends
            )
            hits = []
            for passage_idx, entry_idx, score in index.search(
                *queries, thresholds.min_score
            ):
                entry_id, question_end, entry_words = (
                    column[entry_idx].as_py() for column in entries.columns
                )
                matched = _shared_ngram_mask(
                    entry_words,
                    hashes[starts[passage_idx] : ends[passage_idx]].tolist(),
                    thresholds.run_words,
                )
                if sum(matched) >= thresholds.min_overlap * len(entry_words):
                    hits.append(
                        (
                            rows[passage_idx],
                            entry_id,
                            score,
                            sum(matched[:question_end]),
                            sum(matched[question_end:]),
                        )
                    )
            if hits:
                hit_rows, *columns = map(pa.array, zip(*hits))
                names = ["doc_id", "entry", "score", "in_question", "in_answer"]
                yield pa.record_batch(
                    [chunk["doc_id"].take(hit_rows), *columns], names=names
                )

    return texts.mapInArrow(scan_batches, _HITS_SCHEMA)


def _split_into_passages(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end word offsets of every passage."""
    counts = np.maximum(-(-np.diff(offsets) // ENTRY_WORDS) - 1, 1)
    rows = offsets_to_segment_ids(sizes_to_offsets(counts))
    starts = offsets[rows] + ENTRY_WORDS * concat_ranges(0, counts)
    return rows, starts, np.minimum(starts + 2 * ENTRY_WORDS, offsets[rows + 1])


def _extract_query_terms(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct terms as a flat array with offsets, skipping out-of-vocabulary terms (-1)."""
    in_vocab = np.flatnonzero(terms >= 0)
    query_starts = in_vocab.searchsorted(starts)
    counts = in_vocab.searchsorted(ends) - query_starts
    pairs = sorted_distinct(
        offsets_to_segment_ids(sizes_to_offsets(counts)) << 32
        | terms[in_vocab][concat_ranges(query_starts, counts)]
    )
    return pairs & 0xFFFFFFFF, pairs.searchsorted(np.arange(len(starts) + 1) << 32)


def _shared_ngram_mask(
    entry_words: list[int], passage_words: list[int], n: int
) -> list[bool]:
    """Return a mask of the entry's words that are covered by an n-gram shared with the passage."""
    passage_ngrams = set(zip(*(passage_words[i:] for i in range(n))))
    mask = [False] * len(entry_words)
    for start, ngram in enumerate(zip(*(entry_words[i:] for i in range(n)))):
        if ngram in passage_ngrams:
            mask[start : start + n] = [True] * n
    return mask
