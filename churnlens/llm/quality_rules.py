"""Quality rules: measure length and repetition, classify lines as content or boilerplate, and filter documents.

Words are split on ASCII whitespace (space, and tab through carriage return). Lines are split on line feeds, and blank
lines are skipped. A document's result depends only on its own text, so evaluation is a single scan with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    WordSpans,
    to_binary_array,
    rebatch_by_bytes,
    find_words,
    flatten,
    is_whitespace,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from churnlens.llm.corpus import sample_labelled_texts, sanitized_text
from churnlens.llm.line_crf import LineCrf, fit_crf

SYMBOLS = "#*$%&|<>"

# Character classes whose proportions are used as line features. All other characters fall into one extra class.
_CHAR_CLASSES = (
    SYMBOLS,
    string.ascii_uppercase,
    string.digits,
    "!?",
    ".,;:",
    "\"'()+-/=@[\\]^_`{}~",
)
_OTHER = len(_CHAR_CLASSES)
_UNCOUNTED = len(_CHAR_CLASSES) + 1
_NUM_FEATURES = len(_CHAR_CLASSES) + 7
_RUN_LINES, _CHAIN_LINES = 4, 24

_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, n_lines long, boilerplate_lines array<long>"
)


class QualityThresholds(NamedTuple):
    """Thresholds on word count, n-gram repetition and content share that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    window_words: int = 3
    min_content_share: float = 0.5


class _LineStats(NamedTuple):
    """Statistics for the non-blank lines in a chunk of texts. Text i has lines ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    duplicate: np.ndarray
    repeat_words: np.ndarray
    features: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    max_examples: int = 4000,
    max_lines: int = 48_000,
    penalty: float = 0.3,
) -> LineCrf:
    """Train a line classifier from ``labels(doc_id, label)``, where 1 marks a good document and 0 a bad one.

    Each line inherits its document's label. Short runs of lines from different documents are concatenated into
    sequences, so the model also sees transitions between content and boilerplate. Training uses at most ``max_lines``
    lines from at most ``max_examples`` documents. If either class is missing, the model labels every line as content.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            lines = _compute_line_stats(chunk["text"], thresholds.window_words)
            rows = chunk.select(["example", "label"]).take(
                offsets_to_segment_ids(lines.offsets)
            )
            features = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * _NUM_FEATURES, lines.features.ravel()
            )
            rows = rows.append_column(
                "line", pa.array(concat_ranges(0, np.diff(lines.offsets)))
            )
            yield rows.append_column("features", features)

    sample = (
        sample_labelled_texts(docs, labels, max_examples)
        .withColumn("example", F.xxhash64("text", "label"))
        .mapInArrow(
            extract_features,
            "example long, label int, line long, features array<double>",
        )
        .orderBy(F.xxhash64("example", F.floor(F.col("line") / _RUN_LINES)), "line")
        .limit(max_lines)
        .toArrow()
    )
    targets = sample["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return LineCrf(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    sequences = np.resize(
        np.arange(len(targets)), (-(-len(targets) // _CHAIN_LINES), _CHAIN_LINES)
    )
    return fit_crf(features[sequences], targets[sequences], penalty)


def evaluate_quality(
    docs: DataFrame, model: LineCrf, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_repeat_words`` counts words in an n-gram that occurs more than once in the text. ``base_failed`` is true if
    there are too few words or too many repeated ones. ``boilerplate_lines`` holds zero-based line numbers, and
    ``content_share`` is the fraction of word characters outside those lines. A null or blank text fails, with all
    counts and ``content_share`` set to 0.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_build_report(chunk["text"], model, thresholds),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        evaluate_batches, _REPORT_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame, model: LineCrf, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged and with all their columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (
            {"text": batch["text"].fill_null(""), "row": batch.to_struct_array()}
            for batch in batches
        )
        for chunk in rebatch_by_bytes(map(pa.record_batch, packed)):
            yield pa.RecordBatch.from_struct_array(
                chunk["row"].filter(
                    _build_report(chunk["text"], model, thresholds)["kept"]
                )
            )

    return docs.mapInArrow(filter_batches, docs.schema)


def _build_report(
    texts: pa.Array, model: LineCrf, thresholds: QualityThresholds
) -> dict:
    lines = _compute_line_stats(texts, thresholds.window_words)
    is_content = model.decode(lines.features, lines.offsets)
    per_line = (
        lines.words,
        lines.chars,
        lines.symbols,
        lines.duplicate,
        lines.repeat_words,
        lines.chars * is_content,
    )
    words, chars, symbols, duplicates, repeats, content_chars = (
        segment_sums(counts, lines.offsets) for counts in per_line
    )
    base_failed = (words < thresholds.min_words) | (
        100 * repeats > thresholds.max_repeat_percent * words
    )
    content_share = content_chars / np.maximum(chars, 1)
    boilerplate_offsets = np.flatnonzero(~is_content).searchsorted(lines.offsets)
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": duplicates,
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        "content_share": content_share,
        "n_lines": np.diff(lines.offsets),
        "boilerplate_lines": pa.ListArray.from_arrays(
            boilerplate_offsets, lines.numbers[~is_content]
        ),
    }


def _compute_line_stats(texts: pa.Array, window_words: int) -> _LineStats:
    data, text_offsets = flatten(texts, after=b"\n")
    words = find_words(data, text_offsets, is_whitespace(data))
    byte_offsets = np.append(0, np.flatnonzero(data == 10) + 1)
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_offsets = np.searchsorted(byte_offsets, text_offsets)
    nonblank = np.flatnonzero(np.diff(word_offsets))
    text_ids = offsets_to_segment_ids(line_offsets)[nonblank]

    bin_ids = np.repeat(
        np.arange(len(byte_offsets) - 1) * (_UNCOUNTED + 1), np.diff(byte_offsets)
    )
    bin_ids += np.frombuffer(
        data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    class_counts = np.bincount(bin_ids).reshape(-1, _UNCOUNTED + 1)[
        nonblank, :_UNCOUNTED
    ]
    char_counts = class_counts.sum(1)
    word_counts = np.diff(word_offsets)[nonblank]
    is_duplicate = np.ones(len(nonblank), bool)
    is_duplicate[
        np.unique(
            text_ids << 32 | _factorize(to_binary_array(data, byte_offsets))[nonblank],
            return_index=True,
        )[1]
    ] = False
    repeat_words = segment_sums(
        _repeated_window_mask(words, window_words), word_offsets
    )[nonblank]
    first_byte = data[words.starts[word_offsets[nonblank]]]
    last_byte = data[words.ends[word_offsets[nonblank + 1] - 1] - 1]
    features = np.column_stack(
        [
            np.sqrt(class_counts[:, :_OTHER] / char_counts[:, None]),
            np.ones(len(nonblank)),
            1 / np.sqrt(word_counts),
            word_counts / char_counts,
            first_byte - np.uint8(ord("a")) < 26,
            np.isin(last_byte, list(b".?\"'")),
            is_duplicate,
            repeat_words / word_counts,
        ]
    )
    offsets = np.searchsorted(nonblank, line_offsets)
    line_numbers = nonblank - line_offsets[text_ids]
    return _LineStats(
        offsets,
        line_numbers,
        word_counts,
        char_counts,
        class_counts[:, 0],
        is_duplicate,
        repeat_words,
        features,
    )


def _build_byte_class_table() -> bytes:
    """Build the lookup table from byte value to character class.

    Whitespace and UTF-8 continuation bytes are not counted, so each remaining byte is one code point of a word.
    """
    byte_values = np.arange(256, dtype=np.uint8)
    class_ids = np.where(
        is_whitespace(byte_values) | (byte_values >> 6 == 2), _UNCOUNTED, _OTHER
    ).astype(np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES):
        class_ids[list(chars.encode())] = class_id
    return class_ids.tobytes()


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_window_mask(words: WordSpans, window_words: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``window_words`` words that repeats within the same text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    word_ids = _factorize(words.strings())
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + window_words <= words.offsets[text_ids + 1]
    )
    window_ids = text_ids[starts]
    for position in range(window_words):
        window_ids = _factorize(
            pa.array(window_ids * len(text_ids) + word_ids[starts + position])
        )
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    mask = np.zeros(len(text_ids), bool)
    mask[starts[:, None] + np.arange(window_words)] = True
    return mask
