"""Score texts with a context-mixing language model and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import WordSpans, rebatch_by_bytes, tokenize_lowercase
from churnlens.llm.context_mixing import BLOCK_BYTES, MixingModel
from churnlens.llm.corpus import sanitized_text
from churnlens.llm.weight_join import sum_weights
from churnlens.sources.scratch import materialize_with_stats

# This many of the most frequent words cover nearly all tokens in any text.
HEAD_WORDS = 1 << 19

_COUNTING_BYTES = 16 << 20


def count_tokens(training_docs: DataFrame) -> DataFrame:
    """Return a materialized table of token counts (``uses``), keyed by 64-bit token hash (``key``).

    Tokens are ASCII-lowercased words plus one end-of-text token per text.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, _COUNTING_BYTES):
            hashes = np.concatenate(
                [_tokenize(part["text"]).hashes() for part in rebatch_by_bytes([chunk])]
            )
            keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"key": keys, "uses": counts})

    partial_counts = training_docs.select(sanitized_text()).mapInArrow(
        count_partition, "key long, uses long"
    )
    return materialize_with_stats(
        partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    )


def score_language(
    docs: DataFrame,
    model: MixingModel,
    token_counts: DataFrame,
    head_keys: int = HEAD_WORDS,
) -> DataFrame:
    """Score each row's full text in a single scan.

    ``score`` is the text's log10 probability under the model, and ``bits_per_byte`` is its cross-entropy per byte,
    including the stop byte. ``base_score`` is the log10 probability of its ``n_tokens`` tokens under the unigram counts
    from `count_tokens`, with add-one smoothing. ``n_known`` counts the tokens seen in training, and ``train_tokens`` is
    the total training token count. A null or empty text is scored on its end marker alone.
    """

    def score_and_tokenize(
        chunk: pa.RecordBatch,
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        bits = model.bits_of(chunk["text"])
        tokens = _tokenize(chunk["text"])
        columns = {
            "doc_id": chunk["doc_id"],
            "bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "bits": bits,
        }
        return (
            {**columns, "n_tokens": np.diff(tokens.offsets)},
            tokens.hashes(),
            tokens.offsets,
        )

    train_tokens, vocab_size = token_counts.agg(
        F.zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    weights = token_counts.withColumn("weight", F.log10(F.col("uses") + 1))
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    schema = "doc_id long, bytes long, bits double, n_tokens long"
    return sum_weights(
        texts,
        weights,
        score_and_tokenize,
        schema,
        head_keys=head_keys,
        chunk_bytes=BLOCK_BYTES,
    ).select(
        "doc_id",
        "n_tokens",
        F.col("n_found").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("total")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> WordSpans:
    """Tokenize texts with 0xFF as the end token. It never occurs in UTF-8, so it cannot collide with a word."""
    return tokenize_lowercase(texts, last=b"\xff")
