"""Toxicity: a linear classifier over character n-grams, each scaled by its naive Bayes log-count ratio.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are
probabilities. Scoring is a single scan with no shuffle; the model holds at most ``max_features`` weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten,
    is_whitespace,
    sorted_distinct,
)
from churnlens.llm.corpus import sample_labelled_texts, sanitized_text
from churnlens.llm.fitting import minimize, sigmoid

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 1 << 17
# About three n-grams in a million reach this threshold by chance. The statistic cannot exceed the number of examples,
# so small samples use a fraction of the sample size as the threshold instead.
_MIN_CHI_SQUARED = 22
# Minimum document frequency. Chi-squared overrates rarer n-grams whose texts all happen to be toxic.
_MIN_TEXTS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a text's log-odds are ``bias`` plus the weight of each n-gram bucket it contains."""

    orders: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    orders: tuple[int, ...] = (3, 4, 5, 6, 7, 8),
    max_examples: int = 30_000,
    max_features: int = 2048,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` rows of ``labels(doc_id, label)``, where 1 means toxic.

    Duplicate texts count once. The features are up to ``max_features`` n-grams that are significantly associated with
    the label. ``penalty`` is the L2 regularization strength. If either class is missing, no features are selected
    and every text scores the smoothed fraction of toxic examples, or 0.1 if there are no examples.
    """
    examples = sample_labelled_texts(docs, labels, max_examples)
    buckets, ratios = _select_features(examples, orders, max_features)
    train_labels, rows, features = _build_feature_matrix(examples, orders, buckets)
    # A featureless pseudo-example with target 0.1 keeps the bias finite when a class is missing.
    targets = np.append(train_labels, 0.1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        logits = bias + np.bincount(rows, (weights * ratios)[features], len(targets))
        errors = sigmoid(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + penalty / 2 * (
            weights @ weights
        )
        weight_gradient = (
            ratios * np.bincount(features, errors[rows], len(weights))
            + penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    fitted = minimize(loss_and_gradient, np.zeros(len(buckets) + 1), tolerance=1e-5)
    return ToxicityModel(orders, buckets, fitted[:-1] * ratios, float(fitted[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    Empty texts are scored from the bias alone.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(model.buckets)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            rows, features = _extract_ngram_features(
                batch["text"], model.orders, feature_index
            )
            logits = model.bias + np.bincount(rows, model.weights[features], len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    feature_index = np.full(_BUCKETS, -1, np.min_scalar_type(-len(buckets) - 1))
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_ngram_features(
    texts: pa.Array, orders: tuple[int, ...], feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, bucket) pairs, or (row, feature) pairs if ``feature_index`` is given.

    Each n-gram lies within a single lowercased word padded with a space on either side.
    """
    texts = pc.utf8_lower(texts)
    data = flatten(texts, b" ", b" ")[0]
    code_points = np.frombuffer(
        np.where(is_whitespace(data), 32, data).tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 2
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    within_word = np.ones(len(code_points) + 1, bool)
    pairs = []
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[order - 1 :]
        ) * np.uint32(0x9E3779B1)
        can_extend = (
            code_points[order - 2 : -1] != 32
            if order > 2
            else rows[: len(hashes)] == rows[order - 1 :]
        )
        within_word = within_word[:-1] & can_extend
        if order in orders:
            positions = np.flatnonzero(within_word)
            ngram_ids = hashes[positions] >> (32 - _BUCKET_BITS)
            if feature_index is not None:
                ngram_ids = feature_index.take(ngram_ids)
                positions = positions[ngram_ids >= 0]
                ngram_ids = ngram_ids[ngram_ids >= 0]
            pairs.append(rows[positions].astype(np.int64) << _BUCKET_BITS | ngram_ids)
    distinct_pairs = sorted_distinct(np.concatenate(pairs))
    return distinct_pairs >> _BUCKET_BITS, distinct_pairs & (_BUCKETS - 1)


def _select_features(
    examples: DataFrame, orders: tuple[int, ...], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by chi-squared association with the label, and their log-count ratios."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_BUCKETS, 2), np.int32)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            rows, buckets = _extract_ngram_features(batch["text"], orders)
            np.add.at(
                counts.reshape(-1),
                2 * buckets + batch["label"].to_numpy()[rows],
                np.int32(1),
            )
        seen_buckets = np.flatnonzero(counts.view(np.int64))
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "clean": counts[seen_buckets, 0],
                "toxic": counts[seen_buckets, 1],
            }
        )

    n_clean, n_toxic = examples.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    total = n_clean + n_toxic
    clean = F.sum("clean").cast("double")
    toxic = F.sum("toxic").cast("double")
    marginal_product = (clean + toxic) * (total - clean - toxic) * n_clean * n_toxic
    top_features = (
        examples.mapInArrow(count_buckets, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(
            F.try_divide(
                total * (toxic * n_clean - clean * n_toxic) ** 2, marginal_product
            ).alias("chi_squared"),
            F.log((toxic + 1) / (n_toxic + 2) / ((clean + 1) / (n_clean + 2))).alias(
                "ratio"
            ),
            (clean + toxic).alias("texts"),
        )
        .filter(F.col("texts") >= min(_MIN_TEXTS, n_toxic))
        .filter(F.col("chi_squared") > min(_MIN_CHI_SQUARED, total / 5))
        .orderBy(F.desc("chi_squared"), "bucket")
        .limit(limit)
        .toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _build_feature_matrix(
    examples: DataFrame, orders: tuple[int, ...], buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the labels and the (example, feature) index pairs.

    Each example is collected to the driver as one bit per feature, regardless of text length.
    """
    bytes_per_row = len(buckets) // 8 + 1

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(buckets)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            feature_bits = np.zeros((len(batch), 8 * bytes_per_row), bool)
            feature_bits[
                _extract_ngram_features(batch["text"], orders, feature_index)
            ] = True
            packed = to_binary_array(
                np.packbits(feature_bits), np.arange(len(batch) + 1) * bytes_per_row
            )
            yield pa.record_batch({"label": batch["label"], "marks": packed})

    table = examples.mapInArrow(encode_features, "label int, marks binary").toArrow()
    table = table.sort_by([("label", "ascending"), ("marks", "ascending")])
    feature_bits = np.unpackbits(flatten(table["marks"].combine_chunks())[0])
    return table["label"].to_numpy(), *np.divmod(
        np.flatnonzero(feature_bits), 8 * bytes_per_row
    )
