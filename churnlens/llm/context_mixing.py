"""A byte-level language model using online logistic context mixing.

Based on Mahoney, "Adaptive Weighing of Context Models" (2005). Each bit is predicted from the counts of several
hashed contexts. A mixer sums the predictions as log-odds, with weights selected by a gate, and an adaptive
probability map (APM) refines the result. A trainer processes its text in blocks: it predicts a block, updates its
weights from the errors, and only then updates the counts.

The corpus is sharded across independent trainers. Their counts are summed and their weights are averaged, weighted by
usage. Model size is independent of corpus size. ASCII letters are lowercased, and each text ends with a stop byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    ROW_BYTES,
    to_binary_array,
    rebatch_by_bytes,
    eight_byte_view,
    flatten,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
)
from churnlens.llm.corpus import sanitized_text
from churnlens.llm.fitting import sigmoid

BLOCK_BYTES = 2 << 20

# A window packs a byte and its context into the high bytes of a uint64, and its row index into the low 16 bits.
_MAX_ORDER, _ROW_MASK = 5, 0xFFFF
_STOP_BYTE = b"\xff"
_STEP_WINDOWS = 2048
_CONFIDENCE_LEVELS = 6
_MAP_CELLS, _MAX_LOGIT = 24, 11.99
_MIXER_RATE, _MAP_RATE = 0.05, 0.03
_SLAB_VALUES, _MERGE_FAN_IN = 1 << 15, 128


class _Prediction(NamedTuple):
    """The intermediate values and output logits of a forward pass."""

    slots: np.ndarray
    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    logits: np.ndarray


class MixingModel:
    """Model parameters: bit counts for each context length in ``orders``, mixer weights and APM corrections."""

    def __init__(self, orders: tuple[int, ...], table_bits: int):
        if len(orders) < 2 or not 0 <= min(orders) <= max(orders) <= _MAX_ORDER:
            raise ValueError(f"give two or more orders from 0 to {_MAX_ORDER}")
        self.orders = sorted(orders)
        self.counts = np.zeros((1 << table_bits, 2), np.float32)
        self.weights = np.full(
            (len(orders), 8 * _CONFIDENCE_LEVELS**2), 1 / len(orders), np.float32
        )
        self.corrections = np.zeros(256 * _MAP_CELLS, np.float32)

    def bits_of(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, including its stop byte. Duplicate windows are predicted once."""
        code_lengths = []
        for chunk in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], _ROW_MASK * ROW_BYTES
        ):
            windows, rows = self.windows_of(chunk["text"])
            windows |= rows.view(np.uint64)
            windows.sort()
            rows = windows.astype(np.uint16)
            windows ^= rows
            offsets = run_offsets(windows)
            minibatches = np.array_split(
                windows[offsets[:-1]], len(offsets) // _STEP_WINDOWS + 1
            )
            nats = np.concatenate(
                [self._surprise(minibatch) for minibatch in minibatches]
            )
            code_lengths.append(
                np.bincount(rows, np.repeat(nats, np.diff(offsets))) / math.log(2)
            )
        return np.concatenate(code_lengths)

    def windows_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return every byte packed with its preceding context, in text order, and each window's row index."""
        max_order = self.orders[-1]
        data, offsets = flatten(
            pc.ascii_lower(texts), _STOP_BYTE * max_order, _STOP_BYTE
        )
        in_bounds = np.ones(len(data), bool)
        in_bounds[offsets[1:, None] - np.arange(1, max_order + 1)] = False
        windows = eight_byte_view(data)[in_bounds]
        windows <<= np.uint64(8 * (7 - max_order))
        return windows, offsets_to_segment_ids(
            offsets - max_order * np.arange(len(offsets))
        )

    def predict(self, windows: np.ndarray) -> _Prediction:
        """Predict the eight bits of each window's last byte, each conditioned on the preceding bits."""
        bit_position = np.arange(8)[:, None]
        bit_prefixes = ((windows >> np.uint64(56)).view(np.int64) | 256) >> (
            7 - bit_position
        )
        nodes, bits = bit_prefixes >> 1, bit_prefixes & 1
        contexts = np.stack(
            [
                (windows << np.uint64(8)) >> np.uint64(64 - 8 * order)
                for order in self.orders
            ]
        )
        hashes = mix64(
            contexts << np.uint64(8) | np.array(self.orders, np.uint64)[:, None]
        ).view(np.int64)
        slots = (hashes[:, None, :] + nodes) & (len(self.counts) - 1)
        counts = self.counts.view(np.complex64).ravel().take(slots)
        zeros, ones = counts.real, counts.imag
        inputs = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
        # Gate on the bit position and the quantized counts of the two longest contexts.
        confidence = np.minimum(
            np.ceil(np.log1p(zeros[-2:] + ones[-2:])), _CONFIDENCE_LEVELS - 1
        )
        gates = (confidence[0] * _CONFIDENCE_LEVELS + confidence[1]).astype(
            np.int64
        ) * 8 + bit_position
        mixed = np.clip(
            (self.weights.take(gates, 1) * inputs).sum(0), -_MAX_LOGIT, _MAX_LOGIT
        )
        cells = nodes * _MAP_CELLS + (mixed + _MAP_CELLS // 2).astype(np.int64)
        return _Prediction(
            slots,
            bits,
            inputs,
            gates,
            mixed,
            cells,
            mixed + self.corrections.take(cells),
        )

    def _surprise(self, windows: np.ndarray) -> np.ndarray:
        prediction = self.predict(windows)
        negative_margins = np.where(
            prediction.bits, -prediction.logits, prediction.logits
        )
        return np.log1p(np.exp(negative_margins)).sum(0, np.float64)


class _ModelTrainer:
    """Trains a model on one stream of text with AdaGrad."""

    def __init__(self, model: MixingModel):
        self.model, self.bytes_read = model, 0
        self.weight_squares = np.ones(model.weights.shape)
        self.correction_squares = np.ones(model.corrections.shape)

    def read(self, texts: pa.Array) -> None:
        """Train on ``texts`` in blocks that start small and grow with the bytes read, so counts never get too stale."""
        remaining = self.model.windows_of(texts)[0]
        while len(remaining):
            block, remaining = np.split(remaining, [max(64, self.bytes_read // 3)])
            windows, frequencies = np.unique(block, return_counts=True)
            n_steps = len(windows) // _STEP_WINDOWS + 1
            count_updates = [
                self._learn(windows[step::n_steps], frequencies[step::n_steps])
                for step in range(n_steps)
            ]
            for indices, deltas in count_updates:
                np.add.at(
                    self.model.counts.ravel(),
                    indices.ravel(),
                    np.tile(deltas, indices.size // len(deltas)),
                )
            self.bytes_read += len(block)

    def totals(self) -> np.ndarray:
        """Return the training state as a flat vector that can be summed across trainers."""
        model = self.model
        usage = np.sqrt(np.append(self.weight_squares, self.correction_squares))
        weighted_params = usage * np.append(model.weights, model.corrections)
        return np.concatenate(
            [usage, weighted_params, model.counts.ravel()], dtype=np.float32
        )

    def _learn(
        self, windows: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take one gradient step. Return the pending count updates as (counter indices, increments)."""
        model = self.model
        frequencies = frequencies.astype(np.float32)
        prediction = model.predict(windows)
        bits = prediction.bits.astype(np.float32)
        gradients = prediction.inputs * (
            (bits - sigmoid(prediction.mixed)) * frequencies
        )
        for weights, sum_squares, gradient in zip(
            model.weights, self.weight_squares, gradients
        ):
            _adagrad_step(weights, sum_squares, prediction.gates, gradient, _MIXER_RATE)
        errors = (bits - sigmoid(prediction.logits)) * frequencies
        _adagrad_step(
            model.corrections,
            self.correction_squares,
            prediction.cells,
            errors,
            _MAP_RATE,
        )
        return (2 * prediction.slots + prediction.bits).astype(np.uint32), frequencies


def fit_mixing_model(
    train_docs: DataFrame,
    *,
    orders: tuple[int, ...] = (1, 2, 3, 4),
    table_bits: int = 22,
    shard_bytes: int = 32 << 20,
) -> MixingModel:
    """Fit a model on the full ``text`` column, with one trainer per ``shard_bytes`` of text.

    Rows are sharded and sorted by their hash, so the model does not depend on input partitioning.
    With no training text, every byte costs eight bits.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _ModelTrainer(MixingModel(orders, table_bits))
        for chunk in rebatch_by_bytes(batches, BLOCK_BYTES):
            trainer.read(chunk["text"])
        totals = trainer.totals()
        offsets = np.append(np.arange(0, len(totals), _SLAB_VALUES), len(totals))
        yield from pa.table(
            {"slab": offsets[:-1], "totals": to_binary_array(totals, offsets)}
        ).to_batches(32)

    def sum_slabs(slabs: pa.Table) -> pa.Table:
        rows = (
            flatten(slabs["totals"].combine_chunks())[0]
            .view(np.float32)
            .reshape(len(slabs), -1)
        )
        totals = rows.sum(0, np.float64).astype(np.float32)
        return pa.table(
            {
                "slab": slabs["slab"][:1],
                "totals": [totals.tobytes()],
                "shard": slabs["shard"][:1],
            }
        )

    model = MixingModel(orders, table_bits)
    texts = train_docs.select(
        F.xxhash64("doc_id", "text").alias("turn"), sanitized_text()
    )
    n_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    sharded = texts.repartitionById(
        n_shards, F.pmod("turn", F.lit(n_shards)).cast("int")
    ).sortWithinPartitions("turn")
    slabs = sharded.mapInArrow(train_shard, "slab long, totals binary").withColumn(
        "shard", F.spark_partition_id()
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _MERGE_FAN_IN)
        groups = slabs.withColumn("shard", F.col("shard") % n_shards).groupBy(
            "slab", "shard"
        )
        slabs = groups.applyInArrow(sum_slabs, "slab long, totals binary, shard int")

    n_params = model.weights.size + model.corrections.size
    totals = _ModelTrainer(model).totals()
    merged = slabs.toArrow()
    for start, values in zip(merged["slab"].to_pylist(), merged["totals"]):
        totals[start : start + _SLAB_VALUES] = np.frombuffer(
            values.as_buffer(), np.float32
        )
    usage, weighted_params, counts = np.split(totals, [n_params, 2 * n_params])
    model.weights.flat, model.corrections = np.split(
        weighted_params / usage, [model.weights.size]
    )
    model.counts = counts.reshape(-1, 2)
    return model


def _adagrad_step(
    params: np.ndarray,
    sum_squares: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    gradient = np.bincount(indices.ravel(), grads.ravel(), len(params))
    sum_squares += gradient**2
    params += lr * gradient / np.sqrt(sum_squares)
