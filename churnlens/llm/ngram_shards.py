"""Shuffle the n-grams of a corpus so that those with the same context are co-located in one shard.

One row per word would multiply the corpus's disk and time cost. Instead, a task serializes its rows for each shard
into one compressed *packet* of 64-bit columns, and a large corpus is shuffled in a few passes (*waves*), each covering
a subset of the shards. With many shards per wave, packets would be small and compress poorly, so such a wave is staged
on disk in a few *bundles* of shards, which are then shuffled sequentially.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrays import (
    rebatch_by_bytes,
    eight_byte_view,
    extend_hash,
    hash_spans,
    tokenize_lowercase,
    run_offsets,
    mix64,
)
from churnlens.session import get_parallelism
from churnlens.sources.files import temporary_folder
from churnlens.sources.scratch import shared_folder

PACKET_SCHEMA = "shard int, packet binary"

_CHUNK_BYTES = 1 << 18
_PACKING_ROWS = 1 << 20
_UNPACKING_ROWS = 1 << 19
_FLAGS_PER_COMMON_WORD = 256
# Fewer bundles would not justify the cost of staging the wave, and more would make its packets small again.
_MIN_BUNDLES, _MAX_BUNDLES = 4, 16
# Header fields: the number of distinct values, back-references, columns and rows in the packet.
_PACKET_HEADER_FORMAT = "<4I"


@dataclass(frozen=True)
class ShardLimits:
    """Limits on memory and disk usage. They do not affect results.

    A shard, which a task holds entirely in memory, has about ``shard_tokens`` training tokens. A wave covers about
    ``wave_tokens`` tokens, or more if needed to stay within ``max_waves``. Each wave costs one scan of the texts. A
    bundle has at least ``bundle_shards`` shards.
    """

    shard_tokens: int = 600_000
    wave_tokens: int = 1 << 24
    max_waves: int = 5
    bundle_shards: int = 12


@dataclass(frozen=True)
class ShardPlan:
    """Partitions n-grams by their second-to-last word. For common words, the key also includes the preceding word.

    ``common`` has one flag per hash bucket. A rare word that falls into a flagged bucket is treated as common.
    """

    order: int
    shards: int
    common: np.ndarray
    limits: ShardLimits

    def is_common(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the common words, given their unigram `ngram_keys`."""
        return self.common[hash_to_shard(keys, len(self.common))]

    def waves(self, tokens: int) -> list[range]:
        """Return the shard range of each wave for a corpus with the given token count."""
        num_waves = min(
            math.ceil(tokens / self.limits.wave_tokens) or 1,
            self.limits.max_waves,
            self.shards,
        )
        return [
            range(
                wave * self.shards // num_waves, (wave + 1) * self.shards // num_waves
            )
            for wave in range(num_waves)
        ]

    def deals(
        self, tokens: int, *sides: DataFrame
    ) -> Iterator[tuple[range, list[DataFrame]]]:
        """Yield the shard range and each side's packets per wave or bundle. Consume each item before advancing."""
        spark = sides[0].sparkSession
        is_large = tokens > self.limits.max_waves * self.limits.wave_tokens
        for wave in self.waves(tokens):
            num_bundles = min(len(wave) // self.limits.bundle_shards, _MAX_BUNDLES)
            if not is_large or num_bundles < _MIN_BUNDLES:
                yield wave, [self.deal(texts, wave) for texts in sides]
                continue
            width = math.ceil(len(wave) / num_bundles)
            with temporary_folder(spark, shared_folder(spark)) as staging_dir:
                staged_dfs = []
                for side, texts in enumerate(sides):
                    self.deal(texts, wave, width).write.parquet(
                        f"{staging_dir}/{side}", partitionBy="shard"
                    )
                    staged_dfs.append(
                        spark.read.schema(PACKET_SCHEMA).parquet(
                            f"{staging_dir}/{side}"
                        )
                    )
                for first_shard in wave[::width]:
                    shards = range(first_shard, min(first_shard + width, wave.stop))
                    yield shards, [
                        side.where(F.col("shard") == first_shard).mapInArrow(
                            _unbundle, PACKET_SCHEMA
                        )
                        for side in staged_dfs
                    ]

    def deal(
        self, texts: DataFrame, wave: range, width: int | None = None
    ) -> DataFrame:
        """Build a wave's packets, holding each token's n-gram (last word first) and its row's other columns.

        If ``width`` is set, each packet holds a bundle of that many shards and is keyed by the first shard's id. Each
        token's own shard id is then stored as the first column.
        """

        def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
            words, starts, _ = encode_padded_words(chunk["text"], self.order + 1)
            shard_keys = ngram_keys([words[:-1]])
            common_positions = np.flatnonzero(self.is_common(shard_keys))
            shard_keys[common_positions] += 3 * shard_keys[common_positions - 1]
            shard_ids = hash_to_shard(shard_keys, self.shards)
            positions = (
                np.flatnonzero((shard_ids >= wave.start) & (shard_ids < wave.stop)) + 1
            )
            # Drop padding tokens; the chunk's first word is always padding.
            positions = positions[words[positions] != words[0]]
            token_counts = np.diff(
                positions.searchsorted(starts), append=len(positions)
            )
            extra_columns = (
                column.to_numpy().view(np.uint64).repeat(token_counts)
                for column in chunk.drop_columns("text").columns
            )
            return np.stack(
                [
                    shard_ids[positions - 1].view(np.uint64),
                    *(words[positions - n] for n in range(self.order)),
                    *extra_columns,
                ]
            )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in _coalesce_chunks(
                map(extract_ngrams, rebatch_by_bytes(batches, _CHUNK_BYTES)),
                _PACKING_ROWS,
            ):
                if width:
                    yield build_packets(
                        columns[0] - (columns[0] - wave.start) % width, columns
                    )
                else:
                    yield build_packets(columns[0], columns[1:])

        return texts.mapInArrow(pack_batches, PACKET_SCHEMA)


def plan_shards(
    texts: DataFrame, order: int, limits: ShardLimits
) -> tuple[ShardPlan, int]:
    """Return the shard plan and total token count for the training texts.

    A word is common if it would fill a third of a shard, so there are at most three per shard. Each task reports
    only its locally frequent words, which is enough to balance the shards.
    """
    min_count = max(1, limits.shard_tokens >> 16)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _coalesce_chunks(
            (
                encode_padded_words(chunk["text"], 0)[0]
                for chunk in rebatch_by_bytes(batches)
            ),
            4 * _PACKING_ROWS,
        ):
            words, counts = np.unique(codes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {
                    "word": words[counts >= min_count],
                    "uses": counts[counts >= min_count],
                }
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "uses": [len(codes)]}
            )

    totals = (
        texts.mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    word_counts = dict(
        totals.where(
            F.isnull("word") | (3 * F.col("uses") > limits.shard_tokens)
        ).collect()
    )
    num_tokens = word_counts.pop(None, 0)
    num_shards = max(
        math.ceil(num_tokens / limits.shard_tokens), get_parallelism(texts)
    )
    common_flags = np.zeros(_FLAGS_PER_COMMON_WORD * len(word_counts) + 1, bool)
    common_flags[
        hash_to_shard(
            ngram_keys([np.fromiter(word_counts, np.int64).view(np.uint64)]),
            len(common_flags),
        )
    ] = True
    return ShardPlan(order, num_shards, common_flags, limits), num_tokens


def encode_padded_words(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 64-bit code per word, plus each text's first token index and token count.

    Each text is left-padded and terminated with bytes that never occur in UTF-8. A word of up to seven bytes is
    encoded inline as its bytes and length, which compresses well. Longer words are hashed.
    """
    data, starts, ends, offsets = tokenize_lowercase(texts, b"\xfe " * padding, b"\xff")
    lengths = ends - starts
    codes = eight_byte_view(data)[starts] << (8 * (-lengths & 7)).view(
        np.uint64
    ) | lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 7)
    codes[long_words] = hash_spans(data, starts[long_words], ends[long_words])
    return codes, offsets[:-1] + padding, np.diff(offsets) - padding


def ngram_keys(words: Iterable[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as one array of word codes per position, last word first."""
    last_word, *context = words
    return reduce(extend_hash, context, mix64(last_word)).view(np.int64)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(num_shards)
        >> np.uint64(32)
    ).view(np.int64)


def build_packets(shard_ids: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """Build a `PACKET_SCHEMA` batch with one packet per shard, preserving row order within each shard."""
    order = shard_ids.astype(np.min_scalar_type(shard_ids.max())).argsort(kind="stable")
    offsets = run_offsets(shard_ids[order])
    packets = [
        _pack(columns.take(order[start:end], axis=1))
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), "packet": packets}
    )


def shuffle_by_shard(num_partitions: int, *sides: DataFrame) -> DataFrame:
    """Co-locate each shard's packets from all ``sides`` in one partition, to be read with `read_shard_packets`."""
    packets = reduce(
        DataFrame.union,
        (side.withColumn("side", F.lit(side_id)) for side_id, side in enumerate(sides)),
    )
    return packets.repartitionById(
        num_partitions, F.col("shard") % num_partitions
    ).sortWithinPartitions("shard", "side")


def read_shard_packets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Yield ``(shard, side, chunks)`` for each shard and side, with packets decoded into bounded column chunks."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["shard"].to_pylist(), batch["side"].to_pylist(), batch["packet"]
        )
    )
    for (shard, side), group in groupby(rows, itemgetter(0, 1)):
        yield shard, side, _coalesce_chunks(
            (_unpack(packet.as_buffer()) for *_, packet in group), _UNPACKING_ROWS
        )


def unpack_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode `PACKET_SCHEMA` batches into column chunks of bounded size, regardless of shard."""
    return _coalesce_chunks(
        (
            _unpack(packet.as_buffer())
            for batch in batches
            for packet in batch["packet"]
        ),
        _PACKING_ROWS,
    )


def _unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns in unpack_packets(batches):
        yield build_packets(columns[0], columns[1:])


def _pack(columns: np.ndarray) -> bytes:
    """Serialize columns with run-length and dictionary encoding, then compress them with zstd.

    A value is stored on first occurrence and back-referenced by dictionary index afterwards; within a run it costs one
    bit. Values are split into byte planes because bytes at the same position compress best together.
    """
    cells = columns.ravel()
    is_run_start = np.append(True, cells[1:] != cells[:-1])
    indices, dictionary = pd.factorize(cells.compress(is_run_start))
    indices = indices.astype(np.uint32)
    is_backref = np.append(False, indices[1:] <= np.maximum.accumulate(indices[:-1]))
    backrefs = indices.compress(is_backref)
    byte_planes = (
        plane
        for array in (dictionary, backrefs)
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T
    )
    buffers = map(
        np.ascontiguousarray,
        (*byte_planes, np.packbits(is_run_start), np.packbits(is_backref)),
    )
    header = struct.pack(
        _PACKET_HEADER_FORMAT, len(dictionary), len(backrefs), *columns.shape
    )
    return b"".join([header, *map(pa.Codec("zstd").compress, buffers)])


def _unpack(packet: pa.Buffer) -> np.ndarray:
    num_distinct, num_backrefs, num_columns, num_rows = struct.unpack_from(
        _PACKET_HEADER_FORMAT, packet
    )
    num_runs = num_distinct + num_backrefs
    num_cells = num_columns * num_rows
    *offsets, size = accumulate(
        [8 * num_distinct, 4 * num_backrefs, (num_cells + 7) // 8, (num_runs + 7) // 8]
    )
    data = np.frombuffer(
        pa.decompress(packet[struct.calcsize(_PACKET_HEADER_FORMAT) :], size, "zstd"),
        np.uint8,
    )
    dictionary, backrefs, is_run_start, is_backref = np.split(data, offsets)
    dictionary = (
        np.stack(dictionary.reshape(8, num_distinct), -1).view(np.uint64).ravel()
    )
    backrefs = np.stack(backrefs.reshape(4, num_backrefs), -1).view(np.uint32).ravel()
    is_backref = np.unpackbits(is_backref, count=num_runs).view(bool)
    run_values = np.empty(num_runs, np.uint64)
    run_values[np.flatnonzero(~is_backref)], run_values[np.flatnonzero(is_backref)] = (
        dictionary,
        dictionary.take(backrefs),
    )
    return run_values.take(
        np.unpackbits(is_run_start, count=num_cells).cumsum(dtype=np.intp) - 1
    ).reshape(num_columns, num_rows)


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate column chunks until they reach ``target_rows`` rows. Never yields an empty chunk."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += chunk.shape[-1]
        if num_rows >= target_rows:
            combined = np.hstack(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        combined, buffer = np.hstack(buffer), []
        yield combined
