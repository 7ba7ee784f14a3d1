"""Byte-level BPE encoding and decoding with a pair occurrence index.

Each task deduplicates the pre-tokens of its texts and indexes every adjacent symbol pair by merge rank. It applies
merges in ascending rank order, each at all of its positions at once, and indexes the new pairs that they create.
Partitions are processed in chunks of bounded size, without a shuffle.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from churnlens.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    flatten,
    sizes_to_offsets,
    run_offsets,
    segment_sums,
)
from churnlens.llm.corpus import sanitized_text

# The byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

INDEX_BYTES = 12 << 20

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NO_SYMBOL = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token id to bytes, byte to token id, and ``merges[rank]`` as (left, right, merged) ids."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE from a ``tokenizers`` JSON file. Raise ValueError for any other tokenizer."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in added_tokens
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    ids = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token not in special_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
        np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        ).reshape(-1, 3),
        special_ids,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids``, plus the ``decoded`` text if ``round_trip`` is set.

    Special tokens in the text map to their own ids, and none are inserted. Null or empty text yields an empty array.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, INDEX_BYTES):
            segment_indices, segments = _split_into_segments(chunk["text"], vocabulary)
            segment_tokens = _encode_segments(segments, vocabulary)
            row_offset = 0
            for batch in rebatch_by_bytes([chunk]):
                ids = _expand_indices(
                    segment_indices.slice(row_offset, len(batch)), segment_tokens
                )
                decoded = (
                    {"decoded": _decode_ids(ids, vocabulary)} if round_trip else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )
                row_offset += len(batch)
            # Otherwise Arrow's pool retains freed memory while NumPy allocates more for the next index.
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_ids(batch["ids"], vocabulary),
                }
            )

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class _PairIndex:
    """Pair positions by merge rank, over a circular linked list of symbols with a sentinel after each pre-token."""

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self.symbols, self.merges = symbols, merges
        self.after = np.roll(np.arange(len(symbols), dtype=np.int32), -1)
        self.before = np.roll(self.after, 2)
        keys = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for chunk in np.array_split(
            np.flatnonzero(symbols != _NO_SYMBOL), len(symbols) // 500_000 + 1
        ):
            self._file(chunk)

    def merge_all(self) -> None:
        symbols = self.symbols
        next_pos = self.after
        prev_pos = self.before
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = self.merges[rank].tolist()
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _NO_SYMBOL
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._file(np.concatenate([prev_pos[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by merge rank."""
        keys = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.after[positions]]
        )
        slots = self.keys.searchsorted(keys)
        mergeable = self.keys[slots] == keys
        entries = np.sort(self.ranks[slots[mergeable]] << 32 | positions[mergeable])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.after[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


def _split_into_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.ListArray, pa.Array]:
    """Split texts into dictionary-encoded segments. Return each text's segment indices and the distinct segments.

    A space followed by anything other than whitespace or a special token always starts a pre-token, so the regex
    only needs to run once per distinct segment between such spaces.
    """
    data, offsets = flatten(texts)
    starts_pretoken = np.arange(256) > 32
    starts_pretoken[
        [
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in vocabulary.special_ids),
        ]
    ] = False
    spaces = np.flatnonzero(data[:-1] == 32)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[starts_pretoken[data[1:][spaces]]]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = to_binary_array(data, boundaries).dictionary_encode()
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), dict_array.indices
    ), dict_array.dictionary.cast(pa.string())


def _encode_segments(segments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pretokens = _pretokenize(segments, vocabulary)
    dict_array = pretokens.flatten().dictionary_encode()
    data, offsets = flatten(dict_array.dictionary, after=b" ")
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = _NO_SYMBOL
    for token, token_id in vocabulary.special_ids.items():
        if (pretoken_idx := dict_array.dictionary.index(token).as_py()) >= 0:
            symbols[offsets[pretoken_idx] : offsets[pretoken_idx + 1]] = _NO_SYMBOL
            symbols[offsets[pretoken_idx]] = token_id
    _PairIndex(symbols, vocabulary.merges).merge_all()
    is_token = symbols != _NO_SYMBOL
    tokens = pa.ListArray.from_arrays(
        sizes_to_offsets(segment_sums(is_token, offsets)), symbols[is_token]
    )
    return _expand_indices(
        pa.ListArray.from_arrays(pretokens.offsets, dict_array.indices), tokens
    )


def _pretokenize(segments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pattern = regex.compile(PIECE_PATTERN)
    special_ids = vocabulary.special_ids
    special_pattern = regex.compile(r"(\L<tokens>)", tokens=list(special_ids))

    def split_ordinary(segment: str) -> list[str]:
        if segment.isprintable() or "Cn" not in map(unicodedata.category, segment):
            return pattern.findall(segment)
        # Whether recently assigned code points are letters depends on the Unicode version, so defer to tokenizers.
        return [
            segment[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                segment
            )
        ]

    def split_with_special_tokens(segment: str) -> list[str]:
        parts = (
            [part] if part in special_ids else split_ordinary(part)
            for part in special_pattern.split(segment)
        )
        return [pretoken for part in parts for pretoken in part]

    has_special_tokens = any(
        pc.any(pc.match_substring(segments, token)).as_py() for token in special_ids
    )
    split = split_with_special_tokens if has_special_tokens else split_ordinary
    chunks = (
        segments.slice(start, 20_000).to_pylist()
        for start in range(0, len(segments) + 1, 20_000)
    )
    return pa.concat_arrays(
        [pa.array(list(map(split, chunk)), pa.list_(pa.string())) for chunk in chunks]
    )


def _expand_indices(
    index_lists: pa.ListArray, expansions: pa.ListArray
) -> pa.ListArray:
    """Replace each index ``i`` in ``index_lists`` with the elements of ``expansions[i]``."""
    expanded = expansions.take(index_lists.flatten())
    offsets = index_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        expanded.offsets.take(offsets - offsets[0]), expanded.values
    )


def _decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    data, token_offsets = flatten(vocabulary.spellings.take(ids.flatten()))
    offsets = ids.offsets.to_numpy()
    texts = to_binary_array(data, token_offsets[offsets - offsets[0]]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
