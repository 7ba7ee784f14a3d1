"""Texts as flat NumPy arrays, for the work that a task does on its own rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Every row counts as this many bytes more than its text, which bounds the rows of a chunk too.
ROW_BYTES = 128

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``limit`` bytes of ``text``, however they arrived. No text is cut."""
    held, size = [], 0
    for batch in batches:
        before = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(before, before[start] + limit - size)), len(batch)
            )
            held.append(batch.slice(start, stop - start))
            size += before[stop] - before[start]
            start = stop
            if size >= limit:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by an integer key so that no batch ends inside a group. Groups must be bounded."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end begins, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size``, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edges[1:-1])
    return np.flatnonzero(edges)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The total of each run of integers; 0 for an empty run."""
    return np.diff(sizes_to_offsets(values)[offsets])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def flatten(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, each between ``before`` and ``after``, and the offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    if before or after:
        head, tail, glue = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        texts = pc.binary_join_element_wise(head, texts, tail, glue)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flatten`. Offsets count elements of ``data``, whatever their width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hash(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hash of a sequence with one more item."""
    return mix64(prefixes * _GOLDEN_RATIO + items)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number. Bytes past the end are zero."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes."""
    lengths = ends - starts
    limb_counts = (lengths + 7) >> 3
    limb_offsets = sizes_to_offsets(limb_counts)
    place = concat_ranges(0, limb_counts)
    limbs = eight_byte_view(data)[np.repeat(starts, limb_counts) + 8 * place]
    limbs[limb_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    salts = mix64(np.arange(1, limb_counts.max(initial=0) + 1, dtype=np.uint64))
    sums = segment_sums(mix64(limbs ^ salts[place]).view(np.int64), limb_offsets)
    return extend_hash(sums.view(np.uint64), lengths.view(np.uint64))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or a control character from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class WordSpans(NamedTuple):
    """The words of several texts as spans of ``data``. Text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        gaps_and_words = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
) -> WordSpans:
    """The runs of bytes between separators. Every text must end with a separator."""
    edges = np.flatnonzero(np.diff(separators, prepend=True))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def tokenize_lowercase(
    texts: pa.Array, first: bytes = b"", last: bytes = b""
) -> WordSpans:
    """The blank-separated words of each text with A-Z in lower case, between a ``first`` and ``last`` word if given."""
    data, offsets = flatten(pc.ascii_lower(texts), first + b" ", b" " + last + b" ")
    return find_words(data, offsets, is_whitespace(data))
