"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Each iteration inserts one symbol from every string, last to first, and rewrites
both arrays sequentially. Suffixes are never compared directly.
"""

from __future__ import annotations

import numpy as np


def build_collection_bwt(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's preceding symbol (BWT) and common prefix length with the previous suffix (LCP).

    Each string must start with the sentinel 0 and contain no other 0. Empty suffixes sort first, in input order.
    """
    lengths = np.diff(offsets) - 1
    rows = starts = np.zeros(0, np.int64)
    # Pad the LCP array with one extra entry so that the last row has a successor.
    bwt = np.zeros(len(lengths), symbols.dtype)
    lcp = np.zeros(len(lengths) + 1, np.min_scalar_type(lengths.max()))
    for column in range(lengths.max(), 0, -1):
        # Activate each string only at its last column, to keep the arrays small for as long as possible.
        new_strings = np.flatnonzero(lengths == column)
        rows = np.append(new_strings, rows)
        starts = np.append(offsets[new_strings], starts)
        new_symbols = bwt[rows] = symbols[starts + column]
        bwt_order = np.argsort(bwt, kind="stable")
        insert_order = np.argsort(new_symbols, kind="stable")
        is_new = np.zeros(len(bwt), bool)
        is_new[rows] = True
        ranks = np.empty_like(rows)
        ranks[insert_order] = np.flatnonzero(is_new.take(bwt_order))

        # An extended suffix's neighbours come from the nearest previous and next rows with the same BWT symbol.
        prev_rows = bwt_order[ranks - 1]
        next_rows = bwt_order[(ranks + 1) % len(bwt)]
        prev_lcp = _extend_lcp(lcp, prev_rows, rows, bwt[prev_rows] == new_symbols)
        next_lcp = _extend_lcp(lcp, rows, next_rows, bwt[next_rows] == new_symbols)

        rows = ranks[insert_order] + len(rows)
        starts = starts[insert_order]
        is_existing = np.ones(len(lcp) + len(rows), bool)
        is_existing[rows] = False
        bwt = _insert_rows(bwt, is_existing[:-1], rows, 0)
        lcp = _insert_rows(lcp, is_existing, rows, prev_lcp[insert_order])
        lcp[rows + 1] = next_lcp[insert_order]
    return bwt, lcp[:-1]


def find_repeat_starts(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions in ``symbols`` of all repeated substrings of the given ``length``."""
    bwt, lcp = build_collection_bwt(symbols, offsets)
    is_repeated = lcp >= length
    is_repeated[:-1] |= is_repeated[1:]
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    is_repeat_start = np.zeros(len(symbols), bool)
    rows = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    while len(rows):
        is_active = bwt[rows] != 0
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
        is_repeat_start[positions] = is_repeated[rows]
    return np.flatnonzero(is_repeat_start)


def _extend_lcp(
    lcp: np.ndarray,
    start_rows: np.ndarray,
    end_rows: np.ndarray,
    same_symbol: np.ndarray,
) -> np.ndarray:
    """Return the LCP of each pair of rows plus one if their BWT symbols match, otherwise 0."""
    valid = np.flatnonzero(same_symbol & (start_rows < end_rows))
    extended_lcp = np.zeros(len(start_rows), lcp.dtype)
    extended_lcp[valid] = (
        np.minimum.reduceat(
            lcp, np.column_stack([start_rows, end_rows])[valid].ravel() + 1
        )[::2]
        + 1
    )
    return extended_lcp


def _insert_rows(
    values: np.ndarray,
    is_existing: np.ndarray,
    rows: np.ndarray,
    new_values: np.ndarray | int,
) -> np.ndarray:
    merged = np.empty(len(is_existing), values.dtype)
    merged[is_existing], merged[rows] = values, new_values
    return merged
