"""An inverted index for threshold search using block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of entry ids shared by all terms. This lets block maxima be summed for a batch of queries
to find their live blocks, so cursors only scan those blocks (Dimopoulos, Nepomnyachiy and Suel, 2013).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from churnlens.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets

BLOCK_ENTRIES = 8

_BOUNDS_PER_BATCH = 1 << 16
# Subtracted from the threshold in comparisons, so floating-point error never prunes a match.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Postings sorted by term and entry. A *cell* holds one term's postings within one block."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        self.blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        cells = terms * self.blocks + self.entries // BLOCK_ENTRIES
        self.cell_offsets = run_offsets(cells)
        self.cells = cells[self.cell_offsets[:-1]]
        self.cell_maxima = np.maximum.reduceat(self.weights, self.cell_offsets[:-1])
        self.term_cells = self.cells.searchsorted(
            np.arange(terms[-1] + 2) * self.blocks
        )

        # Common terms have low weights but would dominate the cost, so the upper bounds assume every query has them.
        self.common = np.diff(self.term_cells) > max(self.blocks // 8, 4)
        common_weights = np.bincount(
            self.entries, self.weights * self.common[terms], self.blocks * BLOCK_ENTRIES
        )
        self.granted = common_weights.reshape(-1, BLOCK_ENTRIES).max(1)

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) that meets a positive threshold. Each query is a slice of distinct terms."""
        batch_size = max(_BOUNDS_PER_BATCH // self.blocks, 1)
        for batch_start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
            is_live = (
                self._block_bounds(
                    terms[batch_offsets[0] : batch_offsets[-1]], batch_offsets
                )
                >= threshold - _ROUNDING_TOLERANCE
            )
            for query, block in np.argwhere(is_live).tolist():
                for entry, score in self._walk(
                    terms[batch_offsets[query] : batch_offsets[query + 1]],
                    block,
                    threshold,
                ):
                    yield batch_start + query, entry, score

    def _block_bounds(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each block."""
        is_rare = ~self.common[terms]
        terms = terms[is_rare]
        query_ids = offsets_to_segment_ids(offsets)[is_rare]
        cell_counts = self.term_cells[terms + 1] - self.term_cells[terms]
        cell_indices = concat_ranges(self.term_cells[terms], cell_counts)
        bound_indices = (
            np.repeat((query_ids - terms) * self.blocks, cell_counts)
            + self.cells[cell_indices]
        )
        bounds = np.bincount(
            bound_indices,
            self.cell_maxima[cell_indices],
            (len(offsets) - 1) * self.blocks,
        )
        return bounds.reshape(-1, self.blocks) + self.granted

    def _walk(
        self, terms: np.ndarray, block: int, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Scan a block with one cursor per term, scoring only the entries that the block maxima can't prune."""
        cell_keys = terms * self.blocks + block
        cell_indices = np.minimum(
            self.cells.searchsorted(cell_keys), len(self.cells) - 1
        )
        cell_indices = cell_indices[self.cells[cell_indices] == cell_keys]
        entries = memoryview(self.entries)
        weights = memoryview(self.weights)
        starts = self.cell_offsets[cell_indices]
        ends = self.cell_offsets[cell_indices + 1]
        columns = (self.entries[starts], starts, ends, self.cell_maxima[cell_indices])
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while (
            pivot := bisect_left(
                list(accumulate(c[3] for c in cursors)), threshold - _ROUNDING_TOLERANCE
            )
        ) < len(cursors):
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = sum(
                    weights[pos] for entry, pos, _, _ in cursors if entry == target
                )
                if score >= threshold - _ROUNDING_TOLERANCE:
                    yield target, score
                target += 1
            advanced = (
                (bisect_left(entries, target, pos, end), end, bound)
                for _, pos, end, bound in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end, bound)
                for pos, end, bound in advanced
                if pos < end
            )
