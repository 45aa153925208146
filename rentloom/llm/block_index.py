"""Locate the n-th unit of UTF-8 text without materializing all units.

The text is split into fixed-size blocks, and a Fenwick tree (Fenwick, 1994) indexes the number of
units and code points that start in each block. Binary lifting finds the block containing a unit,
and only that block is rescanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 128

# Column indices of the two counts in the Fenwick tree.
UNITS, CODE_POINTS = 0, 1

# Bounds the memory used by the start masks, regardless of text length.
_BLOCKS_PER_BATCH = 1 << 12


class FenwickTree:
    """Fenwick tree for vectorized prefix-sum queries over a table of counts."""

    def __init__(self, counts: np.ndarray):
        self._sums = np.insert(counts.astype(np.int64), 0, 0, axis=0)
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._sums[2 * step :: 2 * step]
            parents += self._sums[step :: 2 * step][: len(parents)]

    def before(self, rows: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each row index."""
        prefix_sums = self._sums[rows]
        while (rows := rows & (rows - 1)).any():
            prefix_sums += self._sums[rows]
        return prefix_sums

    def find(self, column: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row containing each 0-based rank in a column and its exclusive prefix sums."""
        rows = np.zeros(len(ranks), dtype=np.int64)
        prefix_sums = self._sums[rows]
        for step in reversed(self._steps):
            next_sums = prefix_sums + self._sums.take(rows + step, axis=0, mode="clip")
            can_advance = (rows + step < len(self._sums)) & (
                next_sums[:, column] <= ranks
            )
            rows[can_advance] += step
            prefix_sums[can_advance] = next_sums[can_advance]
        return rows, prefix_sums


class BlockIndex:
    """Rank/select index over the units of UTF-8 text.

    A unit is a maximal run of the ASCII bytes in ``joining``, or any other single code point.
    """

    def __init__(self, data: np.ndarray, joining: bytes):
        self._joins = bytes(byte in joining for byte in range(256))
        # Each block view includes the preceding byte. Pad with UTF-8 continuation bytes, which
        # never start a unit or code point and never extend a run.
        padded = np.pad(
            data, (1, BLOCK_BYTES - len(data) % BLOCK_BYTES), constant_values=0x80
        )
        self._blocks = np.lib.stride_tricks.sliding_window_view(padded, BLOCK_BYTES + 1)
        self._blocks = self._blocks[::BLOCK_BYTES]
        counts = [
            masks.sum(axis=2).T for _, masks in self._read(np.arange(len(self._blocks)))
        ]
        self._tree = FenwickTree(np.concatenate(counts))

    def counts_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, local_offsets = np.divmod(offsets, BLOCK_BYTES)
        totals = self._tree.before(blocks)
        for batch, masks in self._read(blocks):
            totals[batch] += (
                (masks & (np.arange(BLOCK_BYTES) < local_offsets[batch, None]))
                .sum(axis=2)
                .T
            )
        return totals

    def code_points_before(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the starting code point offset for each 0-based unit index."""
        blocks, totals = self._tree.find(UNITS, unit_indices)
        local_ranks = unit_indices - totals[:, UNITS]
        code_points = totals[:, CODE_POINTS]
        for batch, masks in self._read(blocks):
            is_before_unit = masks[UNITS].cumsum(axis=1) <= local_ranks[batch, None]
            code_points[batch] += (masks[CODE_POINTS] & is_before_unit).sum(axis=1)
        return code_points

    def _read(self, blocks: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Scan blocks in batches, yielding each slice and its unit and code point start masks."""
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            batch = slice(start, start + _BLOCKS_PER_BATCH)
            data = self._blocks[blocks[batch]]
            in_run = np.frombuffer(data.tobytes().translate(self._joins), bool).reshape(
                data.shape
            )
            is_lead_byte = data[:, 1:] & 0xC0 != 0x80
            yield batch, np.stack(
                [is_lead_byte & ~(in_run[:, 1:] & in_run[:, :-1]), is_lead_byte]
            )
