"""Joint encoding of low-cardinality columns, so each row is aggregated once per group, not per column.

A group has one cell for each combination of its columns' values. When rows far outnumber cells, it is
faster to aggregate by cell first and then roll the cell totals up to each column value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


class JointColumnGroups:
    """Packs columns with cardinalities ``sizes`` into groups of at most ``max_cells`` cells.

    A column that exceeds the limit gets its own group. Each column value has a global slot index, and
    each cell a global cell index. For each group, ``slots`` has one row per column, mapping cells to slots.
    """

    def __init__(self, sizes: Sequence[int], max_cells: int) -> None:
        self.sizes, self.columns, widths = sizes, [], []
        for column in sorted(range(len(sizes)), key=lambda column: -sizes[column]):
            candidates = (
                i
                for i, width in enumerate(widths)
                if width * sizes[column] <= max_cells
            )
            if (group_idx := next(candidates, len(widths))) == len(widths):
                self.columns.append([])
                widths.append(1)
            self.columns[group_idx].append(column)
            widths[group_idx] *= sizes[column]
        self.starts = np.cumsum([0, *widths])
        self.n_cells = sum(widths)

        slot_offsets = np.cumsum([0, *sizes])
        self.slots = [
            np.array(
                [
                    slot_offsets[c]
                    + np.arange(width) // self._stride(group, c) % sizes[c]
                    for c in group
                ]
            )
            for group, width in zip(self.columns, widths)
        ]
        slots = np.concatenate([slot_map.ravel() for slot_map in self.slots])
        cells = [
            start + np.arange(slot_map.size) % slot_map.shape[1]
            for start, slot_map in zip(self.starts, self.slots)
        ]
        order = slots.argsort(kind="stable")
        self._by_slot = np.concatenate(cells).take(order)
        self._firsts = slots.take(order).searchsorted(np.arange(slot_offsets[-1]))

    def __len__(self) -> int:
        return len(self.columns)

    @property
    def break_even(self) -> float:
        """The row count above which aggregating by cell saves more work than ``per_slot`` adds."""
        saved_per_row = len(self.sizes) - len(self)
        return len(self._by_slot) / saved_per_row if saved_per_row else math.inf

    def codes(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Encode zero-based column values as each row's local cell index within each group."""
        codes = np.zeros((len(self), len(values[0])), np.min_scalar_type(self.n_cells))
        for group_codes, group in zip(codes, self.columns):
            for column in group:
                group_codes *= self.sizes[column]
                np.add(group_codes, values[column], out=group_codes, casting="unsafe")
        return codes

    def cells(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's global cell indices, as a matrix with one column per group."""
        codes = self.codes(values)
        codes += self.starts[:-1, None].astype(codes.dtype)
        return codes.T.copy()

    def per_slot(self, cell_sums: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cell_sums.take(self._by_slot), self._firsts)

    def _stride(self, group: list[int], column: int) -> int:
        return math.prod(self.sizes[c] for c in group[group.index(column) + 1 :])
