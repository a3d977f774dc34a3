"""Hessian computation for a linear model over a large block of numeric features and plain indicators.

Categorical columns are combined into joint groups, so each row is aggregated once per pair of groups
instead of once per pair of features. The remaining per-cell work is independent of the row count.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stopwise.models.blocks import Block
from stopwise.models.joints import JointColumnGroups

# Limit group size so that each pair of cells from two groups still averages at least this many rows.
_ROWS_PER_CELL_PAIR = 3
# Rows processed at a time, so that they fit in the CPU cache.
_ROWS_PER_BATCH = 1500


def compute_joint_hessians(block: Block, curvatures: np.ndarray) -> list[np.ndarray]:
    """Return, per class, the upper triangle of the curvature-weighted Gram matrix of the dense features."""
    numeric = block["numbers"]
    n_dense = block["n_dense"]
    row_curvatures = curvatures.T.copy()
    # Each product is stored on only one side of the diagonal.
    hessians = np.zeros((n_dense, n_dense, len(curvatures)))
    for rows in (
        slice(i, i + _ROWS_PER_BATCH) for i in range(0, len(numeric), _ROWS_PER_BATCH)
    ):
        columns = numeric[rows].T.copy()
        for i, column in enumerate(columns):
            hessians[i, : i + 1] += (columns[: i + 1] * column) @ row_curvatures[rows]

    # Accumulate two classes at a time by packing them into the real and imaginary parts of a complex number.
    groups = _joints(block["levels"], n_dense)
    packed = curvatures[::2].astype(complex)
    packed.imag[: len(curvatures) // 2] = curvatures[1::2]
    for group_idx, group in enumerate(groups):
        cell_sums = group.products(numeric, row_curvatures)
        feature_ids = group.inputs
        hessians[feature_ids, : numeric.shape[1]] = np.tensordot(
            group.is_on, cell_sums, 1
        )
        for i, indicator in enumerate(group.is_on):
            hessians[feature_ids[i], feature_ids[: i + 1]] = (
                group.is_on[: i + 1] * indicator
            ) @ cell_sums[:, 0]
        for other in groups[:group_idx]:
            hessians[feature_ids[:, None], other.inputs] = group.crossed(other, packed)[
                ..., : len(curvatures)
            ]
    i, j = np.triu_indices(n_dense)
    return list((hessians[j, i] + hessians[i, j] * (i < j)[:, None]).T)


class _JointColumnGroup(NamedTuple):
    """Jointly encoded categoricals: each row's cell, the dense feature indices, and a feature-by-cell mask."""

    codes: np.ndarray
    inputs: np.ndarray
    is_on: np.ndarray

    def products(self, numeric: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
        """Sum feature value times curvature by cell, numeric feature and class."""
        order = self.codes.argsort(kind="stable")
        cell_counts = np.bincount(self.codes)
        sums = np.zeros((self.is_on.shape[1], numeric.shape[1], curvatures.shape[1]))
        for cell_sum, (start, end) in zip(
            sums, pairwise([0, *np.cumsum(cell_counts).tolist()])
        ):
            for rows in (
                order[i : min(i + _ROWS_PER_BATCH, end)]
                for i in range(start, end, _ROWS_PER_BATCH)
            ):
                cell_sum += numeric.take(rows, axis=0).T @ curvatures.take(rows, axis=0)
        return sums

    def crossed(self, other: _JointColumnGroup, packed: np.ndarray) -> np.ndarray:
        """Sum curvature per class over the rows where a feature of this group and one of ``other`` are both 1."""
        shape = len(packed), self.is_on.shape[1], other.is_on.shape[1]
        cell_pairs = self.codes.astype(np.intp) * shape[2] + other.codes
        crosstabs = np.zeros(shape, complex)
        for crosstab, curvatures in zip(crosstabs, packed):
            np.add.at(crosstab.ravel(), cell_pairs, curvatures)
        by_feature = (self.is_on @ crosstabs.view(float)).view(complex)
        return other.is_on @ by_feature.transpose(1, 2, 0).copy().view(float)


def _joints(levels: np.ndarray, n_dense: int) -> list[_JointColumnGroup]:
    """Group the categorical columns that have an indicator in this block, with cells for observed levels only."""
    values, feature_ids = [], []
    for column in (column.astype(np.intp) for column in levels.T):
        is_observed = np.bincount(column, minlength=n_dense) > 0
        if is_observed[1:].any():
            values.append(
                (np.cumsum(is_observed) - 1).astype(levels.dtype).take(column)
            )
            feature_ids.append(np.flatnonzero(is_observed))
    if not values:
        return []
    grouping = JointColumnGroups(
        list(map(len, feature_ids)), math.isqrt(len(levels) // _ROWS_PER_CELL_PAIR)
    )
    groups = []
    for codes, cell_features in zip(
        grouping.codes(values), map(np.concatenate(feature_ids).take, grouping.slots)
    ):
        group_features = np.unique(cell_features[cell_features > 0])
        groups.append(
            _JointColumnGroup(
                codes,
                group_features,
                1.0 * (cell_features == group_features[:, None, None]).any(axis=1),
            )
        )
    return groups
