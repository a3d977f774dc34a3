"""Exact TreeSHAP values for boosted trees (Lundberg et al. 2020), in time linear in the node count.

An excluded feature follows both branches in proportion to their cover. If each feature is included
with probability t, a leaf's weight is a polynomial in t, and applying the Shapley weights is
equivalent to integrating over t from 0 to 1. Gauss-Legendre quadrature computes this integral
exactly with half as many points as the tree depth.
"""

from __future__ import annotations

import numpy as np

from stopwise.models.blocks import Block, select_rows
from stopwise.models.boosting_trees import SlotLayout

_NODE_ROWS_PER_BATCH = 100_000


def compute_expected_values(nodes: Block, n_classes: int) -> np.ndarray:
    """Return the cover-weighted mean leaf value of each tree in a boosting round."""
    leaves = select_rows(nodes, nodes["left"] < 0)
    cover_fraction = leaves["cover"] / nodes["cover"][leaves["label"]]
    return np.bincount(leaves["label"], cover_fraction * leaves["value"], n_classes)


def contributions(
    layout: SlotLayout, nodes: Block, slots: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return Shapley values by class, input column and row, summed over each column's features."""
    internal_nodes = np.flatnonzero(nodes["left"] >= 0)
    node_ids = np.arange(len(nodes["left"]))
    parent = node_ids.copy()
    levels = [node_ids[:n_classes]]
    while len(split_nodes := levels[-1][nodes["left"][levels[-1]] >= 0]):
        levels.append((nodes["left"][split_nodes, None] + [0, 1]).ravel())
        parent[levels[-1]] = split_nodes.repeat(2)

    # Each node represents its incoming edge; ``ancestor`` is the nearest edge above it on the same feature.
    split = nodes["split"][parent]
    feature = layout.feature[split]
    column = layout.column[split]
    ancestor = parent.copy()
    for _ in levels:
        ancestor = np.where(feature[ancestor] == feature, ancestor, parent[ancestor])
    cover_fraction = np.ones(len(node_ids))
    for level in levels[1:]:
        cover_fraction[level] = (
            cover_fraction[ancestor[level]]
            * nodes["cover"][level]
            / nodes["cover"][parent[level]]
        )

    points, weights = np.polynomial.legendre.leggauss(max(1, len(levels) // 2))
    t, weights = (points + 1) / 2, weights / 2
    # Row states: 0 if the row had left the path by the ancestor edge, 1 if it leaves at this edge, else 2.
    factors, coefficients = [], []
    for zero_fraction, one_fraction in (
        (cover_fraction, [0, 0, 1]),
        (cover_fraction[ancestor], [0, 1, 1]),
    ):
        zero_fraction = zero_fraction[:, None, None]
        one_fraction = np.array(one_fraction)[:, None]
        factors.append(zero_fraction * (1 - t) + one_fraction * t)
        coefficients.append(weights * (one_fraction - zero_fraction) / factors[-1])
    edge_factor = (factors[0] / factors[1]).reshape(-1, len(t))
    edge_coefficient = (coefficients[0] - coefficients[1]).reshape(-1, len(t))

    result = np.zeros((n_classes * slots.shape[1], len(slots)))
    is_left_child = nodes["left"][parent] == node_ids
    output_index = nodes["label"] * slots.shape[1] + column
    batch_size = _NODE_ROWS_PER_BATCH // len(node_ids) + 1
    # Each level has its own arrays, so internal nodes are indexed by their position within the level.
    internal_positions = [
        np.flatnonzero(nodes["left"][level] >= 0) for level in levels[:-1]
    ]
    for start in range(0, len(slots) if len(internal_nodes) else 0, batch_size):
        slot = slots[start : start + batch_size].T[column]
        in_range = (slot >= layout.low[split, None]) & (slot < layout.high[split, None])
        on_path = in_range == is_left_child[:, None]
        n_rows = slot.shape[1]
        on_path[:n_classes] = True
        states = []
        path_weights = [np.ones((n_classes, n_rows, len(t)))]
        for level, parents in zip(levels[1:], internal_positions):
            follows_ancestor = on_path.take(ancestor[level], axis=0)
            on_path[level] = follows_edge = (
                on_path.take(level, axis=0) & follows_ancestor
            )
            states.append(3 * level[:, None] + follows_ancestor + follows_edge)
            path_weights.append(edge_factor.take(states[-1], axis=0))
            siblings = path_weights[-1].reshape(len(parents), 2, -1)
            siblings *= (
                path_weights[-2].take(parents, axis=0).reshape(len(parents), 1, -1)
            )
        for level, level_weights in zip(levels, path_weights):
            level_weights *= nodes["value"][level, None, None]
        edge_contributions = np.zeros(on_path.shape)
        for level, parents in zip(reversed(levels), reversed(internal_positions)):
            level_weights = path_weights.pop()
            path_weights[-1][parents] = level_weights[::2] + level_weights[1::2]
            edge_contributions[level] = np.einsum(
                "nrq,nrq->nr",
                level_weights,
                edge_coefficient.take(states.pop(), axis=0),
            )
        flat_indices = (output_index[:, None] * n_rows + np.arange(n_rows)).ravel()
        sums = np.bincount(
            flat_indices, edge_contributions.ravel(), len(result) * n_rows
        )
        result[:, start : start + batch_size] = sums.reshape(-1, n_rows)
    return result.reshape(n_classes, slots.shape[1], len(slots))
