"""Split finding for a group of trees in a boosting round, run in the task that owns the group.

The trees and the histograms of their open nodes persist between passes. Only the smaller child of
each split is aggregated; the larger child's histogram is derived by subtraction.

Hessian sums never increase with depth, so a slot pruned at a node can also be pruned at its children.
Only the remaining candidate cells, i.e. (node, slot) pairs, are stored and requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stopwise.models.boosting_trees import CHUNK_SIZE, QUANTIZATION_SCALE, FitConfig
from stopwise.models.slots import SlotLayout, by_level

NODE_DTYPE = np.dtype(
    [
        ("label", "i4"),
        ("left", "i4"),
        ("split", "i4"),
        ("value", "f8"),
        ("cover", "f8"),
        ("gain", "f8"),
    ]
)
LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6
_OVERFLOW_SENTINEL = np.iinfo(np.int32).min

# Sparse histogram encoding for transfer: the shape, a bitmap of non-empty slots, the sums of those
# slots as int32, and a separate array of the sums that overflow int32.
PackedHistogram = tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]


def get_set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def pack(histograms: np.ndarray) -> PackedHistogram:
    is_nonempty = histograms.imag != 0
    sums = histograms.take(np.flatnonzero(is_nonempty)).view(float)
    overflow_idx = np.flatnonzero(abs(sums) >= -_OVERFLOW_SENTINEL)
    overflow_sums, sums[overflow_idx] = sums[overflow_idx], _OVERFLOW_SENTINEL
    return (
        histograms.shape,
        np.packbits(is_nonempty),
        sums.astype(np.int32),
        overflow_sums,
    )


def sum_histograms(packed_histograms: Sequence[PackedHistogram]) -> np.ndarray:
    total = np.zeros(packed_histograms[0][0], complex)
    for _, bitmap, int32_sums, overflow_sums in packed_histograms:
        sums = int32_sums.astype(float)
        if len(overflow_sums):
            sums[np.flatnonzero(int32_sums == _OVERFLOW_SENTINEL)] = overflow_sums
        np.add.at(total.ravel(), get_set_bit_indices(bitmap), sums.view(complex))
    return total


class _CandidateCells(NamedTuple):
    """Candidate cells for a batch of nodes, in CSR layout. Node n spans ``bounds[n]:bounds[n + 1]``."""

    slots: np.ndarray
    sums: np.ndarray
    bounds: np.ndarray

    @classmethod
    def useful(
        cls,
        config: FitConfig,
        indices: np.ndarray,
        sums: np.ndarray,
        totals: np.ndarray,
    ) -> _CandidateCells:
        """Select candidate cells from the sums at sorted flat indices of a (node, slot) matrix."""
        node_offsets = np.arange(len(totals) + 1) * config.layout.n_slots
        hessians = sums.imag.copy()
        bounds = indices.searchsorted(node_offsets)
        slots = indices - node_offsets[:-1].repeat(np.diff(bounds))
        is_numeric = slots < config.layout.starts[len(config.layout.cuts)]
        can_split = (totals.imag >= 2 * config.lightest).repeat(np.diff(bounds))
        candidates = np.flatnonzero(
            can_split & ((hessians >= config.lightest) | is_numeric & (hessians > 0))
        )
        return cls(
            slots.take(candidates),
            sums.take(candidates),
            candidates.searchsorted(bounds),
        )

    def of_nodes(
        self, nodes: np.ndarray, n_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmap of the candidate slots of the given nodes, and the sums in those slots."""
        sizes = np.diff(self.bounds)[nodes]
        cell_idx = (self.bounds[nodes + 1] - np.cumsum(sizes)).repeat(
            sizes
        ) + np.arange(sizes.sum())
        is_candidate = np.zeros(len(nodes) * n_slots, bool)
        is_candidate[
            (np.arange(len(nodes)) * n_slots).repeat(sizes) + self.slots.take(cell_idx)
        ] = True
        return np.packbits(is_candidate), self.sums.take(cell_idx)

    def best_splits(
        self, config: FitConfig, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's highest-gain split and its left-child sum. Ties go to the lowest split index.

        The sum is 0 for nodes with no valid split. Nodes are searched in chunks.
        """
        splits = np.zeros(len(totals), np.int32)
        left_sums = np.zeros(len(totals), complex)
        nonempty_nodes = np.flatnonzero(np.diff(self.bounds))
        chunk_starts = (
            np.flatnonzero(np.diff(2 * self.bounds[nonempty_nodes] // CHUNK_SIZE)) + 1
        )
        for chunk in filter(len, np.split(nonempty_nodes, chunk_starts)):
            span = slice(self.bounds[chunk[0]], self.bounds[chunk[-1] + 1])
            cells = _CandidateCells(
                self.slots[span],
                self.sums[span],
                np.append(self.bounds[chunk], span.stop) - span.start,
            )
            splits[chunk], left_sums[chunk] = cells._search(config, totals[chunk])
        return splits, left_sums

    def _search(
        self, config: FitConfig, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(self.bounds)
        penalty = LEAF_L2_PENALTY * QUANTIZATION_SCALE
        left_sums = self._left_sums(config.layout)
        # Within a node, gain increases with (g_left - h_left * mean)**2 / (h_left * h_right), which is
        # cheaper to compare.
        h_total = totals.imag + 2 * penalty
        scores = np.empty(left_sums.shape)
        mean = (totals.real / h_total).repeat(sizes)
        h_total = h_total.repeat(sizes)
        for score, left_sum in zip(scores, left_sums):
            h_left = left_sum.imag + penalty
            h_right = h_total - h_left
            g_centered = left_sum.real - h_left * mean
            np.divide(g_centered * g_centered, h_left * h_right, out=score)
            score *= np.minimum(h_left, h_right) >= config.lightest + penalty

        max_scores = np.maximum.reduceat(scores, self.bounds[:-1], axis=1).max(axis=0)
        best_idx = np.flatnonzero(
            scores == np.where(max_scores > 0, max_scores, -1).repeat(sizes)
        )
        missing_side, cell = np.divmod(best_idx, len(self.slots))
        tied_splits = config.layout.ending_in[missing_side, self.slots[cell]]
        node = self.bounds.searchsorted(cell, "right") - 1
        # Assign in descending order so that the lowest split index wins ties.
        order = np.argsort(-tied_splits)
        splits = np.zeros(len(totals), np.int32)
        left_sum = np.zeros(len(totals), complex)
        splits[node[order]], left_sum[node[order]] = tied_splits[order], left_sums.take(
            best_idx[order]
        )
        return splits, left_sum

    def _left_sums(self, layout: SlotLayout) -> np.ndarray:
        """Return the left-child sum of a split ending at each cell.

        The first row excludes missing values. If there are any, a second row includes them.
        """
        starts = self.bounds[:-1]
        prefix_sums = self.sums.copy()
        prefix_sums[starts[1:]] -= np.add.reduceat(self.sums, starts)[:-1]
        np.cumsum(prefix_sums, out=prefix_sums)

        # A run is a group of cells that can go left together: a numeric feature's bins, or one indicator.
        run_keys = layout.opens_at.take(self.slots)
        is_run_start = np.ones(len(self.slots), bool)
        np.not_equal(run_keys[1:], run_keys[:-1], out=is_run_start[1:])
        is_run_start[starts] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(is_run_start))
        first_sums = self.sums.take(run_starts)
        prefix_sums -= (prefix_sums.take(run_starts) - first_sums).repeat(run_lengths)
        missing_sums = first_sums * layout.is_gap.take(self.slots.take(run_starts))
        return (
            np.stack([prefix_sums - missing_sums.repeat(run_lengths), prefix_sums])
            if missing_sums.any()
            else prefix_sums[None]
        )


@dataclass
class TreeGroup:
    """The partially grown trees for a subset of classes.

    ``waiting`` is a stack of batches of split nodes. Each entry holds the paths to the children to
    aggregate, a bitmap of candidate cells, the parents' sums in those cells, and the IDs and totals
    of both children, with the aggregated ones first. The next pass must aggregate the top entry.
    """

    nodes: np.ndarray
    waiting: list[tuple[np.ndarray, ...]]

    @classmethod
    def plant(
        cls,
        config: FitConfig,
        round_no: int,
        labels: range,
        histograms: np.ndarray,
        batch_size: int,
    ) -> TreeGroup:
        totals = histograms[:, : config.layout.starts[1]].sum(axis=1)
        labels = np.array(labels, np.int32)
        sampled = np.flatnonzero(_get_sampled_slots(config, round_no, labels))
        cells = _CandidateCells.useful(
            config,
            sampled,
            _fill_implicit_slots(config, histograms, totals).take(sampled),
            totals,
        )
        group = cls(_create_leaves(config, labels, totals), [])
        group._split(
            config, np.arange(len(labels)), labels[:, None], cells, totals, batch_size
        )
        return group

    def deepen(
        self, config: FitConfig, child_sums: np.ndarray, batch_size: int
    ) -> None:
        paths, candidate_bitmap, parent_sums, child_ids, totals = self.waiting.pop()
        indices = (
            get_set_bit_indices(candidate_bitmap)
            + [[0], [len(paths) * config.layout.n_slots]]
        ).ravel()
        cells = _CandidateCells.useful(
            config, indices, np.append(child_sums, parent_sums - child_sums), totals
        )
        paths = np.concatenate([paths, paths])
        paths[len(paths) // 2 :, -1] ^= 1
        self._split(config, child_ids, paths, cells, totals, batch_size)

    @property
    def wanted(self) -> tuple[np.ndarray, ...] | None:
        """The paths and candidate bitmap of the nodes to aggregate next, or None if all trees are complete."""
        return self.waiting[-1][:2] if self.waiting else None

    def _split(
        self,
        config: FitConfig,
        node_ids: np.ndarray,
        paths: np.ndarray,
        cells: _CandidateCells,
        totals: np.ndarray,
        batch_size: int,
    ) -> None:
        """Apply splits above the gain threshold and push expandable nodes in batches of ``batch_size``."""
        splits, left_sums = cells.best_splits(config, totals)
        gain = (
            _structure_score(left_sums)
            + _structure_score(totals - left_sums)
            - _structure_score(totals)
        )
        accepted = np.flatnonzero(gain > max(config.gamma, _MIN_SPLIT_GAIN))
        child_totals = np.column_stack([left_sums, totals - left_sums])[accepted]
        left_ids = len(self.nodes) + 2 * np.arange(len(accepted))
        children = _create_leaves(
            config, paths[accepted, 0].repeat(2), child_totals.ravel()
        )
        self.nodes = np.concatenate(
            [self.nodes, children], dtype=NODE_DTYPE, casting="no"
        )
        for name, values in (
            ("left", left_ids),
            ("split", splits[accepted]),
            ("gain", gain[accepted]),
        ):
            self.nodes[name][node_ids[accepted]] = values

        expandable = np.flatnonzero(
            (child_totals.imag >= 2 * config.lightest).any(axis=1)
        )
        for start in range(
            0, len(expandable) if paths.shape[1] < config.max_depth else 0, batch_size
        ):
            batch = expandable[start : start + batch_size]
            parents = accepted[batch]
            smaller_side = config.right_is_smaller[splits[parents]].astype(np.int32)
            child_paths = np.column_stack(
                [paths[parents], 2 * splits[parents] + smaller_side]
            )
            side_order = np.array([smaller_side, 1 - smaller_side])
            ids_and_totals = (left_ids[batch] + side_order).ravel(), child_totals[
                batch, side_order
            ].ravel()
            self.waiting.append(
                (
                    child_paths,
                    *cells.of_nodes(parents, config.layout.n_slots),
                    *ids_and_totals,
                )
            )


def _create_leaves(
    config: FitConfig, labels: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Create leaf nodes whose values are regularized Newton steps scaled by the learning rate."""
    nodes = np.zeros(len(labels), NODE_DTYPE)
    nodes["label"], nodes["left"] = labels, -1
    nodes["value"] = (
        -config.eta * sums.real / (sums.imag + LEAF_L2_PENALTY * QUANTIZATION_SCALE)
    )
    return nodes


def _get_sampled_slots(
    config: FitConfig, round_no: int, labels: np.ndarray
) -> np.ndarray:
    """Return, for each class, a mask of the slots whose feature was sampled for its tree."""
    layout = config.layout
    n_features = max(1, config.layout.n_features)
    kth = max(1, round(config.colsample_bytree * n_features)) - 1
    random_keys = np.random.default_rng([config.seed, round_no, 0]).random(
        (config.n_classes, n_features)
    )[labels]
    # Slots in which no split ends map to a dummy feature that is never sampled.
    is_sampled = np.zeros((len(labels), n_features + 1), bool)
    is_sampled[:, :-1] = random_keys <= np.partition(random_keys, kth)[:, [kth]]
    slot_to_feature = np.full(layout.n_slots, n_features)
    slot_to_feature[layout.high - 1] = layout.feature
    return is_sampled.take(slot_to_feature, axis=1)


def _fill_implicit_slots(
    config: FitConfig, histograms: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Set each column's implicit slot, in place, to the node total minus the column's other slots."""
    explicit_sums = np.add.reduceat(histograms, config.layout.starts[:-1], axis=1)
    histograms[:, config.unlisted[1:]] = totals[:, None] - explicit_sums[:, 1:]
    return histograms


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return (
        sums.real
        * sums.real
        / (sums.imag + LEAF_L2_PENALTY * QUANTIZATION_SCALE)
        / QUANTIZATION_SCALE
    )


def merge_tree_groups(groups: Sequence[np.ndarray], n_classes: int) -> np.ndarray:
    """Merge a round's tree groups into one node table. Classes must have been assigned round-robin."""
    sizes = np.array([len(nodes) for nodes in groups])
    labels = np.arange(n_classes)
    nodes = np.concatenate(groups)
    offsets = np.cumsum(sizes) - sizes
    nodes["left"] += offsets.repeat(sizes) * (nodes["left"] >= 0)
    return by_level(nodes, offsets[labels % len(groups)] + labels // len(groups))


def add_node_cover(
    nodes: np.ndarray, leaf_weights: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return a copy of the nodes with ``cover`` set to the weight of the training rows reaching each."""
    nodes, internal_ids = nodes.copy(), np.flatnonzero(nodes["left"] >= 0)
    nodes["cover"], left_ids = leaf_weights, nodes["left"][internal_ids]
    for _ in range(max_depth):
        nodes["cover"][internal_ids] = (
            nodes["cover"][left_ids] + nodes["cover"][left_ids + 1]
        )
    return nodes
