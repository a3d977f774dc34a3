"""Per-block gradient and hessian aggregation for softmax boosting (Chen and Guestrin 2016).

The training state is one float32 log probability per class and row. Gradients and hessians are
quantized to multiples of 2**-26, so their sums do not depend on how rows are partitioned across
tasks. Each pair is accumulated as one complex number, with the gradient as the real part and the
hessian as the imaginary part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stopwise.models.base import confusion_matrix
from stopwise.models.blocks import Block
from stopwise.models.joints import JointColumnGroups
from stopwise.models.slots import SlotLayout, TreeRouter, SlotView

QUANTIZATION_SCALE = 2.0**26
# Array elements processed per chunk, sized so that temporaries stay in the CPU cache.
CHUNK_SIZE = 1 << 15
# Rows of one slot summed per step. The sum of this many quantized gradients below 2 fits in int32.
_BUNDLE_SIZE = 16
# Rows per block segment. A segment's gradients are processed for all classes at once.
_SEGMENT_SIZE = 8192
# Maximum cells per joint column group, and the number of block rows required per cell.
_MAX_JOINT_CELLS = 1024
_ROWS_PER_CELL = 64
# Fixed cost of aggregating a node separately, measured in additions.
_NODE_OVERHEAD = 4096
# Evaluating a split on a whole column costs as much as routing n_rows / SHARE + OVERHEAD rows.
_TOP_TREE_SHARE = 80
_TOP_TREE_OVERHEAD = 2000
# Minimum average nodes per tree to justify preparing the columns for whole-column evaluation.
_TOP_TREE_NODES = 24


@dataclass(frozen=True, eq=False)
class FitConfig:
    """Training configuration for one boosted model.

    Training stops early after ``patience`` rounds without a lower loss on ``watch``.

    ``unlisted`` holds each column's implicit slot, which root histograms skip, and ``right_is_smaller``
    selects the child to aggregate for each split. Both affect performance only.
    """

    view: SlotView
    unlisted: np.ndarray
    right_is_smaller: np.ndarray
    class_weights: np.ndarray
    base_margins: np.ndarray
    seed: int
    max_depth: int = 6
    eta: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    rounds: int = 100
    patience: int | None = None
    watch: str = "train"

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.rounds < 1:
            raise ValueError(
                "boosting needs a depth and a number of rounds of at least 1"
            )
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError(
                "the shares of rows and features must be above 0 and at most 1"
            )

    @classmethod
    def of(
        cls,
        view: SlotView,
        slot_counts: np.ndarray,
        weights: np.ndarray,
        sizes: list[int],
        seed: int,
    ) -> FitConfig:
        """Build a fold's default config from its training row counts per slot and per class."""
        layout = view.layout
        class_totals = np.maximum(weights * sizes, 0.5)
        implicit_slots = layout.starts[:-1] + [
            n.argmax() for n in np.split(slot_counts, layout.starts[1:-1])
        ]
        # The first column has no implicit slot: its total is needed to derive those of the other columns.
        implicit_slots[0] = layout.n_slots
        cum_counts = np.cumsum([0, *slot_counts])
        right_is_smaller = 2 * (cum_counts[layout.high] - cum_counts[layout.low]) > sum(
            sizes
        )
        margins = np.log(class_totals / class_totals.sum())
        return cls(
            view,
            implicit_slots.astype(layout.slot_type),
            right_is_smaller,
            weights,
            margins,
            seed,
        )

    @property
    def layout(self) -> SlotLayout:
        return self.view.layout

    @property
    def n_classes(self) -> int:
        return len(self.class_weights)

    @property
    def lightest(self) -> float:
        """The minimum hessian sum of a child node, in quantized units."""
        return max(self.min_child_weight * QUANTIZATION_SCALE, 1)


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins with one row per class to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * QUANTIZATION_SCALE) * (1 / QUANTIZATION_SCALE)


class FoldBlock:
    """A fold-specific view of a block, shared by all fits of that fold during a pass.

    The block must either contain ``bins`` or have been preprocessed for this fold by ``laid_out``.
    """

    def __init__(self, config: FitConfig, block: Block) -> None:
        self.layout = config.layout
        self.unlisted = config.unlisted
        self._lacks = block.get("lacks")
        if self._lacks is None:
            self.slots = config.view(block)
        else:
            self._values = block["values"]
            self._cells = block["cells"]
        self.label = block["label"]
        self.draw = block["draw"]
        self.trained = config.view.trains_on(block)
        self.weight = _quantize(config.class_weights).take(self.label) * self.trained
        # One bitmap per column threshold, marking the rows below it. Populated lazily per column.
        n_thresholds = self.layout.n_slots + self.layout.n_columns
        self._below = np.empty((n_thresholds, -(-len(self.label) // 64)), np.uint64)
        self._is_tested = np.zeros(self.layout.n_columns, bool)
        self._lots: dict[int, np.ndarray] = {}
        self._stretches = [
            slice(i, i + _SEGMENT_SIZE)
            for i in range(0, len(self.label), _SEGMENT_SIZE)
        ]

    @classmethod
    def laid_out(cls, config: FitConfig, block: Block) -> Block:
        """Return the block with ``bins`` replaced by the arrays every pass would otherwise recompute.

        ``values`` holds slot indices relative to each column's first slot, ``cells`` the cell indices
        of the joint column groups, and ``lacks`` the inverted bit planes of each column.
        """
        fold_block = cls(config, block)
        passthrough = {name: block[name] for name in block.keys() - {"bins"}}
        bit_planes = [
            plane
            for args in zip(fold_block._columns, config.layout.sizes)
            for plane in _lacking(*args)
        ]
        return passthrough | {
            "values": fold_block._columns.T.copy(),
            "cells": fold_block._cells,
            "lacks": np.array(bit_planes),
        }

    def at_start(self, config: FitConfig) -> Block:
        return {
            "log_p": np.tile(
                config.base_margins.astype(np.float32)[:, None], len(self.label)
            )
        }

    def after_round(
        self, state: Block, nodes: np.ndarray, with_leaf_weights: bool
    ) -> Block:
        log_p = np.empty_like(state["log_p"])
        leaf_weights = np.zeros(len(nodes))
        router = TreeRouter(self.layout, nodes)
        node_values = nodes["value"].copy()
        start_nodes = np.broadcast_to(np.arange(len(log_p))[:, None], log_p.shape)
        if (
            len(nodes) >= _TOP_TREE_NODES * len(log_p)
            and len(self.label) > 4 * _TOP_TREE_OVERHEAD
        ):
            start_nodes = np.array(
                [self._ends_of_trunk(nodes, label) for label in range(len(log_p))]
            )
        for rows in self._stretches:
            leaf_ids = router.leaves_below(
                self.slots[rows], start_nodes[:, rows].astype(np.intp, order="C")
            )
            margins = state["log_p"][:, rows] + node_values.take(leaf_ids)
            margins -= margins.max(axis=0)
            log_p[:, rows] = margins - np.log(np.exp(margins).sum(axis=0))
            if with_leaf_weights:
                weights = np.tile(self.weight[rows], len(leaf_ids))
                leaf_weights += np.bincount(leaf_ids.ravel(), weights, len(nodes))
        return {"log_p": log_p} | (
            {"leaf_weights": leaf_weights} if with_leaf_weights else {}
        )

    def _ends_of_trunk(self, nodes: np.ndarray, root: int) -> np.ndarray:
        """Return, for each row, the first node on its path that is a leaf or has few rows.

        Most rows pass through the same few top nodes, whose splits are faster to evaluate on whole
        columns than row by row. Each row's index into these frontier nodes is encoded as bit planes.
        """
        left_ids = nodes["left"]
        splits = nodes["split"]
        n_rows = len(self.label)
        stack = [(root, _pack_bits(np.ones(n_rows, bool)))]
        frontier = []
        bit_planes = []
        min_rows = n_rows // _TOP_TREE_SHARE + _TOP_TREE_OVERHEAD
        while stack:
            node, row_bitmap = stack.pop()
            if (left := int(left_ids[node])) >= 0 and np.bitwise_count(
                row_bitmap
            ).sum() >= min_rows:
                left_bitmap = row_bitmap & self._goes_left(splits[node])
                stack += [(left, left_bitmap), (left + 1, row_bitmap ^ left_bitmap)]
                continue
            if len(frontier) == 1 << len(bit_planes):
                bit_planes.append(np.zeros_like(row_bitmap))
            for bit, plane in enumerate(bit_planes):
                if len(frontier) >> bit & 1:
                    plane |= row_bitmap
            frontier.append(node)
        frontier_idx = np.zeros(n_rows, np.min_scalar_type(len(frontier)))
        for plane in reversed(bit_planes):
            frontier_idx += frontier_idx + np.unpackbits(
                plane.view(np.uint8), count=n_rows
            )
        return np.array(frontier, np.int32).take(frontier_idx)

    def progress(self, log_p: np.ndarray) -> np.ndarray:
        """Return the total loss, total weight and confusion counts for training and held-out rows."""
        weight = np.where(self.trained, self.weight, 1.0)
        predictions = log_p.argmax(axis=0)
        loss = _quantize(-weight * log_p[self.label, np.arange(len(weight))])
        metrics = []
        for mask in (self.trained, ~self.trained):
            counts = confusion_matrix(self.label[mask], predictions[mask], len(log_p))
            metrics.append(np.append([loss @ mask, weight @ mask], counts))
        return np.array(metrics)

    def root_histograms(
        self, config: FitConfig, round_no: int, log_p: np.ndarray
    ) -> np.ndarray:
        """Compute per-slot gradient and hessian sums for each class's root, in quantized units."""
        if config.class_weights.max() * QUANTIZATION_SCALE * _BUNDLE_SIZE >= 2**31:
            return self._weighted_roots(config, round_no, log_p)
        labels = np.arange(config.n_classes)[:, None]
        sums = np.zeros((self.layout.n_slots, config.n_classes, 2))
        step = 2 * CHUNK_SIZE // (_BUNDLE_SIZE * config.n_classes) + 1
        for rows, (bundles, slots, offsets) in zip(self._stretches, self._by_slot):
            weight = self.weight[rows] * self._drawn(config, round_no, labels, rows)
            grad_hess = np.zeros((weight.shape[1] + 1, config.n_classes, 2), np.int32)
            is_class = self.label[rows] == labels
            grad_hess[:-1].T[0], grad_hess[:-1].T[1] = _compute_gradients(
                log_p[:, rows], is_class, weight
            )
            bundle_sums = np.empty((bundles.shape[1], config.n_classes, 2))
            for chunk in (slice(i, i + step) for i in range(0, len(bundle_sums), step)):
                bundle_sums[chunk] = np.add.reduce(
                    grad_hess.take(bundles[:, chunk], axis=0), dtype=np.int32
                )
            sums[slots] += np.add.reduceat(bundle_sums, offsets)
        return sums.view(complex)[..., 0].T.copy()

    def _weighted_roots(
        self, config: FitConfig, round_no: int, log_p: np.ndarray
    ) -> np.ndarray:
        """Compute root histograms when class weights are large enough to overflow int32 bundle sums.

        Joint column groups are faster than 64-bit bundles and require no sorting.
        """
        labels = np.arange(config.n_classes)[:, None]
        joint_groups = self._joints
        tables = np.zeros((config.n_classes, joint_groups.n_cells), complex)
        train_rows = np.flatnonzero(self.trained)
        step = CHUNK_SIZE // len(joint_groups) + 1
        for rows in (train_rows[i : i + step] for i in range(0, len(train_rows), step)):
            grad_hess = np.empty((config.n_classes, len(rows)), complex)
            weight = self.weight.take(rows)
            if config.subsample < 1:
                weight = weight * self._drawn(config, round_no, labels, rows)
            is_class = self.label.take(rows) == labels
            grad_hess.real, grad_hess.imag = _compute_gradients(
                log_p.take(rows, axis=1), is_class, weight
            )
            cells = self._cells.take(rows, axis=0).astype(np.intp).ravel()
            for table, class_grad_hess in zip(tables, grad_hess):
                np.add.at(table, cells, class_grad_hess.repeat(len(joint_groups)))
        sums = np.array([joint_groups.per_slot(table) for table in tables])
        sums[:, self.unlisted[1:]] = 0
        return sums

    def histograms(
        self, config: FitConfig, round_no: int, log_p: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        """Compute per-slot gradient and hessian sums for nodes at one depth, in quantized units.

        A node's path is its class followed by one branch per level: ``2 * split``, plus 1 for right.
        Evaluating these splits on whole columns is faster than storing each row's node assignment.
        """
        node, rows = self._members(paths[:, 1:])
        labels = paths[:, 0].take(node)
        if config.subsample < 1:
            sampled = np.flatnonzero(self._drawn(config, round_no, labels, rows))
            node = node.take(sampled)
            rows = rows.take(sampled)
            labels = labels.take(sampled)
        grad_hess = np.empty(len(rows), complex)
        is_class = self.label.take(rows) == labels
        class_log_p = log_p.take(labels * len(self.label) + rows)
        grad_hess.real, grad_hess.imag = _compute_gradients(
            class_log_p, is_class, self.weight.take(rows)
        )

        sums = np.zeros((len(paths), self.layout.n_slots), complex)
        starts = np.flatnonzero(node != np.append(-1, node[:-1]))
        sizes = np.diff(starts, append=len(node))
        is_large = sizes > 2 * self._joints.break_even + _NODE_OVERHEAD / len(
            self._joints
        )
        for start, size in zip(starts[is_large].tolist(), sizes[is_large].tolist()):
            sums[node[start]] = self._sum_by_cell(
                rows[start : start + size], grad_hess[start : start + size]
            )
        small_idx = (
            np.flatnonzero((~is_large).repeat(sizes)) if is_large.any() else slice(None)
        )
        self._add_by_slot(
            sums.ravel(), node[small_idx], rows[small_idx], grad_hess[small_idx]
        )
        return sums

    def _sum_by_cell(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute the histogram of one large node, adding each row once per joint column group."""
        table = np.zeros(self._joints.n_cells, complex)
        step = CHUNK_SIZE // (2 * len(self._joints)) + 1
        for chunk in (slice(i, i + step) for i in range(0, len(rows), step)):
            cells = self._cells.take(rows[chunk], axis=0).astype(np.intp)
            np.add.at(table, cells.ravel(), values[chunk].repeat(cells.shape[1]))
        return self._joints.per_slot(table)

    def _add_by_slot(
        self, sums: np.ndarray, node: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> None:
        """Accumulate the histograms of many small nodes, adding each row once per column."""
        offsets = node * self.layout.n_slots
        step = CHUNK_SIZE // (2 * self.layout.n_columns) + 1
        for chunk in (slice(i, i + step) for i in range(0, len(rows), step)):
            cells = self._slots_of(rows[chunk])
            starts = offsets[chunk]
            # If the chunk covers a single node, slots index its histogram directly without offsets.
            target = sums[starts[0] :] if starts[0] == starts[-1] else sums
            if target is sums:
                cells += starts[:, None]
            np.add.at(target, cells.ravel(), values[chunk].repeat(cells.shape[1]))

    def _slots_of(self, rows: np.ndarray) -> np.ndarray:
        if self._lacks is None:
            return self.slots.take(rows, axis=0).astype(np.intp)
        return self._as_slots(self._values.take(rows, axis=0)).astype(np.intp)

    def _as_slots(self, values: np.ndarray) -> np.ndarray:
        return values + self.layout.starts[:-1].astype(self.layout.slot_type)

    def _members(self, branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (node, row) index arrays for the training rows that reach each node, grouped by node.

        Paths are traversed in sorted order, each resuming where it diverges from the previous one,
        so shared prefixes are evaluated only once.
        """
        order = np.lexsort(branches.T[::-1])
        depth = branches.shape[1]
        train_bitmap = _pack_bits(self.trained)
        steps = self._steps(branches[order])
        threshold_bitmaps = self._below
        batch_size = CHUNK_SIZE // len(train_bitmap) + 1
        level_bitmaps = [train_bitmap, *np.empty((depth, len(train_bitmap)), np.uint64)]
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for nodes in (
            order[i : i + batch_size] for i in range(0, len(order), batch_size)
        ):
            node_bitmaps = np.empty((len(nodes), len(train_bitmap)), np.uint64)
            for node_bitmap in node_bitmaps:
                level_bitmaps[depth] = node_bitmap
                for level, low, high, goes_right in steps:
                    child_bitmap = np.bitwise_xor(
                        threshold_bitmaps[high],
                        threshold_bitmaps[low],
                        level_bitmaps[level + 1],
                    )
                    child_bitmap &= level_bitmaps[level]
                    if goes_right:
                        child_bitmap ^= level_bitmaps[level]
                    if child_bitmap is node_bitmap:
                        break
            nonzero_words = np.flatnonzero(node_bitmaps != 0)
            bit_idx = np.flatnonzero(
                np.unpackbits(node_bitmaps.take(nonzero_words).view(np.uint8)).view(
                    bool
                )
            )
            node_idx = nonzero_words // node_bitmaps.shape[1]
            word_idx = bit_idx >> 6
            bit_idx += (
                64
                * (
                    nonzero_words
                    - node_idx * node_bitmaps.shape[1]
                    - np.arange(len(nonzero_words))
                )
            ).take(word_idx)
            pairs.append((nodes.take(node_idx).take(word_idx), bit_idx))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _steps(self, branches: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Return (level, low, high, side) for each branch not shared with the previous path."""
        is_new = np.ones(branches.shape, bool)
        is_new[1:, :-1] = np.logical_or.accumulate(
            branches[1:] != branches[:-1], axis=1
        )[:, :-1]
        splits, sides = np.divmod(branches[is_new], 2)
        columns = self.layout.column.take(splits)
        for column in np.unique(columns[~self._is_tested.take(columns)]).tolist():
            self._test(column)
        lows, highs = (
            thresholds.take(splits) + columns
            for thresholds in (self.layout.low, self.layout.high)
        )
        return zip(
            *(array.tolist() for array in (is_new.nonzero()[1], lows, highs, sides))
        )

    def _goes_left(self, split: int) -> np.ndarray:
        if not self._is_tested[column := self.layout.column[split]]:
            self._test(column)
        return (
            self._below[self.layout.high[split] + column]
            ^ self._below[self.layout.low[split] + column]
        )

    def _test(self, column: int) -> None:
        """Build and cache the bitmap of rows below each threshold of a column."""
        start, stop = self.layout.starts[column : column + 2].tolist()
        bitmaps, self._is_tested[column] = (
            self._below[start + column : stop + column + 1],
            True,
        )
        if self._lacks is None:
            _build_threshold_bitmaps(self._columns[column], stop - start, bitmaps)
        else:
            _fill_threshold_bitmaps(
                self._lacks[slice(*self.layout.first_digits[column : column + 2])],
                bitmaps,
            )

    def _drawn(
        self, config: FitConfig, round_no: int, labels: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows included in the subsample for the corresponding class's tree."""
        if round_no not in self._lots:
            random_ints = np.random.default_rng([config.seed, round_no, 1]).integers(
                2**62, size=config.n_classes
            )
            self._lots[round_no] = 2 * random_ints + 1
        return (
            self.draw[rows] * self._lots[round_no].take(labels)
            <= int(config.subsample * 2**64) - 2**63 - 1
        )

    @cached_property
    def slots(self) -> np.ndarray:
        return self._as_slots(self._values)

    @cached_property
    def _columns(self) -> np.ndarray:
        """The transposed slot matrix, with indices relative to each column's first slot."""
        columns = np.empty(
            self.slots.shape[::-1], np.min_scalar_type(max(self.layout.sizes))
        )
        step = max(64, CHUNK_SIZE // (2 * len(columns)))
        for rows in (slice(i, i + step) for i in range(0, len(self.slots), step)):
            columns[:, rows] = self.slots[rows].T
        # Slots that overflow this dtype wrap around, as do their start offsets, so the difference is exact.
        columns -= self.layout.starts[:-1, None].astype(columns.dtype)
        return columns

    @cached_property
    def _joints(self) -> JointColumnGroups:
        """The joint column groups. The cell limit is a power of two so similar-sized blocks share them."""
        max_cells = 1 << (len(self.label) // (2 * _ROWS_PER_CELL)).bit_length()
        return self.layout.joints(min(max_cells, _MAX_JOINT_CELLS))

    @cached_property
    def _cells(self) -> np.ndarray:
        return self._joints.cells(self._columns)

    @cached_property
    def _by_slot(self) -> list[tuple[np.ndarray, ...]]:
        return [
            self._bundles(self.slots[rows], self.trained[rows])
            for rows in self._stretches
        ]

    def _bundles(
        self, slots: np.ndarray, is_train: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group each slot's training rows into fixed-size bundles.

        Return a matrix of row indices with one column per bundle, the non-empty slots, and the index
        of each such slot's first bundle. A slot's last bundle is padded with the index ``len(slots)``.
        """
        explicit_idx = np.flatnonzero((slots != self.unlisted) & is_train[:, None])
        cells = slots.take(explicit_idx)
        sizes = np.bincount(cells, minlength=self.layout.n_slots)
        padding = -sizes % _BUNDLE_SIZE
        rows = np.full(len(cells) + padding.sum(), len(slots))
        positions = np.arange(len(cells)) + (np.cumsum(padding) - padding).repeat(sizes)
        rows[positions] = (
            explicit_idx.take(cells.argsort(kind="stable")) // self.layout.n_columns
        )
        n_bundles = (sizes + padding) // _BUNDLE_SIZE
        nonempty = np.flatnonzero(sizes)
        return (
            rows.reshape(-1, _BUNDLE_SIZE).T.copy(),
            nonempty,
            (np.cumsum(n_bundles) - n_bundles).take(nonempty),
        )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack flags along the last axis into a bitmap, zero-padded to whole 64-bit words."""
    packed = np.packbits(flags, axis=-1)
    words = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _lacking(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the inverted bit planes of ``values``, one per bit of ``size``, least significant first."""
    values = values.astype(np.min_scalar_type(size), copy=False)
    return [~_pack_bits(values & (1 << bit)) for bit in range(size.bit_length())]


def _build_threshold_bitmaps(
    values: np.ndarray, size: int, out: np.ndarray | None = None
) -> np.ndarray:
    """Build a bitmap of the values below each threshold from 0 to ``size``, inclusive.

    Values are scanned once per bit rather than once per threshold. The rest operates on whole words.
    """
    bitmaps = (
        np.empty((size + 1, -(-len(values) // 64)), np.uint64) if out is None else out
    )
    _fill_threshold_bitmaps(_lacking(values, size), bitmaps)
    return bitmaps


def _fill_threshold_bitmaps(
    inverted_planes: Iterable[np.ndarray], bitmaps: np.ndarray
) -> None:
    bitmaps[0] = 0
    for bit, plane in enumerate(inverted_planes):
        upper = bitmaps[1 << bit : 2 << bit]
        np.bitwise_or(bitmaps[: len(upper)], plane, out=upper)
        bitmaps[: 1 << bit] &= plane


def _compute_gradients(
    log_p: np.ndarray, is_class: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return quantized gradients and hessians. Hessians round up, so a zero sum implies an empty slot."""
    p = np.exp(log_p, dtype=float)
    weight = weight * QUANTIZATION_SCALE
    return np.rint(weight * (p - is_class)), np.ceil(weight * (2 * p * (1 - p) + 1e-16))
