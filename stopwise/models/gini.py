"""Level-wise training of classification trees by Gini impurity, one level of all trees per pass.

A row's state is its current open node in each tree. Each pass builds sparse histograms of row counts
by node, slot and class, so small nodes are cheap. The histograms are merged in the task that owns the
node, and only the best split and its class counts are returned to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np

from stopwise.models.blocks import Block
from stopwise.models.passes import LaneRequests, Passes, get_lane_count
from stopwise.models.slots import BinnedRows, SlotLayout, TreeRouter, SlotView

NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("left", "i4"),
        ("split", "i4"),
        ("answer", "i4"),
        ("n_rows", "i8"),
        ("errors", "i8"),
        ("decrease", "f8"),
    ]
)
# Target number of (row, tree) pairs per task when there are several tree groups to distribute.
_PAIRS_PER_TASK = 2_000_000
# Histogram entries processed at a time, so that temporary arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# A node's weight is quantized to this many integer units, whose squares can still be summed exactly.
_QUANTIZATION_SCALE = 2**30

# Sorted keys that encode (node, slot, class), and the row count for each key.
SparseCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class TreeGroupSpec:
    """Configuration for a group of trees trained with the same parameters on one fold's training rows.

    A row is eligible if its random draw is at most its class's entry in ``draw_limits``. Each tree
    samples a fraction ``share`` of those rows. A split considers ``mtry`` random columns, or all if unset.

    A node is split only if it has at least ``minsplit`` rows and more than ``cp`` times its root's errors,
    and both children get at least ``minbucket`` rows. A level's total errors never exceed the root's,
    so each level has fewer than 1 / ``cp`` open nodes regardless of the row count.

    ``trunk`` optionally holds the already trained top of a single tree, in level order. ``trees`` then
    lists the leaves to expand, and only rows that reach those leaves are counted.
    """

    fold: int
    class_weights: np.ndarray
    trees: Sequence[int] = range(1)
    seed: int = 0
    draw_limits: np.ndarray | None = None
    share: float = 1.0
    mtry: int | None = None
    max_depth: float = math.inf
    minsplit: int = 2
    minbucket: int = 1
    cp: float = 0.0
    trunk: np.ndarray | None = None

    def n_pairs(self, n_train_rows: int) -> float:
        """Estimate the number of (row, root) pairs."""
        if self.trunk is None:
            return len(self.trees) * self.share * n_train_rows
        return float(self.trunk["n_rows"][self.trees].sum())

    def may_split(
        self, nodes: np.ndarray, depths: np.ndarray, root_errors: np.ndarray
    ) -> np.ndarray:
        has_enough_rows = nodes["n_rows"] >= max(self.minsplit, 2 * self.minbucket)
        return (
            has_enough_rows
            & (nodes["errors"] > self.cp * root_errors)
            & (depths < self.max_depth)
        )


def depths(nodes: np.ndarray) -> np.ndarray:
    """Return the depth of each node in a single tree stored in level order."""
    level_sizes, start = [1], 0
    while n_splits := np.count_nonzero(
        nodes["left"][start : start + level_sizes[-1]] >= 0
    ):
        start += level_sizes[-1]
        level_sizes.append(2 * n_splits)
    return np.arange(len(level_sizes)).repeat(level_sizes)


def grow_trees(rows: BinnedRows, specs: Sequence[TreeGroupSpec]) -> list[np.ndarray]:
    """Train all tree groups in shared passes over the data and return a node table for each."""
    rdd = rows.blocks.rdd
    builders = {i: _TreeGroupBuilder(spec) for i, spec in enumerate(specs)}
    n_pairs = sum(spec.n_pairs(rows.n_trained(spec.fold)) for spec in specs)
    n_task_waves = math.ceil(n_pairs / _PAIRS_PER_TASK / rdd.context.defaultParallelism)
    n_lanes = min(len(specs), get_lane_count(rdd) * max(1, n_task_waves))

    def assign_to_lanes(requests: Mapping[int, tuple]) -> list[LaneRequests]:
        lanes: list[dict] = [{} for _ in range(n_lanes)]
        for key, request in requests.items():
            lanes[request[0] * n_lanes // len(specs)][key] = request
        return lanes

    with Passes(rows.spark, rdd, _GiniWorker(rows.views, specs), n_lanes) as runner:
        while active := {
            i: builder for i, builder in builders.items() if builder.n_open
        }:
            runner.advance(
                assign_to_lanes(
                    {i: (i, builder.moves) for i, builder in active.items()}
                )
            )
            n_shards = max(1, runner.n_tasks // len(active))
            shards = [
                (i, builder.depth, builder.n_open, start, stop)
                for i, builder in active.items()
                for start, stop in pairwise(
                    builder.n_open * s // n_shards for s in range(n_shards + 1)
                )
                if start < stop
            ]
            results = runner.reduce(assign_to_lanes(dict(enumerate(shards))))
            for i, keys in groupby(range(len(shards)), lambda key: shards[key][0]):
                builders[i].add_level(
                    *map(np.concatenate, zip(*map(results.get, keys)))
                )
    return [np.concatenate(builders.pop(i).levels) for i in range(len(specs))]


class _TreeGroupBuilder:
    """Driver-side state of a tree group: its nodes by level, and the routing of rows to the open nodes."""

    def __init__(self, spec: TreeGroupSpec) -> None:
        self.stand = spec
        self.depth = 0
        self.n_open = len(spec.trees)
        self.levels: list[np.ndarray] = []
        self.moves: tuple[np.ndarray, np.ndarray] | None = None
        self._open = np.arange(self.n_open)
        self._counts = None

    def add_level(
        self, split: np.ndarray, left: np.ndarray, root_counts: np.ndarray
    ) -> None:
        """Append a level from each open node's best split (-1 if none) and its left child's class counts."""
        if not self.levels:
            self._counts = root_counts
            self.levels.append(self._nodes(np.array(self.stand.trees), root_counts))
            split = np.where(self._may_split(self.levels[0]), split, -1)
        split_idx = np.flatnonzero(split >= 0)
        parent_level = self.levels[-1]
        parents, left, totals = (
            self._open[split_idx],
            left[split_idx].astype(int),
            self._counts[split_idx],
        )
        parent_level["left"][parents] = sum(map(len, self.levels)) + 2 * np.arange(
            len(split_idx)
        )
        parent_level["split"][parents] = split[split_idx]
        purities = [self._purity(counts) for counts in (left, totals - left, totals)]
        parent_level["decrease"][parents] = np.maximum(
            purities[0] + purities[1] - purities[2], 0
        )

        counts = np.stack([left, totals - left], axis=1).reshape(-1, left.shape[1])
        self.depth += 1
        self.levels.append(self._nodes(parent_level["tree"][parents].repeat(2), counts))
        is_open = self._may_split(self.levels[-1])
        child_ids = np.full((len(split), 2), -1, np.int32)
        child_ids[split_idx] = np.where(is_open, np.cumsum(is_open) - 1, -1).reshape(
            -1, 2
        )
        self.moves, self._open = (split, child_ids), np.flatnonzero(is_open)
        self.n_open, self._counts = len(self._open), counts[self._open]

    def _nodes(self, tree_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(tree_ids), NODE_DTYPE)
        nodes["tree"], nodes["left"], nodes["n_rows"] = tree_ids, -1, counts.sum(axis=1)
        nodes["answer"] = (counts * self.stand.class_weights).argmax(axis=1)
        nodes["errors"] = (
            nodes["n_rows"] - counts[np.arange(len(tree_ids)), nodes["answer"]]
        )
        return nodes

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        spec, tree_ids = self.stand, nodes["tree"]
        if spec.trunk is None:
            return spec.may_split(
                nodes, self.depth, self.levels[0]["errors"][tree_ids - spec.trees[0]]
            )
        return spec.may_split(
            nodes, self.depth + depths(spec.trunk)[tree_ids], spec.trunk["errors"][0]
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's total weight minus its weighted Gini impurity."""
        weights = counts * self.stand.class_weights
        return np.einsum("ij,ij->i", weights, weights) / weights.sum(axis=1)


@dataclass(frozen=True)
class _GiniWorker:
    """Executor-side logic. A tree group's state lists (row, open node) pairs, ordered by tree."""

    views: Mapping[int, SlotView]
    stands: Sequence[TreeGroupSpec]

    def advance(self, requests: LaneRequests, block: Block, state: dict) -> dict:
        new_state = {}
        for i, view, slots, positions, [(_, (_, routing))] in self._by_stand(
            requests, block, state
        ):
            if routing is None and self.stands[i].trunk is not None:
                rows, node_ids = _route_to_open_leaves(
                    self.stands[i], view, block, slots
                )
            elif routing is None:
                rows, node_ids = _sample_root_pairs(self.stands[i], view, block)
            else:
                (rows, node_ids), (split, child_ids) = state[i], routing
                router = TreeRouter(
                    view.layout, {"left": 2 * np.arange(len(split)), "split": split}
                )
                node_ids = child_ids.take(
                    router.step(
                        slots,
                        positions.take(rows) * slots.shape[1],
                        node_ids.astype(int),
                    )
                )
                rows = rows[node_ids >= 0]
                node_ids = node_ids[node_ids >= 0]
            new_state[i] = _downcast(rows), _downcast(node_ids)
        return new_state

    def count(
        self, requests: LaneRequests, block: Block, state: dict
    ) -> Iterator[tuple[int, SparseCounts]]:
        for i, view, slots, positions, shards in self._by_stand(requests, block, state):
            spec, (_, (_, depth, n_open, _, _)) = self.stands[i], shards[0]
            (rows, node_ids), n_classes = state[i], len(spec.class_weights)
            node_stride = view.layout.n_slots * n_classes
            dtype = np.uint32 if (n_open + 1) * node_stride < 2**32 else np.int64
            labels = block["label"].take(rows).astype(dtype)
            col_mask = _columns(spec, depth, n_open, slots)
            keys, counts = _build_histograms(
                slots,
                positions.take(rows),
                labels,
                node_ids,
                col_mask,
                n_classes,
                node_stride,
            )
            for key, (*_, start, stop) in shards:
                shard_slice = slice(
                    *keys.searchsorted(np.array([start, stop], dtype) * node_stride)
                )
                yield key, (
                    keys[shard_slice] - dtype(start * node_stride),
                    counts[shard_slice],
                )

    def merge(self, partials: list[SparseCounts]) -> SparseCounts:
        keys, counts = map(np.concatenate, zip(*partials))
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        cum_counts = np.cumsum(counts.take(order), dtype=int)
        run_ends = _find_run_ends(keys)
        return keys.take(run_ends), _downcast(
            np.diff(cum_counts.take(run_ends), prepend=0)
        )

    def choose(
        self, request: tuple, partials: list[SparseCounts], reducer_state: None
    ) -> tuple[tuple, None]:
        i, depth, _, start, stop = request
        spec = self.stands[i]
        n_classes = len(self.stands[i].class_weights)
        layout, (keys, counts) = self.views[spec.fold].layout, self.merge(partials)
        node_stride = layout.n_slots * n_classes
        split = np.full(stop - start, -1, np.int32)
        left, totals = np.zeros((2, stop - start, n_classes), int)
        bounds = np.append(
            np.unique(keys[::_CHUNK_SIZE] // node_stride), len(split)
        ).astype(keys.dtype)
        for node_range, key_range in zip(
            pairwise(bounds), pairwise(keys.searchsorted(bounds * node_stride))
        ):
            local_keys = (keys[slice(*key_range)] - node_range[0] * node_stride).astype(
                int
            )
            node_range = slice(*node_range)
            best_splits = _find_best_splits(
                spec,
                layout,
                local_keys,
                counts[slice(*key_range)],
                len(split[node_range]),
            )
            split[node_range], left[node_range], totals[node_range] = best_splits
        return (split, _downcast(left), totals if depth == 0 else totals[:0]), None

    def _by_stand(
        self, requests: LaneRequests, block: Block, state: dict
    ) -> Iterator[tuple]:
        """Yield each tree group's index, view, slot matrix, row positions in that matrix, and requests.

        Groups in the same fold share the slot matrix, which is computed only for rows still in an open node.
        """
        for fold, fold_requests in groupby(
            requests.items(), lambda item: self.stands[item[1][0]].fold
        ):
            by_group = {
                i: list(items)
                for i, items in groupby(fold_requests, lambda item: item[1][0])
            }
            is_open = np.zeros(len(block["label"]), bool)
            for i in by_group:
                is_open[state[i][0] if i in state else slice(None)] = True
            bins = (
                block["bins"]
                if is_open.all()
                else block["bins"].compress(is_open, axis=0)
            )
            view, positions = self.views[fold], np.cumsum(is_open) - 1
            slots = view({"bins": bins})
            yield from (
                (i, view, slots, positions, items) for i, items in by_group.items()
            )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    max_value = values.max(initial=0)
    return values.astype(
        np.min_scalar_type(max_value) if max_value < 2**32 else np.int64
    )


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of equal values."""
    is_last = np.ones(len(values), bool)
    np.not_equal(values[:-1], values[1:], out=is_last[:-1])
    return np.flatnonzero(is_last)


def _sample_root_pairs(
    spec: TreeGroupSpec, view: SlotView, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the (row, root) pairs. Sampling depends on the row key and is independent of partitioning."""
    is_eligible = view.trains_on(block)
    if spec.draw_limits is not None:
        is_eligible &= block["draw"] <= spec.draw_limits[block["label"]]
    multipliers = [
        np.random.default_rng([spec.seed, tree]).integers(2**62) * 2 + 1
        for tree in spec.trees
    ]
    is_sampled = (
        np.outer(multipliers, block["draw"]) <= int(spec.share * 2**64) - 2**63 - 1
    )
    return np.nonzero(is_sampled & is_eligible)[::-1]


def _route_to_open_leaves(
    spec: TreeGroupSpec, view: SlotView, block: Block, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the training rows that reach a leaf being expanded, and that leaf's index in ``spec.trees``."""
    leaf_to_root = np.full(len(spec.trunk), -1)
    leaf_to_root[spec.trees] = range(len(spec.trees))
    node_ids = leaf_to_root.take(
        TreeRouter(view.layout, spec.trunk).leaves(slots, 1)[0]
    )
    rows = np.flatnonzero((node_ids >= 0) & view.trains_on(block))
    return rows, node_ids.take(rows)


def _columns(
    spec: TreeGroupSpec, depth: int, n_open: int, slots: np.ndarray
) -> np.ndarray | None:
    """Sample a mask of candidate columns per open node, or None for all. Seeded identically in every task."""
    if spec.mtry is None or spec.mtry >= slots.shape[1]:
        return None
    rand = np.random.default_rng([spec.seed, spec.trees[0], depth, 1])
    rand = rand.random((n_open, slots.shape[1]), np.float32)
    return rand <= np.sort(rand)[:, [max(1, spec.mtry) - 1]]


def _build_histograms(
    slots: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    node_ids: np.ndarray,
    col_mask: np.ndarray | None,
    n_classes: int,
    node_stride: int,
) -> SparseCounts:
    """Count rows by node, slot and class, in chunks aligned to node boundaries."""
    order = node_ids.argsort(kind="stable")
    dtype = labels.dtype
    rows = rows.take(order)
    node_ids = node_ids.take(order)
    histograms = [(labels[:0], np.zeros(0, int))]
    offsets = node_ids.astype(dtype) * node_stride + labels.take(order)
    bounds = node_ids.searchsorted(
        np.unique(node_ids[:: 2 * _CHUNK_SIZE // slots.shape[1] + 1])
    )
    for chunk in map(slice, bounds, [*bounds[1:], None]):
        keys = np.multiply(slots.take(rows[chunk], axis=0), n_classes, dtype=dtype)
        keys += offsets[chunk, None]
        if col_mask is not None:
            keys = keys.take(np.flatnonzero(col_mask.take(node_ids[chunk], axis=0)))
        first_node, last_node = node_ids[chunk][[0, -1]].tolist()
        histograms.append(
            _count_keys(
                keys.ravel(), first_node * node_stride, (last_node + 1) * node_stride
            )
        )
    keys, counts = map(np.concatenate, zip(*histograms))
    return keys, _downcast(counts)


def _count_keys(keys: np.ndarray, start: int, stop: int) -> SparseCounts:
    """Count each distinct key. ``bincount`` is faster for dense key ranges, and sorting for sparse ones."""
    if stop - start <= 2 * len(keys):
        counts = np.bincount(keys - start)
        present = np.flatnonzero(counts > 0)
        return (present + start).astype(keys.dtype), counts.take(present)
    keys.sort()
    run_ends = _find_run_ends(keys)
    return keys.take(run_ends), np.diff(run_ends, prepend=-1)


def _segmented_cumsum(values: np.ndarray, segment_ends: np.ndarray) -> np.ndarray:
    """Compute an integer cumulative sum that resets after each segment end. Overwrites ``values``."""
    values[segment_ends[:-1] + 1] -= np.add.reduceat(
        values, np.append(0, segment_ends[:-1] + 1)
    )[:-1]
    return np.cumsum(values, out=values)


def _find_best_splits(
    spec: TreeGroupSpec,
    layout: SlotLayout,
    keys: np.ndarray,
    counts: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's highest-purity split (first on ties), left class counts and total class counts.

    Purity is the sum of squared class weights divided by total weight, added over both children. It is
    computed incrementally: moving a slot to the left changes only the squares of the classes in that slot.
    """
    n_classes = len(spec.class_weights)
    node_slot = keys // n_classes
    label = keys - node_slot * n_classes
    node = node_slot // layout.n_slots
    slot = node_slot - node * layout.n_slots
    node_class = node * n_classes + label
    segment_start = layout.opens_at
    split_by_slot = layout.ending_in[1]
    # A segment holds the entries that can go left together: a numeric column's slots, or one indicator.
    segment = node_slot - slot + segment_start.take(slot)
    segment_ends = _find_run_ends(segment)

    def sum_by_class(selected: np.ndarray) -> np.ndarray:
        selected = np.flatnonzero(selected)
        sums = np.bincount(
            node_class.take(selected), counts.take(selected), n_nodes * n_classes
        )
        return sums.astype(int).reshape(n_nodes, n_classes)

    totals = sum_by_class(slot < _find_first_column_ends(layout, node, slot))
    scale = (
        spec.class_weights
        * _QUANTIZATION_SCALE
        / np.maximum(totals @ spec.class_weights, 1e-300)[:, None]
    )
    scaled_totals = (totals * scale).astype(int)

    class_order = _downcast(label).argsort(kind="stable")
    cum_counts = np.empty(len(keys), int)
    class_run_ends = _find_run_ends((segment * n_classes + label).take(class_order))
    cum_counts[class_order] = _segmented_cumsum(
        counts.take(class_order).astype(int), class_run_ends
    )
    scale = scale.take(node_class)
    after = (cum_counts * scale).astype(int)
    before = ((cum_counts - counts) * scale).astype(int)
    delta = after - before
    slot_ends = _find_run_ends(node_slot)
    left_squares = _segmented_cumsum(delta * (after + before), segment_ends).take(
        slot_ends
    )
    removed_squares = _segmented_cumsum(
        delta * (2 * scaled_totals.take(node_class) - after - before), segment_ends
    ).take(slot_ends)
    left_weight = _segmented_cumsum(delta, segment_ends).take(slot_ends)
    split_node = node.take(slot_ends)
    weight = scaled_totals.sum(axis=1)
    squares = (scaled_totals * scaled_totals).sum(axis=1)
    right_weight = weight.take(split_node) - left_weight
    purity = left_squares / np.maximum(left_weight, 1)
    purity += (squares.take(split_node) - removed_squares) / np.maximum(right_weight, 1)
    purity *= split_by_slot.take(slot.take(slot_ends)) >= 0
    if spec.minbucket > 1:
        n_left = _segmented_cumsum(counts.astype(int), segment_ends).take(slot_ends)
        purity *= (
            np.minimum(n_left, totals.sum(axis=1).take(split_node) - n_left)
            >= spec.minbucket
        )

    # Quantization error can add a unit or two per class, which should not trigger a split.
    best_purity = squares / np.maximum(weight, 1) + 1
    np.maximum.at(best_purity, split_node, purity)
    best = slot_ends.take(np.flatnonzero(purity == best_purity.take(split_node)))[::-1]
    best = best.take(_find_run_ends(node.take(best)))
    # Place the threshold halfway to the next non-empty slot.
    next_idx = np.minimum(best + 1, len(keys) - 1)
    gap = np.where(
        segment[best] == segment[next_idx], slot[next_idx] - slot[best] - 1, 0
    )
    split = np.full(n_nodes, -1)
    split[node[best]] = split_by_slot[slot[best] + np.maximum(gap, 0) // 2]
    goes_left = (layout.low[split].take(node) <= slot) & (
        slot < layout.high[split].take(node)
    )
    return split, sum_by_class(goes_left), totals


def _find_first_column_ends(
    layout: SlotLayout, node: np.ndarray, slot: np.ndarray
) -> np.ndarray:
    """Return, per histogram entry, the end slot of its node's first column, which counts each row once."""
    node_ends = _find_run_ends(node)
    run_lengths = np.diff(node_ends, prepend=-1)
    return layout.starts[
        layout.starts.searchsorted(slot[node_ends + 1 - run_lengths], "right")
    ].repeat(run_lengths)
