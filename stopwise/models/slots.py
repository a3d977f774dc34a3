"""Feature binning for the tree learners: inputs map to slots (bin indices), splits to slot ranges.

The trees in a group share one node table, with the roots in the first rows. ``left`` is the index of
a node's left child, or -1 for a leaf, and the right child is at ``left + 1``. ``split`` is an index
into the layout's candidate splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stopwise.models.base import Fold, Learner, spread
from stopwise.models.blocks import Block, Blocks, coalesce_blocks
from stopwise.models.joints import JointColumnGroups
from stopwise.models.passes import serialize_unbatched
from stopwise.models.views import SharedRows, EncodedView
from stopwise.operators.columns import melt_numeric
from stopwise.operators.distribution import Distribution
from stopwise.operators.recipes import Recipe
from stopwise.session import run_concurrently
from stopwise.sources import workspace

# Quantiles added to the evenly spaced ones in both tails, where rare classes tend to occur.
_TAIL_QUANTILES = [2.0**-power for power in range(7, 13)]
# Cells per lookup batch, chosen so that temporary arrays fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 15
# Each block builds a histogram per active node, and larger datasets grow more nodes. Large blocks
# keep the cost of a pass dominated by the row count rather than by blocks times nodes.
BLOCK_BYTES = 10 << 20
# Per-row state can grow with the number of classes, so the block size is reduced above this count.
_CLASSES_PER_BLOCK = 20
# Filtering out rows that have reached a leaf costs as much as a traversal step, so do it once per batch.
_STEPS_PER_BATCH = 3


class SlotLayout:
    """A global index of the slots of all columns, and the candidate splits over them.

    A column's first slot holds missing numeric values, or levels without a one-hot indicator. Split s
    sends a row left if its slot in ``column[s]`` is in ``[low[s], high[s])``; ``feature[s]`` is the
    numeric feature or indicator being tested.

    For each slot, ``opens_at`` is the lowest slot that can go left with it. ``ending_in`` holds the two
    splits whose range ends at that slot, or -1: the first sends missing values right, the second left.
    """

    def __init__(
        self,
        cuts: Sequence[Sequence[float]],
        has_gaps: Sequence[bool],
        widths: Sequence[int],
    ) -> None:
        self.cuts = cuts
        self.has_gaps = has_gaps
        self.widths = widths
        sizes = [len(thresholds) + 2 for thresholds in cuts] + [
            width + 1 for width in widths
        ]
        self.sizes = sizes or [1]
        self.starts = np.cumsum([0, *self.sizes])
        self.n_slots, self.n_columns = int(self.starts[-1]), len(self.starts) - 1
        self.slot_type = np.min_scalar_type(self.n_slots)
        self.n_features = len(cuts) + sum(widths)
        splits = []
        for j, (start, size) in enumerate(zip(self.starts, sizes[: len(cuts)])):
            # Missing values go right. If the training data has any, also try sending them left.
            splits += [
                (j, j, start + 1, high) for high in range(start + 2, start + size)
            ]
            if has_gaps[j]:
                splits += [
                    (j, j, start, high) for high in range(start + 1, start + size)
                ]
        feature = len(cuts)
        for j, width in enumerate(widths, len(cuts)):
            slot = self.starts[j] + 1
            splits += [(j, feature + i, slot + i, slot + i + 1) for i in range(width)]
            feature += width
        split_table = np.array(splits or [(0, 0, 0, 0)], np.int32)
        self.column, self.feature, self.low, self.high = split_table.T.copy()

        numeric_bounds = self.starts[: len(cuts) + 1]
        self.opens_at = np.arange(self.n_slots, dtype=self.slot_type)
        self.is_gap = np.isin(self.opens_at, numeric_bounds[:-1])
        self.opens_at[: numeric_bounds[-1]] = numeric_bounds[:-1].repeat(
            np.diff(numeric_bounds)
        )
        self.ending_in = np.full((2, self.n_slots), -1, np.int32)
        split_ids = np.arange(len(splits))
        self.ending_in[:, self.high[split_ids] - 1] = split_ids
        self.ending_in[0, self.high[split_ids[::-1]] - 1] = split_ids[::-1]

    @property
    def document(self) -> dict:
        """The constructor arguments needed to rebuild this layout."""
        return {"cuts": self.cuts, "has_gaps": self.has_gaps, "widths": self.widths}

    def slots(self, block: Block) -> np.ndarray:
        """Return the slot index for each row and column of a block."""
        numbers = block["numbers"]
        positions = block["positions"]
        local_slots = np.zeros((len(numbers), self.n_columns), np.int64)
        for j, thresholds in enumerate(self.cuts):
            values = numbers[:, j]
            local_slots[:, j] = np.where(
                np.isfinite(values), np.searchsorted(thresholds, values) + 1, 0
            )
        offsets = np.cumsum([0, *self.widths])[:-1]
        categorical_slice = slice(len(self.cuts), len(self.cuts) + len(self.widths))
        local_slots[:, categorical_slice] = np.where(
            positions < 0, 0, positions - offsets + 1
        )
        return (local_slots + self.starts[:-1]).astype(self.slot_type)

    @cached_property
    def first_digits(self) -> list[int]:
        """The bit offset of each column, from the cumulative bit lengths of the column sizes."""
        return list(accumulate((size.bit_length() for size in self.sizes), initial=0))

    def joints(self, max_cells: int) -> JointColumnGroups:
        """Return the joint column groups, cached so that a worker builds them once for all passes."""
        if max_cells not in self._joints:
            self._joints[max_cells] = JointColumnGroups(self.sizes, max_cells)
        return self._joints[max_cells]

    @cached_property
    def _joints(self) -> dict[int, JointColumnGroups]:
        return {}

    def threshold(self, split: int) -> float:
        """Return the largest value that a numeric split sends left."""
        column = self.column[split]
        return self.cuts[column][self.high[split] - self.starts[column] - 2]

    def ranges(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``low`` and ``span`` such that a slot goes left if ``slot - low < span``.

        Slots are unsigned, so a slot below the range wraps around to a value above it.
        """
        low = self.low.take(splits)
        return low.astype(self.slot_type), (self.high.take(splits) - low).astype(
            self.slot_type
        )


class TreeRouter:
    """Routes rows through the trees of a node table. Rows that reach a leaf stay there."""

    def __init__(self, layout: SlotLayout, nodes: np.ndarray | Block) -> None:
        self.is_split = nodes["left"] >= 0
        self.column = layout.column[nodes["split"]].astype(int)
        self.low, span = layout.ranges(nodes["split"])
        self.span = span * self.is_split
        self.right = np.where(self.is_split, nodes["left"] + 1, np.arange(len(span)))

    def step(
        self, slots: np.ndarray, row_offsets: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Return the child node each row moves to. ``row_offsets`` index the flattened ``slots``."""
        flat_indices = self.column.take(node_ids)
        flat_indices += row_offsets
        slot = slots.take(flat_indices)
        children = self.right.take(node_ids)
        slot -= self.low.take(node_ids)
        children -= slot < self.span.take(node_ids)
        return children

    def leaves(self, slots: np.ndarray, n_trees: int) -> np.ndarray:
        """Return the leaf that each row reaches in each of the first ``n_trees`` trees."""
        return self.leaves_below(
            slots, np.arange(n_trees)[:, None].repeat(len(slots), axis=1)
        )

    def leaves_below(self, slots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the leaves reached from ``nodes``, an (n_trees, n_rows) array that is overwritten."""
        node_ids, n_trees = nodes.ravel(), len(nodes)
        active = np.flatnonzero(self.is_split.take(node_ids))
        row_offsets = np.tile(np.arange(len(slots)) * slots.shape[1], n_trees).take(
            active
        )
        current = node_ids.take(active)
        while len(active):
            for _ in range(_STEPS_PER_BATCH):
                current = self.step(slots, row_offsets, current)
            node_ids[active], remaining = current, np.flatnonzero(
                self.is_split.take(current)
            )
            if len(remaining) < len(active):
                active = active.take(remaining)
                current = current.take(remaining)
                row_offsets = row_offsets.take(remaining)
        return node_ids.reshape(n_trees, len(slots))


def by_level(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return a new table of the nodes reachable from ``roots``, in breadth-first order."""
    levels = [roots]
    while len(left_children := (left := nodes["left"][levels[-1]])[left >= 0]):
        levels.append((left_children[:, None] + [0, 1]).ravel())
    table = nodes[np.concatenate(levels)]
    internal_nodes = np.flatnonzero(table["left"] >= 0)
    table["left"][internal_nodes] = len(roots) + 2 * np.arange(len(internal_nodes))
    return table


@dataclass(frozen=True, eq=False)
class SlotView:
    """Maps a block's ``bins``, which are shared by all folds, to the slots of one fold's layout.

    If ``slot_of_bin`` is None, the bins already are the fold's slots.
    """

    fold: int
    layout: SlotLayout
    sources: np.ndarray | None = None
    slot_of_bin: np.ndarray | None = None

    @classmethod
    def of(
        cls, fold: int, layout: SlotLayout, view: EncodedView, bins: SlotLayout
    ) -> SlotView:
        """Build the bin-to-slot lookup by encoding a synthetic block with a value in every bin."""
        n_rows = np.diff(bins.starts).max()
        slot_of_bin = np.zeros(bins.n_slots, layout.slot_type)
        numbers = [
            np.resize([np.nan, *cuts, np.finfo(float).max], n_rows)
            for cuts in bins.cuts
        ]
        widths = np.array(bins.widths, int)
        block = {
            "numbers": np.reshape(numbers, (-1, n_rows)).T,
            "positions": np.cumsum(widths)
            - widths
            + np.arange(n_rows)[:, None] % widths,
        }
        sources = view.sources if len(view.sources) else np.zeros(1, int)
        slot_of_bin[bins.slots(block)[:, sources]] = layout.slots(view(block))
        return cls(fold, layout, sources, slot_of_bin)

    def __call__(self, block: Block) -> np.ndarray:
        bins = block["bins"]
        if self.slot_of_bin is None:
            return bins
        if not np.array_equal(self.sources, np.arange(bins.shape[1])):
            bins = bins.take(self.sources, axis=1)
        batches = np.array_split(bins, bins.size // _CELLS_PER_BATCH + 1)
        return np.concatenate(
            [self.slot_of_bin.take(batch, mode="clip") for batch in batches]
        )

    def trains_on(self, block: Block) -> np.ndarray:
        return block["fold"] != self.fold


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of ``bins``, ``fold``, ``label`` and ``draw``.

    ``views`` holds each fold's view of the blocks, and ``slot_rows`` its training row count per slot.
    """

    spark: SparkSession
    blocks: Blocks
    views: dict[int, SlotView]
    slot_rows: dict[int, np.ndarray]

    def n_trained(self, fold: int) -> int:
        return int(self.slot_rows[fold].sum()) // self.views[fold].layout.n_columns


@contextmanager
def binned_rows(
    learner: Learner,
    folds: Sequence[Fold],
    recipes: Sequence[Recipe],
    n_bins: int,
    sampled: str = "true",
    n_sampled: int | None = None,
) -> Iterator[BinnedRows]:
    """Bin and cache the ``sampled`` rows once for all folds, using each fold's exact quantiles.

    Per-row state is aligned with the rows by position, so a checkpoint fixes the row order.
    """
    spark = folds[0].rows.sparkSession
    sampled_folds = [replace(fold, rows=fold.rows.filter(sampled)) for fold in folds]
    shared, layouts = run_concurrently(
        spark,
        [
            lambda: SharedRows.of(learner, sampled_folds, recipes),
            lambda: _build_layouts(folds, recipes, n_bins),
        ],
    )
    cuts: list[set] = [set() for _ in range(shared.n_numbers)]
    for fold, layout in layouts.items():
        for source, thresholds in zip(shared.views[fold].sources, layout.cuts):
            if source < len(cuts):
                cuts[source].update(thresholds)
    bins = SlotLayout(list(map(sorted, cuts)), [False] * len(cuts), shared.n_codes)
    views = {
        f: SlotView.of(f, layout, shared.views[f], bins)
        for f, layout in layouts.items()
    }
    # With a single fold, apply its view once up front instead of in every pass.
    single_view = views[folds[0].number] if len(folds) == 1 else None
    if single_view:
        views = {single_view.fold: SlotView(single_view.fold, single_view.layout)}

    def bin_block(block: Block) -> Block:
        binned = {"bins": bins.slots(block)} | {
            n: block[n] for n in ("fold", "label", "draw")
        }
        return binned | {"bins": single_view(binned)} if single_view else binned

    def count_rows_per_slot(block: Block) -> dict[int, np.ndarray]:
        train_slots = {
            fold: view(block)[view.trains_on(block)].ravel()
            for fold, view in views.items()
        }
        return {
            f: np.bincount(train_slots[f], minlength=views[f].layout.n_slots)
            for f in views
        }

    packed = Blocks.pack(
        spread(shared.table, n_sampled or folds[0].classes.n_rows, "draw")
    )
    n_bytes = BLOCK_BYTES // math.ceil(len(folds[0].classes) / _CLASSES_PER_BLOCK)
    blocks = Blocks(
        serialize_unbatched(
            packed.rdd.mapPartitions(
                lambda partition: coalesce_blocks(map(bin_block, partition), n_bytes)
            )
        )
    )
    with workspace.scratch_checkpoint(spark, blocks.rdd):
        with blocks:
            counts = blocks.total(count_rows_per_slot)
        with blocks:
            yield BinnedRows(spark, blocks, views, counts)


def _build_layouts(
    folds: Sequence[Fold], recipes: Sequence[Recipe], n_bins: int
) -> dict[int, SlotLayout]:
    names = [name for recipe in recipes for name in recipe.numbers]
    offsets = list(accumulate((len(recipe.numbers) for recipe in recipes), initial=0))

    def melt_fold(fold: Fold, recipe: Recipe, offset: int) -> DataFrame:
        fold_df = melt_numeric(recipe.prepare(fold.train), recipe.numbers)
        return fold_df.selectExpr(f"{offset} + column_no AS column_no", "value")

    melted_df = reduce(DataFrame.union, map(melt_fold, folds, recipes, offsets))
    distribution = Distribution.of_cells(melted_df, names)
    quantiles = sorted(
        {
            *(i / n_bins for i in range(n_bins)),
            *_TAIL_QUANTILES,
            *(1 - q for q in _TAIL_QUANTILES),
        }
    )
    nulls_df = distribution.counts.filter("value IS NULL").select("column_no", "value")
    cut_points: list[set] = [set() for _ in names]
    for column_no, value in (
        distribution.cut_points(quantiles).union(nulls_df).collect()
    ):
        cut_points[column_no].add(value)

    def build_layout(recipe: Recipe, offset: int) -> SlotLayout:
        fold_cuts = cut_points[offset : offset + len(recipe.numbers)]
        cuts = [sorted(values - {None}) for values in fold_cuts]
        has_nulls = [None in v for v in fold_cuts]
        return SlotLayout(cuts, has_nulls, recipe.one_hot.widths)

    return {
        fold.number: build_layout(*args) for fold, *args in zip(folds, recipes, offsets)
    }
