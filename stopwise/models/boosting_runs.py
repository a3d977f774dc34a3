"""Train many boosting runs, such as all trials and folds of a search, in shared passes over the data.

A round takes one pass per level of its deepest tree. The first pass also applies the previous
round's trees and aggregates the losses. Runs are added and removed between rounds, so a run that
stops early frees capacity for the next without blocking the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby

import numpy as np

from stopwise.models.base import Hyperparams
from stopwise.models.blocks import Block
from stopwise.models.boosting_splits import (
    TreeGroup,
    sum_histograms,
    merge_tree_groups,
    pack,
    get_set_bit_indices,
    add_node_cover,
)
from stopwise.models.boosting_trees import FitConfig, FoldBlock
from stopwise.models.passes import LaneRequests, Passes, get_lane_count
from stopwise.models.slots import BinnedRows

# Limits on the histogram slots that a task fills per pass and holds unpacked at one time. If the
# nodes exceed these limits, they are expanded in batches, depth first.
SLOTS_PER_PASS = 16_000_000
_SLOTS_PER_TREE_GROUP = 1_000_000


@dataclass(eq=False)
class BoostingRun:
    """State of a running fit: ``FoldBlock.progress`` for each round and the number of rounds to keep.

    The optional ``take`` callback receives each round's node table.
    """

    fit: FitConfig
    settings: Hyperparams
    take: Callable[[np.ndarray], None] | None = None
    progress: list[np.ndarray] = field(default_factory=list)
    n_kept: int = 0
    trees: np.ndarray | None = None

    @property
    def ended(self) -> bool:
        patience = np.inf if self.fit.patience is None else max(1, self.fit.patience)
        return len(self.progress) >= min(self.fit.rounds, self.n_kept + patience)

    def record(self, sums: Block) -> None:
        """Record the latest round's metrics and update the early stopping state."""
        self.progress.append(sums["progress"])
        if self.take is not None:
            self.take(
                add_node_cover(self.trees, sums["leaf_weights"], self.fit.max_depth)
            )
        loss_index = ["train", "held_out"].index(self.fit.watch), 0
        improved = (
            not self.n_kept
            or self.progress[-1][loss_index]
            < self.progress[self.n_kept - 1][loss_index]
        )
        if improved or self.fit.patience is None:
            self.n_kept = len(self.progress)


class Booster:
    """Trains up to ``n_seats`` concurrent runs per fold, one round at a time."""

    def __init__(
        self, rows: BinnedRows, fits: Mapping[int, FitConfig], n_seats: int
    ) -> None:
        self._folds = list(fits)
        self._n_seats = n_seats
        self._runs = {}
        self._n_classes = fits[self._folds[0]].n_classes
        n_lanes = min(get_lane_count(rows.blocks.rdd), len(fits) * n_seats)
        self._passes = Passes(
            rows.spark, rows.blocks.rdd, _BoostingWorker(fits), n_lanes
        )

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._passes.__exit__(*exc_info)

    def admit(self, run: BoostingRun) -> None:
        """Assign a free run ID. IDs are grouped by fold, so a lane needs few fold views per block."""
        first_id = self._folds.index(run.fit.view.fold) * self._n_seats
        self._runs[
            min(set(range(first_id, first_id + self._n_seats)) - self._runs.keys())
        ] = run

    def run_round(self) -> None:
        """Evaluate each run's latest trees, then grow the next trees for runs that have not stopped."""
        runs = dict(sorted(self._runs.items()))
        n_classes = self._n_classes
        self._passes.advance(
            self._by_lane(
                (run_id, (run_id, run.fit.view.fold, run.trees, run.take is not None))
                for run_id, run in runs.items()
            )
        )
        n_groups = max(1, min(n_classes, self._passes.n_tasks // len(runs)))
        n_slots = SLOTS_PER_PASS * self._passes.n_lanes // (len(runs) * n_groups)
        plans = [
            _plan(
                run_id,
                run,
                range(group_index, n_classes, n_groups),
                min(n_slots, _SLOTS_PER_TREE_GROUP),
            )
            for run_id, run in runs.items()
            for group_index in range(n_groups)
        ]
        results = self._passes.reduce(
            self._by_lane((k, (*p, None)) for k, p in enumerate(plans))
        )
        for offset, (run_id, run) in zip(range(0, len(plans), n_groups), runs.items()):
            if run.trees is not None:
                run.record(results[offset])
            if run.ended:
                del self._runs[run_id]

        while pending_requests := [
            (key, (*plan, results[key]["wanted"]))
            for key, plan in enumerate(plans)
            if "wanted" in results[key] and plan[0] in self._runs
        ]:
            results |= self._passes.reduce(self._by_lane(pending_requests), carry=True)
        for offset, run in zip(range(0, len(plans), n_groups), runs.values()):
            if not run.ended:
                tree_groups = [
                    results[offset + group_index]["nodes"]
                    for group_index in range(n_groups)
                ]
                run.trees = (
                    merge_tree_groups(tree_groups, n_classes)
                    if run.take or n_groups > 1
                    else tree_groups[0]
                )

    def _by_lane(self, requests: Iterator[tuple[int, tuple]]) -> list[LaneRequests]:
        """Partition requests by run ID, their first element. A given ID always maps to the same lane."""
        lanes: list[dict] = [{} for _ in range(self._passes.n_lanes)]
        for key, request in requests:
            lanes[request[0] * len(lanes) // (len(self._folds) * self._n_seats)][
                key
            ] = request
        return lanes


def _plan(run_id: int, run: BoostingRun, labels: range, n_slots: int) -> tuple:
    """Build a tree group's request prefix. Callers append its ``wanted`` histograms, or None for roots."""
    node_batch_size = n_slots // run.fit.layout.n_slots + 1
    return (
        run_id,
        run.fit.view.fold,
        run.settings,
        len(run.progress) + 1,
        labels,
        node_batch_size,
    )


@dataclass(frozen=True)
class _BoostingWorker:
    """Executor-side logic. State is keyed by run ID, and partial aggregates are (histograms, other sums)."""

    fits: Mapping[int, FitConfig]

    def advance(self, requests: LaneRequests, block: Block, state: dict) -> dict:
        return {
            run_id: (
                fold_block.at_start(self.fits[fold])
                if trees is None
                else fold_block.after_round(state[run_id], trees, compute_leaf_weights)
            )
            for fold_block, _, (
                run_id,
                fold,
                trees,
                compute_leaf_weights,
            ) in self._with_rows(requests, block)
        }

    def count(
        self, requests: LaneRequests, block: Block, state: dict
    ) -> Iterator[tuple[int, tuple]]:
        for fold_block, key, request in self._with_rows(requests, block):
            run_id, fold, hyperparams, round_no, labels, _, requested_histograms = (
                request
            )
            fit = replace(self.fits[fold], **hyperparams)
            log_p = state[run_id]["log_p"]
            sums = {}
            if requested_histograms is not None:
                paths, cell_bitmap = requested_histograms
                yield key, (
                    pack(
                        fold_block.histograms(fit, round_no, log_p, paths).take(
                            get_set_bit_indices(cell_bitmap)
                        )
                    ),
                    sums,
                )
                continue
            if labels.start == 0:
                root_histograms = fold_block.root_histograms(fit, round_no, log_p)
                sums = {"progress": fold_block.progress(log_p)}
                sums["leaf_weights"] = state[run_id].get("leaf_weights", 0)
            yield key, (
                pack(
                    np.ascontiguousarray(root_histograms[labels.start :: labels.step])
                ),
                sums,
            )

    def merge(self, partials: list[tuple]) -> tuple:
        histograms, sums = self._total(partials)
        return pack(histograms), sums

    def choose(
        self, order: tuple, partials: list[tuple], group_state: dict | None
    ) -> tuple[Block, dict]:
        (
            _,
            fold,
            hyperparams,
            round_no,
            labels,
            node_batch_size,
            requested_histograms,
        ) = order
        fit, (histograms, sums) = replace(self.fits[fold], **hyperparams), self._total(
            partials
        )
        if requested_histograms is None:
            tree_group = TreeGroup.plant(
                fit, round_no, labels, histograms, node_batch_size
            )
        else:
            tree_group = TreeGroup(**group_state)
            tree_group.deepen(fit, histograms, node_batch_size)
        if tree_group.wanted is None:
            return sums | {"nodes": tree_group.nodes}, {}
        return sums | {"wanted": tree_group.wanted}, vars(tree_group)

    def _with_rows(
        self, requests: LaneRequests, block: Block
    ) -> Iterator[tuple[FoldBlock, int, tuple]]:
        for fold, fold_requests in groupby(requests.items(), lambda item: item[1][1]):
            fold_block = FoldBlock(self.fits[fold], block)
            yield from ((fold_block, key, request) for key, request in fold_requests)

    @staticmethod
    def _total(partials: list[tuple]) -> tuple[np.ndarray, Block]:
        histograms, other_sums = zip(*partials)
        return sum_histograms(histograms), {
            name: sum(sums[name] for sums in other_sums) for name in other_sums[0]
        }
