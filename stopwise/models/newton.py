"""Distributed solver that fits regularised linear classifiers in few passes over the data.

With the weak penalties and rare classes used here, a first-order method needs hundreds of passes
per fit. Aggregating per-class Hessians as well reduces that to a few dozen, and each pass is shared
by all folds and hyperparameter sets. Updates follow OWL-QN (Andrew and Gao 2007), initialised with
the computed Hessian instead of the identity. Each problem's partial sums are shuffled to a single
task, which computes the update, so only weights are collected to the driver.

Only the leading features are dense and have a full Hessian. The remaining indicators stay sparse and
use its diagonal, so memory grows linearly rather than quadratically with their number.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import SparkSession

from stopwise.models.blocks import Block, Blocks
from stopwise.models.joint_curvature import compute_joint_hessians
from stopwise.models.passes import LaneRequests, Passes, get_lane_count

MAX_PASSES = 10_000

# Step sizes evaluated together in one pass. The Hessian is computed at the first.
_LINE_SEARCH_STEPS = np.array([1.0, 2.0, 0.6, 0.3, 0.1])
_HISTORY_SIZE = 10
_HESSIAN_BYTES_PER_TASK = 48 << 20
# Number of rows gathered at a time, small enough to fit in the CPU cache.
_ROWS_PER_BATCH = 512
# Joint encoding gains little on blocks of up to this many rows. Larger blocks are densified in chunks.
_SMALL_BLOCK_THRESHOLD = 10_000
_DENSE_ROWS = 2500

# Maps a design ID and a cached block to that design's features for the block's training rows.
DesignFn = Callable[[int, Block], Block]


def softmax_loss(scores: np.ndarray, is_class: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the summed log loss and its first and second derivatives with respect to ``scores``.

    ``scores`` has shape [..., class, row].
    """
    p = scores - scores.max(axis=-2, keepdims=True)
    true_class_score = (
        p.reshape(*p.shape[:-2], -1) @ np.broadcast_to(is_class, p.shape[-2:]).ravel()
    )
    sum_exp = np.exp(p, out=p).sum(axis=-2, keepdims=True)
    p /= sum_exp
    row_hess = 1 - p
    row_hess *= p
    p -= is_class
    return np.log(sum_exp).sum(axis=(-2, -1)) - true_class_score, p, row_hess


def squared_hinge_loss(
    scores: np.ndarray, is_class: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the summed one-vs-rest squared hinge loss and its first and second derivatives."""
    neg_targets = is_class * -2.0
    neg_targets += 1
    slack = neg_targets * scores
    slack += 1
    np.maximum(slack, 0, out=slack)
    return (
        np.einsum("...ij,...ij->...", slack, slack),
        2 * neg_targets * slack,
        2.0 * (slack > 0),
    )


@dataclass(frozen=True)
class Problem:
    """Minimise a fold's mean loss + l1 * sum|w| + l2 / 2 * sum w^2, with unpenalised intercepts.

    ``design`` identifies the feature transform applied to the blocks. A transformed block has a
    ``dense`` matrix of ``n_dense`` columns, the first of which is all ones, and lists the indices of
    its active sparse features in ``sparse``, padded with -1. ``start`` holds the initial weights, one
    row per class.

    Instead of that matrix, a block may hold the compact form that ``with_dense_matrix`` expands. Such
    a block can be large because it is densified in chunks. If it was coalesced from several blocks,
    ``batch`` identifies each row's source block, so that coalescing does not affect the solver's steps.

    A block may defer the ``rotation`` of its dense matrix. Only the Hessian needs rotated rows; for
    scores and gradients it is far cheaper to rotate the weights and the aggregated sums.
    """

    design: int
    n_rows: int
    n_dense: int
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    l1: float
    l2: float
    start: np.ndarray


def scores(weights: np.ndarray, block: Block) -> np.ndarray:
    """Return the linear score of every row in the block for each row of ``weights``."""
    if "rotation" in block:
        weights = weights @ block["rotation"].T
    if weights.shape[1] == block["dense"].shape[1]:
        return weights @ block["dense"].T
    dense_weights, sparse_weights = np.hsplit(weights, [block["dense"].shape[1]])
    sparse_weights = np.pad(sparse_weights, [(0, 0), (0, 1)])
    return sum(
        (sparse_weights.take(indices, axis=1) for indices in block["sparse"].T),
        dense_weights @ block["dense"].T,
    )


def _rotate_block(block: Block) -> Block:
    block = dict(block)
    if "rotation" in block:
        block["dense"] = block["dense"] @ block.pop("rotation")
    return block


def with_dense_matrix(block: Block, rows: slice = slice(None)) -> Block:
    """Return the selected rows with an ``n_dense``-column ``dense`` matrix of ``numbers`` and indicators.

    ``levels`` holds the index of each categorical feature's active column, or 0 if there is none.
    """
    subset = {
        name: values[rows] if np.ndim(values) else values
        for name, values in block.items()
    }
    x = np.zeros((len(subset["numbers"]), block["n_dense"]))
    x[:, : subset["numbers"].shape[1]] = subset["numbers"]
    x.ravel()[(subset["levels"] + x.shape[1] * np.arange(len(x))[:, None]).ravel()] = 1
    return subset | {"dense": x}


def sum_by_sparse_feature(
    values: np.ndarray, sparse: np.ndarray, width: int
) -> np.ndarray:
    """Sum each vector in ``values`` over the rows where each sparse feature is active."""
    if not width:
        return values[:, :0]
    row, column = np.nonzero(sparse >= 0)
    feature_indices = sparse[row, column]
    return np.array(
        [np.bincount(feature_indices, vector.take(row), width) for vector in values]
    )


def _evaluate_block(
    block: Block, loss: Callable, candidates: np.ndarray, with_hessian: bool
) -> np.ndarray:
    """Return a block's loss and gradient at each candidate, and optionally the Hessian at the first."""
    n_rows = len(block["label"])
    if "dense" not in block and n_rows <= _SMALL_BLOCK_THRESHOLD:
        block = with_dense_matrix(block)
    if "dense" in block:
        (sums, row_hess), n_dense = (
            _compute_loss_and_gradients(block, loss, candidates),
            block["dense"].shape[1],
        )
    else:
        sums = 0
        row_hess = np.empty((candidates.shape[1], n_rows))
        n_dense = block["n_dense"]
        for rows in (slice(i, i + _DENSE_ROWS) for i in range(0, n_rows, _DENSE_ROWS)):
            chunk, row_hess[:, rows] = _compute_loss_and_gradients(
                with_dense_matrix(block, rows), loss, candidates
            )
            sums += chunk
    if not with_hessian:
        return sums
    parts = [
        sums,
        sum_by_sparse_feature(row_hess, block["sparse"], candidates.shape[2] - n_dense),
    ]
    # The Hessian only preconditions the step, so rows with a negligible contribution are skipped.
    for chunk in np.hsplit(
        row_hess, np.flatnonzero(np.diff(block.get("batch", [0]))) + 1
    ):
        chunk *= chunk > 1e-2 * chunk.sum(axis=1, keepdims=True) / max(
            chunk.shape[1], 1
        )
    if "dense" in block:
        parts += (
            _compute_hessians_by_level(block, row_hess)
            if "levels" in block
            else _compute_hessians(block, row_hess)
        )
    else:
        parts += compute_joint_hessians(block, row_hess)
    return np.concatenate([part.ravel() for part in parts])


def _compute_loss_and_gradients(
    block: Block, loss: Callable, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the losses and gradients as one vector, and per-row second derivatives at the first candidate."""
    (n_candidates, n_classes, width), x = candidates.shape, block["dense"]
    is_class = 1.0 * (block["label"] == np.arange(n_classes)[:, None])
    row_grad = scores(candidates.reshape(-1, width), block).reshape(
        n_candidates, n_classes, len(x)
    )
    losses = np.empty(n_candidates)
    # Process one candidate at a time for cache locality, in reverse so row_hess ends up at the first.
    for i in reversed(range(n_candidates)):
        losses[i], row_grad[i], row_hess = loss(row_grad[i], is_class)
    row_grad = row_grad.reshape(n_candidates * n_classes, len(x))
    if "rotation" in block:
        return np.append(losses, row_grad @ x @ block["rotation"]), row_hess
    gradients = np.hstack(
        [
            row_grad @ x,
            sum_by_sparse_feature(row_grad, block["sparse"], width - x.shape[1]),
        ]
    )
    return np.append(losses, gradients), row_hess


def _compute_hessians(block: Block, row_hess: np.ndarray) -> list[np.ndarray]:
    """Return the upper triangle of each class's Hessian: the Gram matrix weighted by ``row_hess``.

    Second derivatives of the hinge loss barely differ between problems that share a block. A Hessian
    is therefore updated incrementally from that of the previous problem or class whenever this touches
    fewer rows than computing it from scratch.
    """
    x = block["dense"]
    hessians = []
    cache = block.setdefault("curvatures", {})
    upper_mask = np.triu(np.ones((x.shape[1], x.shape[1]), bool))
    buffer = np.empty(x.shape)

    def compute_weighted_gram(weights: np.ndarray) -> np.ndarray:
        active_rows = np.flatnonzero(weights > 0)
        weighted = x.take(
            active_rows, axis=0, out=buffer[: len(active_rows)], mode="clip"
        )
        weighted *= np.sqrt(weights.take(active_rows))[:, None]
        return (weighted.T @ weighted)[upper_mask]

    for k, class_weights in enumerate(row_hess):
        baselines = [
            (0.0, 0.0),
            *(cache[other] for other in (k, k - 1) if other in cache),
        ]
        base_weights, base_hessian = min(
            baselines, key=lambda base: np.count_nonzero(class_weights != base[0])
        )
        hessians.append(
            base_hessian
            + compute_weighted_gram(class_weights - base_weights)
            - compute_weighted_gram(base_weights - class_weights)
        )
        cache[k] = class_weights, hessians[-1]
    return hessians


def _compute_hessians_by_level(block: Block, row_hess: np.ndarray) -> list[np.ndarray]:
    """Like ``_compute_hessians``, but use ``levels`` to exploit the one-hot structure.

    ``levels`` holds the index of each categorical feature's active dense column, or 0 if there is none.
    An indicator's entries are summed over only its active rows, for all classes at once. Each indicator
    is multiplied with the preceding columns, so the lowest-cardinality features are ordered first.
    """
    x, hess_by_row = block["dense"], row_hess.T.copy()
    width, categoricals = x.shape[1], []
    for levels in block["levels"].T:
        counts = np.bincount(levels, minlength=width)
        present, ends, rows = (
            np.flatnonzero(counts[1:]) + 1,
            np.cumsum(counts),
            levels.argsort(kind="stable"),
        )
        categoricals.append({j: rows[ends[j - 1] : ends[j]] for j in present.tolist()})
    categoricals.sort(key=len)
    offset = block["numbers"].shape[1]
    column_order = [
        *range(offset),
        *(j for rows_by_level in categoricals for j in rows_by_level),
    ]
    x = x.take(column_order, axis=1)

    # Indicators absent from this block all map to a trailing row and column of zeros.
    hessians = np.zeros((len(column_order) + 1, len(column_order) + 1, len(row_hess)))
    numeric = x[:, :offset].T.copy()
    for k, class_weights in enumerate(row_hess):
        hessians[:offset, :offset, k] = (numeric * class_weights) @ numeric.T
    for rows_by_level in categoricals:
        for i, rows in enumerate(rows_by_level.values(), offset):
            for batch in (
                rows[j : j + _ROWS_PER_BATCH]
                for j in range(0, len(rows), _ROWS_PER_BATCH)
            ):
                hessians[i, :offset] += x[batch, :offset].T @ hess_by_row.take(
                    batch, axis=0
                )
            hessians[i, i] = hessians[i, 0]
        offset += len(rows_by_level)
    inverse_order = np.full(width, len(column_order))
    inverse_order[column_order] = range(len(column_order))
    i, j = inverse_order.take(np.triu_indices(width))
    return list(hessians[np.maximum(i, j), np.minimum(i, j)].T)


class _SolverState:
    """Solver state for one problem, carried between passes."""

    def __init__(self, problem: Problem, tolerance: float) -> None:
        self.problem, self.tolerance = problem, tolerance
        penalised = np.arange(problem.start.shape[1]) > 0
        self.l1 = problem.l1 * penalised
        self.l2 = problem.l2 * penalised
        self.weights = problem.start
        self.candidates = problem.start[None]
        self.objective, self.reach = np.inf, 1.0
        self.n_passes = self.n_stalled = 0
        self.gradient = self.curvature = self.diagonal = None
        self.wants_curvature = True
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)

    @property
    def finished(self) -> bool:
        return self.n_stalled >= 2 or self.reach < 1e-6 or self.n_passes >= MAX_PASSES

    def advance(self, aggregates: np.ndarray) -> None:
        """Accept the best candidate if it lowers the objective, then generate the next candidates."""
        self.n_passes += 1
        candidates = self.candidates
        losses, gradients, hessian = np.split(
            aggregates / self.problem.n_rows,
            [len(candidates), len(candidates) + candidates.size],
        )
        objectives = losses + (
            self.l1 * abs(candidates) + self.l2 / 2 * candidates**2
        ).sum(axis=(1, 2))
        best = objectives.argmin()
        improvement = (self.objective - objectives[best]) / max(objectives[best], 1e-3)
        if improvement <= 0:
            self.reach /= 20
        else:
            gradient = (
                gradients.reshape(candidates.shape)[best] + self.l2 * candidates[best]
            )
            if improvement > 0.05:
                self.history.clear()
            else:
                self.history.append(
                    (candidates[best] - self.weights, gradient - self.gradient)
                )
            update_hessian = hessian.size > 0 and objectives[0] < self.objective
            if update_hessian:
                sparse_weights = self.weights[:, self.problem.n_dense :]
                self.diagonal = hessian[: sparse_weights.size].reshape(
                    sparse_weights.shape
                )
                upper = hessian[sparse_weights.size :]
                self.curvature = _expand_upper_triangle(
                    upper, len(sparse_weights), self.problem.n_dense
                )
            self.wants_curvature = improvement > 0.002 or (
                self.wants_curvature and not update_hessian
            )
            self.n_stalled = self.n_stalled + 1 if improvement < self.tolerance else 0
            self.reach = min(1.0, 2 * self.reach * _LINE_SEARCH_STEPS[best])
            self.weights, self.gradient, self.objective = (
                candidates[best],
                gradient,
                objectives[best],
            )
        if not self.finished:
            self.candidates = self._next_candidates()

    def _next_candidates(self) -> np.ndarray:
        w, g = self.weights, self.gradient
        grad_at_zero = np.sign(g) * np.maximum(abs(g) - self.l1, 0)
        pseudo_grad = np.where(w != 0, g + self.l1 * np.sign(w), grad_at_zero)
        orthant = np.where(w != 0, np.sign(w), -np.sign(pseudo_grad))
        free_mask = orthant != 0

        pairs = [(s * free_mask, y * free_mask) for s, y in self.history]
        pairs = [
            (s, y, 1 / product) for s, y in pairs if (product := np.vdot(s, y)) > 1e-18
        ]
        direction, alphas = pseudo_grad.copy(), []
        for s, y, rho in reversed(pairs):
            alphas.append(rho * np.vdot(s, direction))
            direction -= alphas[-1] * y
        # Add extra damping to weights near zero so the step does not overshoot and flip their sign.
        near_zero_damping = np.minimum(self.l1, 3 * abs(pseudo_grad)) / (abs(w) + 1e-2)
        damping = 1e-9 + 0.003 * abs(pseudo_grad).max(axis=1, keepdims=True)
        ridge = self.l2 + near_zero_damping + damping
        parts = [
            np.hsplit(a, [self.problem.n_dense]) for a in (direction, ridge, free_mask)
        ]
        dense_args, sparse_args = zip(*parts)
        direction = np.hstack(
            [self._newton_step(*dense_args), self._diagonal_step(*sparse_args)]
        )
        for (s, y, rho), alpha in zip(pairs, reversed(alphas)):
            direction += s * (alpha - rho * np.vdot(y, direction))

        candidates = w - self.reach * _LINE_SEARCH_STEPS[:, None, None] * direction
        return np.where((candidates * orthant < 0) & (self.l1 > 0), 0.0, candidates)

    def _diagonal_step(
        self, rhs: np.ndarray, ridge: np.ndarray, free_mask: np.ndarray
    ) -> np.ndarray:
        return free_mask * rhs / (self.diagonal + ridge)

    def _newton_step(
        self, rhs: np.ndarray, ridge: np.ndarray, free_mask: np.ndarray
    ) -> np.ndarray:
        """Solve each class's damped Newton system for its free weights.

        Softmax is invariant to a shift shared by all classes. Its Hessian applies only to each class's
        deviation from that shift, so the shift is solved for as well, using the Schur complement.
        """
        is_softmax = self.problem.loss.__name__ == softmax_loss.__name__
        step, width = np.zeros_like(rhs), rhs.shape[1]
        schur_matrix = 1e-10 * np.eye(width)
        schur_rhs = np.zeros(width)
        couplings = []
        for k, (hessian, mask) in enumerate(zip(self.curvature, free_mask)):
            free_rows = hessian[mask]
            system = free_rows[:, mask] + np.diag(ridge[k, mask])
            class_rhs = (
                np.column_stack([rhs[k, mask], free_rows])
                if is_softmax
                else rhs[k, mask, None]
            )
            solution = np.linalg.solve(system, class_rhs)
            step[k, mask] = solution[:, 0]
            if is_softmax:
                couplings.append(solution[:, 1:])
                schur_matrix += hessian - free_rows.T @ solution[:, 1:]
                schur_rhs += free_rows.T @ solution[:, 0]
        if is_softmax:
            step[free_mask] += np.vstack(couplings) @ np.linalg.solve(
                schur_matrix, schur_rhs
            )
        return step


def _expand_upper_triangle(upper: np.ndarray, n_classes: int, width: int) -> np.ndarray:
    i, j = np.triu_indices(width)
    packed_index = np.empty((width, width), int)
    packed_index[i, j] = packed_index[j, i] = np.arange(len(i))
    return upper.reshape(n_classes, -1).take(packed_index, axis=1)


def minimise(
    spark: SparkSession,
    blocks: Blocks,
    designs: DesignFn,
    problems: Sequence[Problem],
    tolerance: float,
) -> list[np.ndarray]:
    """Solve all problems and return the fitted weights for each.

    A problem has converged once the relative decrease in its objective is below ``tolerance`` for
    two consecutive steps.
    """
    hessian_bytes = sum(
        4 * problem.start.size * problem.n_dense for problem in problems
    )
    n_lanes = max(
        get_lane_count(blocks.rdd), math.ceil(hessian_bytes / _HESSIAN_BYTES_PER_TASK)
    )
    ids_by_design = sorted(range(len(problems)), key=lambda i: problems[i].design)
    requests, solutions = {
        i: (i, problems[i].start[None], True) for i in ids_by_design
    }, {}
    worker = _NewtonWorker(designs, problems, tolerance)
    with Passes(spark, blocks.rdd, worker, min(n_lanes, len(problems))) as runner:
        while requests:
            lanes = np.array_split(list(requests), runner.n_lanes)
            results = runner.reduce(
                [{i: requests[i] for i in lane.tolist()} for lane in lanes], carry=True
            )
            solutions |= {i: weights for i, (weights, _) in results.items()}
            requests = {i: results[i][1] for i in requests if results[i][1]}
    return [solutions[i] for i in range(len(problems))]


@dataclass(frozen=True)
class _NewtonWorker:
    """Executor-side solver logic. Each request is a tuple of (problem index, candidates, with_hessian)."""

    designs: DesignFn
    problems: Sequence[Problem]
    tolerance: float

    def count(
        self, requests: LaneRequests, block: Block, state: dict
    ) -> Iterator[tuple[int, np.ndarray]]:
        for design, group in groupby(
            requests.values(), lambda request: self.problems[request[0]].design
        ):
            train, group = self.designs(design, block), list(group)
            if any(with_hessian for *_, with_hessian in group):
                train = _rotate_block(train)
            for i, candidates, with_hessian in group:
                yield i, _evaluate_block(
                    train, self.problems[i].loss, candidates, with_hessian
                )

    def merge(self, partials: list[np.ndarray]) -> np.ndarray:
        return sum(partials)

    def choose(
        self, order: tuple, partials: list[np.ndarray], carried_state: dict | None
    ) -> tuple[tuple, dict]:
        """Run one solver step and return ((current weights, next request or None), solver state)."""
        solver = _SolverState(self.problems[order[0]], self.tolerance)
        vars(solver).update(carried_state or {})
        solver.advance(self.merge(partials))
        if solver.finished:
            return (solver.weights, None), {}
        state = {
            name: value for name, value in vars(solver).items() if name != "problem"
        }
        return (
            solver.weights,
            (order[0], solver.candidates, solver.wants_curvature),
        ), state
