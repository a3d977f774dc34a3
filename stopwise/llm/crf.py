"""Linear-chain conditional random field (CRF) that tags words as inside or outside a span.

The score of a tag sequence is the sum of the hashed feature weights of each inside word, plus a
transition weight for each adjacent pair of inside words. With two tags, one weight covers the
whole transition matrix, because the other three entries are absorbed into the bias.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.llm import ragged, vector_sums
from stopwise.llm.words import Words
from stopwise.session import cached

FEATURE_BITS = 18
PREFIX_BYTES = (3, 4, 5, 6, 7)
SUFFIX_BYTES = (4,)
# A model is a single vector: the feature weights, followed by the bias and the transition weight.
N_WEIGHTS = (1 << FEATURE_BITS) + 2
BIAS, TRANSITION = -2, -1

_N_SUMS = 1 + 2 * N_WEIGHTS
_MAX_TASKS = 16
_LANE_WORDS = 64
_WORDS_PER_BATCH = 1 << 17
_MAX_SCORE = 40.0


def features(words: Words) -> list[np.ndarray]:
    """Return each word's hashed feature index per template: whole word, prefixes and suffixes."""
    lengths = words.ends - words.starts
    leading_bytes = words.load(words.starts, lengths)
    values = [
        words.hashes(),
        *(leading_bytes & ((1 << 8 * n) - 1) for n in PREFIX_BYTES),
    ]
    for n in SUFFIX_BYTES:
        values.append(
            words.load(words.ends - np.minimum(lengths, n), np.minimum(lengths, n))
        )
    multipliers = ragged.mix64(np.arange(1, len(values) + 1, dtype=np.uint64)) | 1
    return [
        (value * multiplier >> (64 - FEATURE_BITS)).view(np.int64)
        for value, multiplier in zip(values, multipliers, strict=True)
    ]


class Lattice:
    """Forward-backward inference over a batch of texts. Messages are inside-to-outside odds."""

    def __init__(self, words: Words, weights: np.ndarray):
        self.features = features(words)
        scores = sum(weights.take(indices) for indices in self.features) + weights[BIAS]
        self.scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        self.follows = ~words.opens_text()
        self._odds = np.exp(self.scores)
        self._coupling = np.where(self.follows, np.exp(weights[TRANSITION]), 1.0)
        self._forward = _forward_messages(self._odds, self._coupling[:-1])
        self._backward = _forward_messages(self._odds[::-1], self._coupling[:0:-1])[
            ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return the probability that each word is inside a span."""
        product = self._forward * self._backward
        return product / (product + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both words are inside, for each adjacent pair in a text."""
        left = self._forward[:-1]
        right = self._backward[1:]
        joint = self._coupling[1:-1] * left * right
        return (joint / (1 + left + right + joint))[self.follows[1:-1]]

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()


def _forward_messages(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute each word's odds of being inside, given the words up to and including it.

    The words are split into fixed-length lanes for a vectorised scan, run for both tags that can
    precede a lane. A sequential pass over the lanes' final states then determines how to weight
    the two cases, so the result is exact.
    """
    n = len(odds)
    padding = (0, -len(odds) % _LANE_WORDS)
    odds, coupling = (
        np.pad(values, padding, constant_values=1).reshape(-1, _LANE_WORDS).T.copy()
        for values in (odds, coupling)
    )
    outside, inside = np.empty((2, _LANE_WORDS, 2, odds.shape[1]))
    prev_outside, prev_inside = np.eye(2)[:, :, None]
    for step in range(_LANE_WORDS):
        total = prev_outside + prev_inside
        scale = 1 / total[0]
        inside[step] = (prev_outside + coupling[step] * prev_inside) * (
            odds[step] * scale
        )
        outside[step] = total * scale
        prev_outside = outside[step]
        prev_inside = inside[step]

    boundary_odds = [0.0]
    for a, b, c, d in zip(*inside[-1].tolist(), *outside[-1].tolist(), strict=True):
        boundary_odds.append((a + b * boundary_odds[-1]) / (c + d * boundary_odds[-1]))
    incoming = np.array(boundary_odds[:-1])
    messages = (inside[:, 0] + incoming * inside[:, 1]) / (
        outside[:, 0] + incoming * outside[:, 1]
    )
    return messages.T.ravel()[:n]


def compute_derivatives(
    words: Words, tags: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the tags' negative log-likelihood, gradient and diagonal curvature as one vector."""
    lattice = Lattice(words, weights)
    marginals = lattice.marginals()
    pairs = lattice.pair_marginals()
    tagged_pairs = np.count_nonzero(tags[1:] & tags[:-1] & lattice.follows[1:-1])
    loss = (
        lattice.log_partition()
        - lattice.scores[tags].sum()
        - weights[TRANSITION] * tagged_pairs
    )

    sums = np.zeros((2, N_WEIGHTS))
    for total, values in zip(
        sums, (marginals - tags, marginals * (1 - marginals)), strict=True
    ):
        for indices in lattice.features:
            np.add.at(total, indices, values)
        total[BIAS] = values.sum()
    sums[:, TRANSITION] = pairs.sum() - tagged_pairs, (pairs * (1 - pairs)).sum()
    return np.append(loss, sums)


def fit(train_df: DataFrame, penalty: float = 0.3, max_passes: int = 20) -> np.ndarray:
    """Train the CRF weights on rows of ``tokens`` and boolean ``tags`` arrays of equal length.

    Each pass sums the derivatives of all rows in at most 16 tasks and collects only the total.
    Rows with a null array or mismatched lengths are ignored, and a null tag is treated as outside.
    """
    sc = train_df.sparkSession.sparkContext
    valid_df = train_df.select("tokens", "tags").filter("size(tokens) = size(tags)")
    centre = np.zeros(N_WEIGHTS)
    centre[BIAS] = -6.0

    with cached(valid_df.repartition(min(sc.defaultParallelism, _MAX_TASKS))) as df:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            weights_bc = sc.broadcast(weights)
            sums = vector_sums.total(
                df,
                lambda batches: _sum_derivatives(batches, weights_bc.value),
                _N_SUMS,
                np.float64,
            )
            weights_bc.destroy()
            gradient, curvature = sums[1:].reshape(2, -1)
            return sums[0], gradient, curvature

        return minimise(objective, centre, penalty, max_passes)


def _sum_derivatives(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> np.ndarray:
    sums = np.zeros(_N_SUMS)
    for batch in batches:
        lengths = np.diff(ragged.from_lists(batch["tags"])[0])
        for row_slice in ragged.bounded_slices(lengths, _WORDS_PER_BATCH):
            tags = (
                batch["tags"][row_slice]
                .flatten()
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            sums += compute_derivatives(
                Words.from_lists(batch["tokens"][row_slice]), tags, weights
            )
    return sums


def minimise(
    loss_fn: Callable, centre: np.ndarray, penalty: float, max_passes: int
) -> np.ndarray:
    """Minimise a loss with L2 regularisation towards ``centre``, using L-BFGS.

    ``loss_fn`` returns the loss, its gradient and its diagonal curvature. Each step is
    preconditioned with that curvature, because word frequencies vary widely.
    """

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        # Unlike a matrix product, einsum starts no threads that would compete with Spark's.
        return np.einsum("i,i", a, b)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (value, grad, hess_diag), delta = loss_fn(weights), weights - centre
        return (
            value + penalty * dot(delta, delta) / 2,
            grad + penalty * delta,
            hess_diag + penalty,
        )

    x, (loss, gradient, curvature) = centre, objective(centre)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    step_size = 1.0
    for _ in range(max_passes - 1):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(dot(s, direction) / dot(s, y))
            direction = direction - alphas[-1] * y
        # Adding the gradient keeps rare features, whose curvature starts near 0, from overshooting.
        scale = 1 / (curvature + np.abs(gradient))
        if history:
            s, y = history[-1]
            scale *= dot(s, y) / dot(y, scale * y)
        direction = direction * scale
        for s, y in history:
            direction += (alphas.pop() - dot(y, direction) / dot(s, y)) * s

        step = step_size * direction / max(1.0, np.abs(direction).max() / 2)
        if -dot(gradient, step) <= 1e-3 * loss:
            break
        new_loss, new_gradient, new_curvature = objective(x + step)
        if new_loss > loss + 1e-4 * dot(gradient, step):
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        x, step_size = x + step, 1.0
        loss = new_loss
        gradient = new_gradient
        curvature = new_curvature
    return x
