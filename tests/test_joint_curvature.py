"""Check that large blocks of unscaled indicators aggregate correctly without building a dense matrix."""

import tracemalloc

import numpy as np
import pytest

from stopwise.models import linear, newton
from stopwise.models.blocks import select_rows
from stopwise.models.joint_curvature import compute_joint_hessians


def make_synthetic_block(n_rows, widths, n_dense, n_classes):
    rng = np.random.default_rng(0)
    widths = np.array(widths, int)
    level_indices = rng.integers(-1, widths, size=(n_rows, len(widths)))
    # The indicator at position 1 is never set in any row.
    positions = np.where(
        level_indices < 0, -1, level_indices + np.cumsum(widths) - widths
    )
    rows = {
        "numbers": rng.normal(size=(n_rows, 2)),
        "positions": np.where(positions == 1, 0, positions),
    }
    builder = linear.DesignMatrixBuilder(
        np.zeros(n_dense), np.ones(n_dense), widths.sum() - n_dense
    )
    return builder.compact(rows) | {
        "label": rng.integers(n_classes, size=n_rows)
    }, builder(rows)


@pytest.mark.parametrize("n_classes", [1, 4, 5])
@pytest.mark.parametrize(
    "widths, n_dense", [([], 0), ([6, 2, 4], 10), ([3, 70, 2, 1, 5, 4, 9], 85)]
)
def test_large_block_aggregates_match_dense_matrix(widths, n_dense, n_classes):
    block, x = make_synthetic_block(12_000, widths, n_dense, n_classes)
    rng = np.random.default_rng(1)
    curvatures = rng.random((n_classes, len(x)))
    expected_hessians = [
        ((x.T * curvature) @ x)[np.triu_indices(x.shape[1])] for curvature in curvatures
    ]
    assert np.allclose(
        compute_joint_hessians(block, curvatures),
        expected_hessians,
        rtol=1e-11,
        atol=1e-9,
    )

    dense_block = {"dense": x, "sparse": block["sparse"], "label": block["label"]}
    candidates = rng.normal(size=(2, n_classes, 3 + sum(widths)))
    for with_hessian in (False, True):
        actual, expected = (
            newton._evaluate_block(b, newton.softmax_loss, candidates, with_hessian)
            for b in (block, dense_block)
        )
        assert np.allclose(actual, expected, rtol=1e-11, atol=1e-9)


def test_evaluating_large_block_does_not_materialize_dense_matrix():
    block, x = make_synthetic_block(50_000, [20] * 6, 120, 3)
    tracemalloc.start()
    newton._evaluate_block(
        block, newton.softmax_loss, np.zeros((5, 3, x.shape[1])), True
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < x.nbytes / 3


def test_stacked_batches_match_sum_of_individual_batches():
    (block, x), rng = make_synthetic_block(
        12_000, [6, 2, 4], 12, 3
    ), np.random.default_rng(1)
    # Large coefficients put many rows near the curvature threshold below which they are skipped.
    candidates = 4 * rng.normal(size=(1, 3, x.shape[1]))
    metadata = {"n_dense": block.pop("n_dense")}
    batches = [select_rows(block, slice(i, i + 1000)) for i in range(0, 12_000, 1000)]
    [stacked] = linear._stack_batches(1 << 30, iter(batches))
    actual, *batch_results = (
        newton._evaluate_block(batch | metadata, newton.softmax_loss, candidates, True)
        for batch in (stacked, *batches)
    )
    assert np.allclose(actual, sum(batch_results), rtol=1e-11, atol=1e-9)
