"""Check that the optimizations in a kernel SVM pass match the direct computation."""

import numpy as np
import pytest

from stopwise.models import linear, newton
from stopwise.models.blocks import select_rows


def test_rotating_weights_and_gradients_matches_rotating_each_row():
    rng = np.random.default_rng(0)
    rows = {
        "numbers": rng.normal(size=(200, 2)),
        "positions": rng.integers(-1, 2, size=(200, 1)),
    }
    builder = linear.DesignMatrixBuilder(np.full(2, 0.3), np.full(2, 0.5)).with_kernel(
        0.2, select_rows(rows, slice(20))
    )
    block = builder.expand(rows) | {"label": rng.integers(3, size=200)}
    x = builder(rows)
    assert block["dense"] @ block["rotation"] == pytest.approx(x, abs=1e-9)

    candidates = rng.normal(size=(5, 3, x.shape[1]))
    is_class = block["label"] == np.arange(3)[:, None]
    losses, gradients, _ = newton.squared_hinge_loss(candidates @ x.T, is_class)
    actual = newton._evaluate_block(block, newton.squared_hinge_loss, candidates, False)
    assert actual == pytest.approx(np.append(losses, gradients @ x))


def test_incremental_hessian_update_reads_only_rows_with_changed_curvature():
    x = np.random.default_rng(0).normal(size=(100, 4))
    block = {"dense": x.copy()}
    curvatures = 2.0 * (np.arange(100) % 2 == [[0], [1]])
    newton._compute_hessians(block, curvatures.copy())
    curvatures[:, :6], block["dense"][6:] = 2 - curvatures[:, :6], np.nan
    expected = [((x.T * curvature) @ x)[np.triu_indices(4)] for curvature in curvatures]
    assert np.array(newton._compute_hessians(block, curvatures)) == pytest.approx(
        np.array(expected)
    )
