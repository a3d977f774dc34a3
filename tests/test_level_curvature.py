"""Check that Hessians accumulated per categorical level match those of the full design matrix."""

import numpy as np
import pytest

from stopwise.models import linear, newton


@pytest.mark.parametrize("n_rows", [0, 3, 2500])
@pytest.mark.parametrize("widths", [[], [6, 2, 4]])
def test_hessians_by_level_match_weighted_gram_matrix(n_rows, widths):
    rng = np.random.default_rng(0)
    widths = np.array(widths, int)
    level_indices = rng.integers(-1, widths, size=(n_rows, len(widths)))
    positions = np.where(
        level_indices < 0, -1, level_indices + np.cumsum(widths) - widths
    )
    n_dense = min(10, widths.sum())
    builder = linear.DesignMatrixBuilder(
        np.zeros(n_dense), np.ones(n_dense), widths.sum() - n_dense
    )
    block = builder.expand(
        {"numbers": rng.normal(size=(n_rows, 2)), "positions": positions}
    )
    x = block["dense"]
    curvatures = rng.random((3, n_rows))
    expected = [
        ((x.T * curvature) @ x)[np.triu_indices(x.shape[1])] for curvature in curvatures
    ]
    assert np.array(
        newton._compute_hessians_by_level(block, curvatures)
    ) == pytest.approx(np.array(expected))
