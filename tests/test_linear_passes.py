import tracemalloc

import numpy as np
import pytest

from stopwise.models import linear, newton


def test_design_matrix_has_intercept_numeric_features_and_scaled_indicators():
    builder = linear.DesignMatrixBuilder(
        np.array([0.5, 0.0]), np.array([0.25, 1.0]), n_sparse=1
    )
    block = {
        "numbers": np.array([[7.0], [8.0]]),
        "positions": np.array([[0, 2], [-1, 1]]),
    }
    assert builder(block).tolist() == [[1, 7, 2, 0], [1, 8, -2, 1]]


@pytest.mark.parametrize("loss", [newton.softmax_loss, newton.squared_hinge_loss])
def test_evaluate_block_holds_temporaries_for_one_candidate_at_a_time(loss):
    rng, n_rows = np.random.default_rng(0), 5000
    x = rng.normal(size=(n_rows, 4))
    candidates = rng.normal(size=(5, 12, 4))
    block = {
        "dense": x,
        "sparse": np.zeros((n_rows, 0), int),
        "label": rng.integers(12, size=n_rows),
    }
    tracemalloc.start()
    actual = newton._evaluate_block(block, loss, candidates, True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    losses, gradients, _ = loss(
        candidates @ x.T, block["label"] == np.arange(12)[:, None]
    )
    assert actual[: 5 + candidates.size] == pytest.approx(
        np.append(losses, gradients @ x)
    )
    assert peak_bytes < 3 * gradients.nbytes
