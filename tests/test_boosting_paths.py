"""Tests for node membership in deep trees, where many node paths share a prefix."""

from itertools import product

import numpy as np
import pytest

from tests.boosting_support import make_synthetic_fold, training_mask_for_path


@pytest.mark.parametrize("depth", [1, 4])
@pytest.mark.parametrize("n_rows", [1, 65, 20_000])
def test_node_membership_handles_unordered_and_duplicate_paths(n_rows, depth):
    _, fold_block, _ = make_synthetic_fold(n_rows)
    paths = np.random.default_rng(1).choice([20, 21, 70, 127, 140, 141], (300, depth))
    node_ids, row_indices = fold_block._members(paths)
    assert np.count_nonzero(np.diff(node_ids, prepend=-1)) == len(np.unique(node_ids))
    for node_id, path in enumerate(paths):
        assert np.array_equal(
            row_indices[node_ids == node_id],
            np.flatnonzero(training_mask_for_path(fold_block, path)),
        )


def test_shared_path_prefixes_are_evaluated_once():
    _, fold_block, _ = make_synthetic_fold(100)
    paths = np.array(
        list(product(*([2 * split, 2 * split + 1] for split in range(10))))
    )
    assert len(list(fold_block._steps(paths))) == 2 * len(paths) - 2
