"""Tests for class-weighted root node histograms."""

from dataclasses import replace

import numpy as np
import pytest

from tests.boosting_support import make_synthetic_fold, reference_histogram


@pytest.mark.parametrize("subsample", [1.0, 0.6])
@pytest.mark.parametrize("n_rows", [1, 50, 30_000])
def test_weighted_root_histograms_are_exact_without_sorting_by_slot(n_rows, subsample):
    fit, fold_block, log_p = make_synthetic_fold(n_rows)
    fit = replace(fit, subsample=subsample)
    expected = np.array(
        [reference_histogram(fit, fold_block, log_p, [label]) for label in range(3)]
    )
    expected[:, fit.unlisted[1:]] = 0
    assert np.array_equal(fold_block.root_histograms(fit, 1, log_p), expected)
    assert "_by_slot" not in vars(fold_block)
