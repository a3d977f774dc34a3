"""Tests that a single fit precomputes its row layout once instead of on every pass."""

from dataclasses import replace

import numpy as np
import pytest

from stopwise.models import boosting_runs, boosting_trees
from stopwise.models.boosting_trees import FoldBlock
from tests.boosting_support import make_synthetic_fold, reference_histogram
from tests.model_support import MODELS


@pytest.mark.parametrize("weights", [(1.0, 1.0, 1.0), (0.5, 1.0, 40.0)])
@pytest.mark.parametrize("n_rows", [1, 65, 30_000])
def test_precomputed_layout_is_reused_and_gives_same_histograms(
    monkeypatch, n_rows, weights
):
    fit, fold_block, log_p = make_synthetic_fold(n_rows, weights)
    fit, expected_roots = replace(fit, subsample=0.6), fold_block.root_histograms(
        fit, 1, log_p
    )
    block = {
        "bins": fold_block.slots,
        "fold": 1 * fold_block.trained,
        "label": fold_block.label,
        "draw": fold_block.draw,
    }
    precomputed = FoldBlock(fit, FoldBlock.laid_out(fit, block))

    monkeypatch.delattr(boosting_trees, "_lacking")
    monkeypatch.delattr(FoldBlock, "_columns")
    paths = np.array(
        [[2, 1, 125], [0, 0, 124], [1, 40, 127], [2, 2, 122], [1, 141, 70]]
    )
    expected = [reference_histogram(fit, fold_block, log_p, path) for path in paths]
    assert np.array_equal(precomputed.histograms(fit, 1, log_p, paths), expected)
    assert np.array_equal(
        precomputed.root_histograms(replace(fit, subsample=1.0), 1, log_p),
        expected_roots,
    )
    assert np.array_equal(precomputed.slots, fold_block.slots)


def test_single_fit_caches_precomputed_layout_instead_of_bins(train, monkeypatch):
    cached_rdds = []
    original_init = boosting_runs.Booster.__init__

    def spy_init(booster, binned_rows, *args, **kwargs):
        cached_rdds.append(binned_rows.blocks.rdd)
        assert binned_rows.blocks.rdd.is_cached
        assert binned_rows.blocks.rdd.first().keys() == {
            "values",
            "cells",
            "lacks",
            "fold",
            "label",
            "draw",
        }
        original_init(booster, binned_rows, *args, **kwargs)

    monkeypatch.setattr(boosting_runs.Booster, "__init__", spy_init)
    MODELS["boosting"][0].fit(train, {"max_depth": 2, "rounds": 1})
    assert [rdd.is_cached for rdd in cached_rdds] == [False]
