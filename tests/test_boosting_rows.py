"""Tests that a boosting pass finds a node's rows without scanning the block for every split."""

import numpy as np
import pytest

from stopwise.models import boosting_trees
from tests.model_support import MODELS


@pytest.mark.parametrize("size", [1, 2, 7, 64, 255, 256, 300])
def test_threshold_bitmaps_match_direct_comparison(size):
    values = np.random.default_rng(size).integers(size, size=1001).astype(np.uint16)
    bits = np.unpackbits(
        boosting_trees._build_threshold_bitmaps(values, size).view(np.uint8), axis=1
    )
    assert np.array_equal(bits[:, :1001], values < np.arange(size + 1)[:, None])


def test_single_fit_reads_cached_slots_without_copying(train):
    learner = MODELS["boosting"][0]
    with learner._prepared([learner.whole(train)]) as (_, binned_rows, _):
        block = binned_rows.blocks.rdd.first()
    assert binned_rows.views[0](block) is block["bins"]
