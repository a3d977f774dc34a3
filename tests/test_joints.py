"""Check that joint histograms over column groups reproduce the per-column histograms."""

from dataclasses import replace

import numpy as np
import pytest

from stopwise.models.joints import JointColumnGroups
from tests.boosting_support import make_synthetic_fold, reference_histogram


@pytest.mark.parametrize("most_cells", [0, 12, 255, 1024])
@pytest.mark.parametrize("sizes", [[1], [255], [256], [3, 1, 300, 4, 17, 5, 2]])
def test_joint_cell_sums_marginalize_to_per_slot_sums(sizes, most_cells):
    rng = np.random.default_rng(0)
    groups = JointColumnGroups(sizes, most_cells)
    values = rng.integers(sizes, size=(500, len(sizes))).T
    weights = rng.integers(99, size=500)
    cell_sums = np.bincount(
        groups.cells(values).ravel(), weights.repeat(len(groups)), groups.n_cells
    )
    expected = [
        np.bincount(column, weights, size) for column, size in zip(values, sizes)
    ]
    assert np.array_equal(groups.per_slot(cell_sums), np.concatenate(expected))
    assert np.diff(groups.starts).max() <= max(most_cells, *sizes)


@pytest.mark.parametrize("subsample", [1.0, 0.6])
def test_only_small_nodes_use_per_column_accumulation(monkeypatch, subsample):
    fit, rows, log_p = make_synthetic_fold(30_000)
    fit, seen_nodes, original_add_by_slot = (
        replace(fit, subsample=subsample),
        set(),
        rows._add_by_slot,
    )

    def spy_add_by_slot(sums, node, *args):
        seen_nodes.update(node.tolist())
        original_add_by_slot(sums, node, *args)

    monkeypatch.setattr(rows, "_add_by_slot", spy_add_by_slot)
    paths = np.array([[2, 1, 125], [0, 0, 124], [1, 40, 127], [2, 2, 122], [1, 0, 1]])
    expected = [reference_histogram(fit, rows, log_p, path) for path in paths]
    assert np.array_equal(rows.histograms(fit, 1, log_p, paths), expected)
    assert seen_nodes == {1, 3}
