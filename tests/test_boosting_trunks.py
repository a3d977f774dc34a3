"""Tests for routing rows in bulk through the large nodes of a deep tree."""

import numpy as np
import pytest

from stopwise.models.boosting_splits import NODE_DTYPE
from stopwise.models.slots import TreeRouter
from tests.boosting_support import make_synthetic_fold


def make_random_trees(layout, n_splits):
    """Build three trees by applying random splits to random leaves, favouring older leaves."""
    rng = np.random.default_rng(2)
    nodes = np.zeros(3 + 2 * n_splits, NODE_DTYPE)
    nodes["left"], nodes["value"] = -1, rng.normal(size=len(nodes))
    nodes["split"], leaves = rng.integers(len(layout.low), size=len(nodes)), [0, 1, 2]
    for left in range(3, len(nodes), 2):
        nodes["left"][leaves.pop(rng.integers(min(len(leaves), 40)))] = left
        leaves += [left, left + 1]
    return nodes


@pytest.mark.parametrize("n_splits", [0, 5, 400])
@pytest.mark.parametrize("n_rows", [1, 65, 30_001])
def test_after_round_applies_leaf_values_to_every_row(n_rows, n_splits):
    fit, fold_block, log_p = make_synthetic_fold(n_rows)
    nodes = make_random_trees(fit.layout, n_splits)
    leaves = TreeRouter(fit.layout, nodes).leaves(fold_block.slots, 3)
    margins = log_p + nodes["value"][leaves]
    state = fold_block.after_round({"log_p": log_p}, nodes, True)
    assert np.allclose(
        state["log_p"], margins - np.log(np.exp(margins).sum(axis=0)), atol=1e-5, rtol=0
    )
    expected_weights = np.bincount(
        leaves.ravel(), np.tile(fold_block.weight, 3), len(nodes)
    )
    assert np.array_equal(state["leaf_weights"], expected_weights)


def test_bulk_routing_reduces_per_row_steps(monkeypatch):
    fit, fold_block, log_p = make_synthetic_fold(100_000)
    nodes = make_random_trees(fit.layout, 400)
    row_counts = []
    step = TreeRouter.step

    def spy_step(router, slots, offsets, node_ids):
        row_counts.append(len(node_ids))
        return step(router, slots, offsets, node_ids)

    monkeypatch.setattr(TreeRouter, "step", spy_step)
    TreeRouter(fit.layout, nodes).leaves(fold_block.slots, 3)
    full_traversal_steps = sum(row_counts)
    row_counts.clear()
    fold_block.after_round({"log_p": log_p}, nodes, False)
    assert sum(row_counts) < full_traversal_steps / 3
