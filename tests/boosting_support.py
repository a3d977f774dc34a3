"""Synthetic binned data and brute-force reference histograms for the boosting tests."""

import numpy as np

from stopwise.models.boosting_trees import FitConfig, FoldBlock, _compute_gradients
from stopwise.models.slots import SlotLayout, SlotView


def make_synthetic_fold(n_rows, class_weights=(0.5, 1.0, 40.0)):
    """Return a fit config, a block with one of five folds held out, and per-row log probabilities."""
    rng = np.random.default_rng(0)
    layout = SlotLayout(
        [range(30), range(5), range(2)], [True, False, True], [3, 1, 6, 2]
    )
    bins = rng.integers(
        layout.starts[:-1], layout.starts[1:], (n_rows, layout.n_columns)
    )
    block = {
        "bins": bins.astype(layout.slot_type),
        "fold": np.arange(n_rows) % 5,
        "label": rng.integers(3, size=n_rows),
        "draw": rng.integers(-(2**63), 2**63, n_rows),
    }
    slot_counts = np.bincount(bins.ravel(), minlength=layout.n_slots)
    config = FitConfig.of(
        SlotView(0, layout),
        slot_counts,
        np.array(class_weights),
        [n_rows // 3] * 3,
        seed=1,
    )
    return (
        config,
        FoldBlock(config, block),
        np.log(rng.dirichlet([1] * 3, n_rows).T).astype("f4", "C"),
    )


def training_mask_for_path(block, branches):
    """Return a boolean mask of the training rows that follow all of the given tree branches."""
    layout, mask = block.layout, block.trained.copy()
    for split, goes_right in (divmod(branch, 2) for branch in branches):
        slots = block.slots[:, layout.column[split]]
        mask &= (
            (layout.low[split] <= slots) & (slots < layout.high[split])
        ) != goes_right
    return mask


def reference_histogram(config, block, log_probs, path):
    """Compute a node's gradient and Hessian histogram by brute force for the first boosting round."""
    label = path[0]
    histogram = np.zeros(config.layout.n_slots, complex)
    indices = np.flatnonzero(
        training_mask_for_path(block, path[1:])
        & block._drawn(config, 1, label, slice(None))
    )
    grad, hess = _compute_gradients(
        log_probs[label, indices], block.label[indices] == label, block.weight[indices]
    )
    for slots in block.slots[indices].T:
        histogram += np.bincount(slots, grad, len(histogram)) + 1j * np.bincount(
            slots, hess, len(histogram)
        )
    return histogram
