import numpy as np

from stopwise.models import forest
from stopwise.models.slots import SlotLayout, TreeRouter


def test_counts_votes_for_all_forest_sizes_in_one_traversal(monkeypatch):
    nodes = {
        "left": np.array([1, -1, 3, -1, -1]),
        "split": np.array([0, 0, 1, 0, 0]),
        "n_rows": np.array([9, 5, 4, 3, 1]),
        "answer": np.array([0, 0, 1, 1, 2]),
    }
    calls, original_leaves = [], TreeRouter.leaves
    monkeypatch.setattr(
        TreeRouter, "leaves", lambda *args: calls.append(1) or original_leaves(*args)
    )
    layout = SlotLayout([[1.0, 2.0]], [False], [])
    sizes = [(1, 2), (1, 5), (1, 10)]
    votes = forest._count_votes(
        layout, nodes, np.array([[1], [2], [3]], np.uint8), 3, {*sizes, (0, 2)}
    )
    assert [votes[size].argmax(axis=1).tolist() for size in sizes] == [
        [0, 1, 2],
        [0, 1, 1],
        [0, 0, 0],
    ]
    assert len(calls) == 1 and not votes[0, 2].any()
