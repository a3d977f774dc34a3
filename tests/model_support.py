"""A small synthetic classification task and one learner per model type."""

import numpy as np

from stopwise.models.blocks import as_block
from stopwise.models.boosting import BoostedTrees
from stopwise.models.forest import RandomForest
from stopwise.models.linear import ElasticNet, KernelSvm
from stopwise.models.passes import Passes
from stopwise.models.tree import DecisionTree
from tests.support import accuracy_and_macro_f1

SCHEMA = (
    "id long, y string, a double, b double, colour string, flat int, nothing double"
)
TASK = ("y", "id", ["a", "b", "colour", "flat", "nothing"])
PASSTHROUGH_COLUMNS = ["id", "y AS truth"]
MODELS = {
    "forest": (RandomForest(*TASK), {"trees": 60, "mtry": 2, "min_n": 2}),
    "elastic_net": (ElasticNet(*TASK), {"penalty": 0.001, "mixture": 0.5}),
    "svm": (KernelSvm(*TASK), {"cost": 4.0, "gamma": 0.3}),
    "tree": (DecisionTree(*TASK), {"cp": 0.001, "max_depth": 8, "minbucket": 3}),
    "boosting": (BoostedTrees(*TASK), {"max_depth": 4, "rounds": 20}),
}


def make_synthetic_rows(seed, n):
    rng = np.random.default_rng(seed)
    for i in range(n):
        a = rng.normal()
        b = rng.normal()
        colour = rng.choice(["red", "green", "it's"])
        label = "rare" if a > 1.3 else "left" if b + (colour == "red") < 0 else "right"
        yield i, label, a, None if i % 41 == 0 else b, (
            None if i % 53 == 0 else colour
        ), 1, None


def scores(predictions):
    return accuracy_and_macro_f1(
        [(r.truth, r.predicted) for r in predictions.collect() if r.truth]
    )


def record_passes(monkeypatch):
    """Patch `Passes.reduce` and return a list that records the results of every pass."""
    recorded, reduce = [], Passes.reduce

    def spy_reduce(*args, **kwargs):
        results = reduce(*args, **kwargs)
        recorded.append(dict(results))
        return results

    monkeypatch.setattr(Passes, "reduce", spy_reduce)
    return recorded


def split_matrix(learner, model, layout, df):
    """Return the encoded block and a rows-by-splits mask that is true where a row goes left."""
    passthrough = [
        f"{model.classes.number_sql} AS label",
        f"{learner.draw_sql} AS draw",
        "id",
    ]
    block = as_block(model.recipe.encode(df, passthrough).toArrow().sort_by("id"))
    slots = layout.slots(block)[:, layout.column]
    return block, (layout.low <= slots) & (slots < layout.high)


def split_purities(weights, goes_left):
    """Return total weight minus weighted Gini impurity per split, given rows-by-classes weights."""
    sides = (weights.T @ side for side in (goes_left, ~goes_left))
    return sum(
        (side**2).sum(axis=0) / np.maximum(side.sum(axis=0), 1e-300) for side in sides
    )
