"""Tests that trials sharing cached splits produce the same trees as independent trials."""

import numpy as np
from pyspark.sql import functions as F

from stopwise.models import gini, tree
from tests.model_support import MODELS, record_passes

TRIALS = [
    {"cp": 0.03, "max_depth": 3, "minbucket": 4, "minsplit": 12},
    {"cp": 0.004, "max_depth": 4, "minbucket": 40, "minsplit": 10},
    {"cp": 0.001, "max_depth": 7, "minbucket": 1, "minsplit": 2},
    {"cp": 0.001, "max_depth": 6, "minbucket": 6, "minsplit": 20},
]


def test_cached_splits_match_independent_trials_and_are_not_recomputed(
    train, monkeypatch
):
    column_exprs = {
        "y": F.expr("IF(pmod(hash(id), 5) = 0, 'left', y)"),
        "fold": F.expr("int(id % 2)"),
    }
    learner = MODELS["tree"][0]
    folds = learner.folds(train.withColumns(column_exprs))
    split_caches = {fold.number: tree._SplitCache() for fold in folds}
    with learner._prepared(folds) as (_, rows):
        specs = {
            (f, i): gini.TreeGroupSpec(f, np.ones(3), **s)
            for f in split_caches
            for i, s in enumerate(TRIALS)
        }
        unpruned_trees = dict(zip(specs, gini.grow_trees(rows, list(specs.values()))))
        recorded_passes = record_passes(monkeypatch)
        for start, stop in ((0, 2), (2, 4), (0, 4)):
            recorded_passes.clear()
            for (fold, i), nodes in learner._grow(
                rows, folds, TRIALS[start:stop], split_caches
            ).items():
                assert (
                    nodes.tolist()
                    == tree.prune_tree(
                        unpruned_trees[fold, start + i], TRIALS[start + i]["cp"]
                    ).tolist()
                )
    assert not recorded_passes
