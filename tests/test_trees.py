"""Tests for the decision tree and random forest classifiers."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.models import ensemble, forest, gini, tree
from stopwise.models.blocks import Blocks
from stopwise.models.forest import RandomForest
from stopwise.models.tree import DecisionTree
from stopwise.operators.classes import ClassIndex
from stopwise.operators.level_order import fit_pca_level_encoder
from stopwise.operators.sampling import compute_class_sampling_rates
from stopwise.sources import workspace
from tests.model_support import (
    PASSTHROUGH_COLUMNS,
    MODELS,
    TASK,
    split_purities,
    record_passes,
    split_matrix,
)
from tests.support import assert_rows_equal, index_by_key, settings


@pytest.fixture(scope="module")
def noisy(train):
    return train.withColumn("y", F.expr("IF(pmod(hash(id), 9) = 0, 'left', y)"))


def assert_splits_are_optimal(nodes, root, weights, goes_left, minbucket=1, minsplit=2):
    """Assert that every split maximizes Gini gain and that no leaf can be split further.

    ``weights`` is a rows-by-classes matrix with each row's weight in the column of its class.
    """
    stack = [(root, weights.any(axis=1))]
    while stack:
        node_id, row_mask = stack.pop()
        node_weights = weights[row_mask]
        left_masks = goes_left[row_mask]
        totals = node_weights.sum(axis=0)
        left = nodes["left"][node_id]
        split = nodes["split"][node_id]
        assert nodes["n_rows"][node_id] == len(node_weights)
        assert totals[nodes["answer"][node_id]] == pytest.approx(totals.max())
        allowed = (
            np.minimum(left_masks.sum(axis=0), (~left_masks).sum(axis=0)) >= minbucket
        )
        gains = (
            split_purities(node_weights, left_masks) - totals @ totals / totals.sum()
        ) * allowed
        if left < 0:
            assert len(node_weights) < minsplit or gains.max() < 1e-6
            continue
        assert len(node_weights) >= minsplit and gains[split] > 0
        assert [gains[split], nodes["decrease"][node_id]] == pytest.approx(
            [gains.max()] * 2, abs=1e-6
        )
        stack += [
            (left, row_mask & goes_left[:, split]),
            (left + 1, row_mask & ~goes_left[:, split]),
        ]


def test_cp_early_stopping_matches_pruning_the_full_tree(noisy):
    learner = MODELS["tree"][0]
    limits = {"minbucket": 2, "minsplit": 5}
    folds = [learner.whole(noisy)]
    with learner._prepared(folds) as ([recipe], blocks):
        [full_tree] = gini.grow_trees(
            blocks, [gini.TreeGroupSpec(0, np.ones(3), **limits)]
        )
        cp_values = (0.002, 0.005, 0.02, 0.2)
        pruned = learner._grow(blocks, folds, [limits | {"cp": cp} for cp in cp_values])
    model = tree.TreeModel(recipe, folds[0].classes, blocks.views[0].layout, full_tree)
    block, goes_left = split_matrix(learner, model, model.layout, noisy)
    assert_splits_are_optimal(
        full_tree, 0, np.eye(3)[block["label"]], goes_left, **limits
    )

    def min_cost(node_id, penalty):
        left = full_tree["left"][node_id]
        errors = full_tree["errors"][node_id]
        split_cost = (
            np.inf
            if left < 0
            else penalty + min_cost(left, penalty) + min_cost(left + 1, penalty)
        )
        return min(errors, split_cost)

    for cp, nodes in zip(cp_values, pruned.values()):
        assert nodes.tolist() == tree.prune_tree(full_tree, cp).tolist()
        penalty, is_leaf = cp * full_tree["errors"][0], nodes["left"] < 0
        cost = nodes["errors"][is_leaf].sum() + penalty * (~is_leaf).sum()
        assert cost == pytest.approx(min_cost(0, penalty))
    assert len(full_tree) > len(pruned[0, 0]) > len(pruned[0, 2]) > 1


def test_cp_bounds_splits_collected_per_level_on_large_input(spark, monkeypatch):
    df = spark.range(0, 3_000_000, numPartitions=8).selectExpr(
        "id", *(f"double(pmod(hash(id, '{name}'), 100)) AS {name}" for name in "abc")
    )
    df = df.withColumn("y", F.expr("string((a < 50) = (pmod(hash(id), 10) < 8))"))
    passes = record_passes(monkeypatch)
    model = DecisionTree("y", "id", [*"abc"]).fit(
        df, {"cp": 0.05, "max_depth": 12, "minbucket": 1}
    )
    splits_per_level = [
        sum(len(split) for split, *_ in results.values()) for results in passes
    ]
    assert 2 < max(splits_per_level) < 1 / 0.05
    assert len(model.nodes) == 3 and model.nodes["n_rows"][0] == 3_000_000


def test_pruned_tree_respects_size_limits_and_reports_leaf_row_counts(train):
    learner = MODELS["tree"][0]

    def count_rows_per_leaf(**overrides):
        model = learner.fit(
            train, {"cp": 0.0001, "max_depth": 20, "minbucket": 5} | overrides
        )
        return (
            model.predict(train, PASSTHROUGH_COLUMNS)
            .groupBy("leaf_id", "leaf_rows", "predicted")
            .count()
        )

    leaves = index_by_key(count_rows_per_leaf(), "leaf_id").values()
    assert all(row["count"] == row.leaf_rows >= 5 for row in leaves)
    assert (
        len(leaves)
        > count_rows_per_leaf(cp=0.15).count()
        > count_rows_per_leaf(minsplit=600).count()
        == 2
    )
    assert count_rows_per_leaf(cp=0.9).count() == 1


def test_minbucket_is_enforced_exactly_on_large_input(spark):
    df = spark.range(300_000).selectExpr(
        "id", "string(id < 3) AS y", "double(id >= 3) AS x"
    )
    learner = DecisionTree("y", "id", ["x"])
    limits = {"cp": 0.0001, "max_depth": 2}
    assert learner.fit(df, limits | {"minbucket": 3}).nodes["n_rows"].min() == 3
    assert len(learner.fit(df, limits | {"minbucket": 4}).nodes) == 1


@pytest.fixture(scope="module")
def small_forest(train):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "TREES_PER_BATCH", 5)
        patch.setattr(ensemble, "NODES_AT_ONCE", 1)
        return MODELS["forest"][0].fit(train, {"trees": 12, "mtry": 2, "min_n": 2})


def test_forest_trains_each_tree_on_a_different_sample(small_forest):
    roots = small_forest.batches.nodes.where("node = tree % 5").collect()
    assert sorted(root.tree for root in roots) == list(range(12))
    assert len({root.decrease for root in roots}) == 12
    assert np.mean([root.n_rows for root in roots]) == pytest.approx(
        0.7 * 600, rel=0.03
    )
    importances = dict(
        small_forest.importance(TASK[2])["feature", "importance"].collect()
    )
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["flat"] == importances["nothing"] == 0
    )
    assert min(importances["a"], importances["b"]) > importances["colour"] > 0


def test_weighted_forest_splits_match_brute_force_search(noisy):
    learner = MODELS["forest"][0]
    model = learner.fit(noisy, {"trees": 3, "mtry": 5, "min_n": 4})
    block, goes_left = split_matrix(learner, model, model.batches.layout, noisy)
    [nodes], weights = (
        model.batches,
        np.diag(model.classes.median_weights)[block["label"]],
    )
    for root in range(3):
        hash_multiplier = (
            np.random.default_rng([learner.seed, root]).integers(2**62) * 2 + 1
        )
        in_bag = block["draw"] * hash_multiplier / 2.0**64 + 0.5 < 0.7
        assert_splits_are_optimal(
            nodes, root, weights * in_bag[:, None], goes_left, minsplit=4
        )


def test_forest_is_independent_of_partitioning_and_arrow_batch_size(
    spark, train, small_forest, monkeypatch
):
    original_pack = Blocks.pack
    monkeypatch.setattr(forest, "TREES_PER_BATCH", 5)
    monkeypatch.setattr(Blocks, "pack", lambda df: original_pack(df.repartition(3)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        refitted = MODELS["forest"][0].fit(train, {"trees": 12, "mtry": 2, "min_n": 2})
    assert sorted(refitted.batches.nodes.collect()) == sorted(
        small_forest.batches.nodes.collect()
    )


def test_forest_prediction_is_independent_of_label_and_other_rows(
    small_forest, holdout
):
    expected = (
        small_forest.predict(holdout, PASSTHROUGH_COLUMNS)
        .where("id < 40")
        .drop("truth")
        .collect()
    )
    relabelled_df = holdout.where("id < 40").withColumn("y", F.lit("rare"))
    assert_rows_equal(
        small_forest.predict(relabelled_df, PASSTHROUGH_COLUMNS).drop("truth"), expected
    )


def test_forest_votes_match_naive_tree_traversal(small_forest, holdout):
    learner = MODELS["forest"][0]
    layout = small_forest.batches.layout
    block, goes_left = split_matrix(learner, small_forest, layout, holdout)
    param_grid = [
        {"trees": 12, "min_n": 2},
        {"trees": 7, "min_n": 60},
        {"trees": 1, "min_n": 2},
    ]

    def predict_row(row, trees, min_n):
        votes = [0, 0, 0]
        for tree_id in range(trees):
            nodes = batches[tree_id // 5]
            node_id = tree_id % 5
            while nodes["left"][node_id] >= 0 and nodes["n_rows"][node_id] >= min_n:
                node_id = nodes["left"][node_id] + (not row[nodes["split"][node_id]])
            votes[nodes["answer"][node_id]] += 1
        return votes.index(max(votes))

    batches = list(small_forest.batches)
    expected = [
        [predict_row(row, **params) for params in param_grid] for row in goes_left
    ]
    assert_rows_equal(
        small_forest.answers(holdout, ["id"], param_grid),
        zip(block["id"].tolist(), expected),
    )


def test_multi_file_ensemble_is_scored_in_one_scan_without_writes(
    spark, small_forest, train
):
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    predictions_df = small_forest.predict(train, PASSTHROUGH_COLUMNS)
    assert len(small_forest.batches.files) == 3 and len(predictions_df.collect()) == 600
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("MapInArrow") == plan.count("Scan") == 1 and "Exchange" not in plan
    )
    assert set(shared_dir.rglob("*")) <= paths_before


def test_forest_respects_max_rows_and_min_n(train):
    learner = replace(MODELS["forest"][0], max_rows=200)
    nodes_df = learner.fit(train, {"trees": 3, "mtry": 2, "min_n": 10}).batches.nodes
    smallest, largest = (
        nodes_df.where(F.col("left") >= 0).agg(F.min("n_rows"), F.max("n_rows")).first()
    )
    assert smallest >= 10 and 100 < largest < 180


def test_sampling_keeps_small_classes_and_downsamples_large_ones_to_equal_size():
    assert compute_class_sampling_rates([8, 0, 1000, 92, 5000], 500) == [
        1,
        1,
        0.2,
        1,
        0.04,
    ]
    assert compute_class_sampling_rates([8, 30], 500) == [1, 1]


def test_forest_downsampling_preserves_rare_class(spark):
    df = spark.range(0, 5_000_000, numPartitions=8).selectExpr(
        "id", "IF(id % 625000 = 7, 'rare', IF(id % 10 < 9, 'most', 'rest')) AS y"
    )
    df = df.withColumn(
        "x", F.expr("CASE y WHEN 'rare' THEN 0D WHEN 'most' THEN 1 ELSE 2 END")
    )
    model = RandomForest("y", "id", ["x"], max_rows=2000).fit(
        df, {"trees": 9, "mtry": 1, "min_n": 2}
    )
    predictions = model.predict(
        df.where("y = 'rare' OR id < 20"), PASSTHROUGH_COLUMNS
    ).collect()
    assert sum(row.truth == "rare" for row in predictions) == 8
    assert all(row.predicted == row.truth for row in predictions)
    # After weighting by inverse sampling rate, each of the three classes has a total weight
    # of 70% of the median class size.
    decrease_per_tree = model.batches.nodes.agg(F.sum("decrease")).first()[0] / 9
    assert decrease_per_tree == pytest.approx(2 * 0.7 * 500_000, rel=0.15)


@pytest.mark.parametrize("n_levels", [3, 32, 33, 600])
def test_levels_are_ordered_by_first_principal_component_of_class_proportions(
    spark, n_levels
):
    df = spark.range(6000).selectExpr(
        f"id % {n_levels} AS i", "pmod(hash(id), 100) AS luck"
    )
    df = df.selectExpr(
        "string(i) AS level", "string(int(luck < i * 37 % 90) + int(luck < 9)) y"
    )
    encoder = fit_pca_level_encoder(df, ["level"], ClassIndex.fit(df, "y"))
    encoded_pdf = encoder.transform(df).toPandas()

    counts = encoded_pdf.groupby(["level", "y"]).size().unstack(fill_value=0)
    sizes = counts.sum(axis=1).to_numpy()
    centred = counts.to_numpy() / sizes[:, None] - counts.sum().to_numpy() / 6000
    expected = centred @ np.linalg.svd(centred * np.sqrt(sizes)[:, None]).Vh[0]
    scores = encoded_pdf.groupby("level").level_te.first().to_numpy()
    assert scores == pytest.approx(expected * np.sign(expected @ scores), abs=1e-5)
