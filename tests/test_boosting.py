import math
from concurrent.futures import Future
from itertools import combinations
from pathlib import Path
from threading import Timer

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.models import (
    boosting,
    boosting_runs,
    boosting_splits,
    ensemble,
    passes,
    shapley,
)
from stopwise.models.blocks import Blocks, as_block
from stopwise.models.boosting import BoostedTrees
from stopwise.models.boosting_trees import softmax
from stopwise.operators.sampling import stratified_folds
from tests.model_support import PASSTHROUGH_COLUMNS, MODELS, TASK, record_passes
from tests.support import assert_rows_equal, table


def test_training_is_distributed_and_independent_of_partitioning(train, monkeypatch):
    params = {"max_depth": 4, "rounds": 7, "subsample": 0.8, "colsample_bytree": 0.8}
    partition_sizes, pack = [], Blocks.pack

    def fit(partition_fn):
        def spy_pack(encoded):
            blocks = pack(partition_fn(encoded))
            partition_sizes.append(
                blocks.rdd.map(lambda block: len(block["label"]))
                .glom()
                .map(sum)
                .collect()
            )
            return blocks

        monkeypatch.setattr(Blocks, "pack", spy_pack)
        return sorted(MODELS["boosting"][0].fit(train, params).rounds.nodes.collect())

    assert fit(lambda df: df) == fit(lambda df: df.repartition(11))
    assert (
        sum(partition_sizes[0]) == 600
        and max(partition_sizes[0]) < 400
        and len(partition_sizes[1]) == 11
    )


def test_features_are_checkpointed_once_and_only_trees_and_losses_are_collected(
    spark, train, monkeypatch
):
    monkeypatch.setattr(passes, "STEPS_PER_CHECKPOINT", 4)
    recorded = record_passes(monkeypatch)
    advance = passes.Passes.advance
    snapshots = []

    def list_checkpoints():
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
                "rdd-*"
            )
        )

    def spy_advance(runner, commands):
        snapshots.append(list_checkpoints())
        if runner.state is not None:
            fields = runner.state.flatMap(
                lambda state: [set(run) for run in state.values()]
            )
            assert set.union(*fields.collect()) <= {"log_p", "leaf_weights"}
        advance(runner, commands)

    monkeypatch.setattr(passes.Passes, "advance", spy_advance)
    BoostedTrees(*TASK).fit(train, {"max_depth": 2, "rounds": 12})
    fit_checkpoints = [dirs - list_checkpoints() for dirs in snapshots]
    feature_checkpoint = max(
        fit_checkpoints[0], key=lambda path: int(path.name.removeprefix("rdd-"))
    )
    state_checkpoints = [dirs - fit_checkpoints[0] for dirs in fit_checkpoints]
    assert all(feature_checkpoint in dirs for dirs in fit_checkpoints)
    assert (
        list(map(len, state_checkpoints)) == [0] * 4 + [1] * 9
        and len(set.union(*state_checkpoints)) == 3
    )
    collected = {
        name for results in recorded for result in results.values() for name in result
    }
    assert collected == {"progress", "leaf_weights", "wanted", "nodes"}


def test_histogram_packing_is_lossless_for_large_sums():
    values = [0, 5, -(2**31), 2**31, 2**31 - 1, -(2**45)]
    histograms = np.array(
        [[0, *(g + 1j * abs(h or 1) for g in values for h in values), 0]] * 2
    )
    packed = boosting_splits.pack(histograms)
    assert (boosting_splits.sum_histograms([packed, packed]) == 2 * histograms).all()


@pytest.mark.parametrize("delay", [0, 8])
def test_fit_is_truncated_to_round_count_from_future(train, holdout, delay):
    learner = MODELS["boosting"][0]
    n_rounds = Future()
    Timer(delay, n_rounds.set_result, [2]).start()
    truncated = learner.fit(train, {"max_depth": 2, "rounds": 5}, n_rounds=n_rounds)
    baseline = learner.fit(train, {"max_depth": 2, "rounds": 2})
    assert (
        truncated.log == baseline.log
        and truncated.rounds.nodes.count() == baseline.rounds.nodes.count()
    )
    assert_rows_equal(
        truncated.predict(holdout, PASSTHROUGH_COLUMNS),
        baseline.predict(holdout, PASSTHROUGH_COLUMNS).collect(),
    )


@pytest.mark.parametrize("slots_per_pass", [boosting_runs.SLOTS_PER_PASS, 200])
def test_splits_match_brute_force(train, monkeypatch, slots_per_pass):
    monkeypatch.setattr(boosting_runs, "SLOTS_PER_PASS", slots_per_pass)
    monkeypatch.setattr(ensemble, "NODES_AT_ONCE", slots_per_pass // 10)
    model = MODELS["boosting"][0].fit(train, {"max_depth": 4, "rounds": 3})
    passthrough = ["id", f"{model.classes.number_sql} AS label"]
    block = as_block(model.recipe.encode(train, passthrough).toArrow().sort_by("id"))
    layout = model.layout
    slots = layout.slots(block)
    weights = np.array(model.classes.balanced_weights)[block["label"]]
    goes_left = (layout.low <= slots[:, layout.column]) & (
        slots[:, layout.column] < layout.high
    )
    margins = np.tile(model.base_margins[:, None], 600)

    for nodes in model.rounds:
        p = softmax(margins)
        stack = [(k, np.ones(600, bool), 0) for k in range(3)]
        while stack:
            node, mask, depth = stack.pop()
            k, left, split = (
                nodes["label"][node],
                nodes["left"][node],
                nodes["split"][node],
            )
            g = mask * weights * (p[k] - (block["label"] == k))
            h = mask * weights * 2 * p[k] * (1 - p[k])
            gains = sum(
                (g @ side) ** 2 / (h @ side + 1) for side in (goes_left, ~goes_left)
            )
            is_valid = np.minimum(h @ goes_left, h @ ~goes_left) >= 1
            gains = (gains - g.sum() ** 2 / (h.sum() + 1)) * is_valid
            assert nodes["cover"][node] == pytest.approx(weights[mask].sum())
            if left < 0:
                assert depth == 4 or gains.max() < 1e-5
                margins[k, mask] += -0.3 * g.sum() / (h.sum() + 1)
                continue
            assert [gains[split], nodes["gain"][node]] == pytest.approx(
                [gains.max()] * 2, abs=1e-4
            )
            child_masks = mask & goes_left[:, split], mask & ~goes_left[:, split]
            stack += [
                (left + i, child_mask, depth + 1)
                for i, child_mask in enumerate(child_masks)
            ]

    predictions = model.predict(train, ["id"]).orderBy("id").collect()
    assert np.array([r.probability for r in predictions]) == pytest.approx(
        softmax(margins).T, abs=1e-6
    )


def test_stump_has_best_split_and_newton_leaf_values(spark):
    x = [1.0, 2.0, 3.0, 4.0, 5.0, None, None] * 4
    y = list("aabbbaa") * 4
    df = table(spark, "id int, y string, x double", *zip(range(28), y, x))
    model = BoostedTrees("y", "id", ["x"], balanced=False).fit(
        df, {"max_depth": 1, "rounds": 1, "eta": 0.5}
    )
    [nodes] = model.rounds
    p = 4 / 7
    g = np.array([16 * (p - 1), 12 * p])
    h = np.array([16, 12]) * 2 * p * (1 - p)
    assert nodes["value"][2:4] == pytest.approx(-0.5 * g / (h + 1))
    assert nodes["gain"][0] == pytest.approx((g * g / (h + 1)).sum())


def test_early_stopping_respects_patience_and_keeps_best_round(train, holdout):
    noisy_df = holdout.withColumn("y", F.expr("IF(id % 3 = 0, 'rare', y)"))
    model = MODELS["boosting"][0].fit(
        train, {"patience": 4, "watch": "held_out"}, noisy_df
    )
    losses = [loss for _, metric, _, loss in model.log if metric == "test_mlogloss"]
    assert len(losses) == len(model.rounds) + 4 < 100
    assert np.argmin(losses) + 1 == len(model.rounds)


def test_shapley_values_match_brute_force(train):
    model = MODELS["boosting"][0].fit(
        train, {"max_depth": 7, "rounds": 2, "min_child_weight": 0.1}
    )
    layout, [_, nodes] = model.layout, model.rounds
    slots = layout.slots(
        as_block(model.recipe.encode(train.filter("id < 8")).toArrow())
    )
    columns = dict(zip(layout.feature, layout.column))

    def expected_value(node, row, coalition):
        left = nodes["left"][node]
        split = nodes["split"][node]
        if left < 0:
            return nodes["value"][node]
        if layout.feature[split] in coalition:
            goes_left = (
                layout.low[split] <= row[layout.column[split]] < layout.high[split]
            )
            return expected_value(left + (not goes_left), row, coalition)
        weighted_sum = sum(
            nodes["cover"][c] * expected_value(c, row, coalition)
            for c in (left, left + 1)
        )
        return weighted_sum / nodes["cover"][node]

    expected = np.zeros((3, slots.shape[1], len(slots)))
    n = len(columns)
    for label, i in np.ndindex(3, len(slots)):
        for feature, size in (
            (feature, size) for feature in columns for size in range(n)
        ):
            for coalition in combinations(columns.keys() - {feature}, size):
                delta = expected_value(
                    label, slots[i], {*coalition, feature}
                ) - expected_value(label, slots[i], coalition)
                expected[label, columns[feature], i] += delta / (
                    n * math.comb(n - 1, size)
                )
    assert len(nodes["left"]) > 30
    assert shapley.contributions(layout, nodes, slots, 3) == pytest.approx(
        expected, abs=1e-12
    )
    assert shapley.compute_expected_values(nodes, 3) == pytest.approx(
        [expected_value(k, None, ()) for k in range(3)]
    )
