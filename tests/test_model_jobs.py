"""Run the model jobs with production settings and full budgets on a few thousand stops."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from stopwise.models.blocks import as_block
from stopwise.models.boosting import BoostedTrees
from stopwise.models.boosting_trees import softmax
from stopwise.models.forest import RandomForest
from stopwise.models.linear import ElasticNet, KernelSvm
from stopwise.models.tree import DecisionTree
from stopwise.plans import prediction
from stopwise.plans.inputs import SurveyWaves, read_labelled_stops
from tests.support import (
    accuracy_and_macro_f1,
    assert_beats_majority_baseline,
    index_by_key,
)


@pytest.fixture
def forbid_fitting(monkeypatch):
    def disable_fitting():
        for learner in (
            BoostedTrees,
            RandomForest,
            ElasticNet,
            KernelSvm,
            DecisionTree,
        ):
            monkeypatch.setattr(learner, "fit", None)
            monkeypatch.setattr(learner, "validator", None)

    return disable_fitting


@pytest.fixture(scope="module")
def extract_dir(spark, small_dir, tmp_path_factory):
    """Write half of the stops, which halves tuning time but still gives over 1,000 training rows."""
    output_dir = tmp_path_factory.mktemp("extract")
    stops_df = SurveyWaves.read(spark, small_dir).train.orderBy("stopid").limit(1500)
    stops_df.write.parquet(f"{output_dir}/model_stops.parquet")
    return str(output_dir)


def class_sizes(spark, data_dir):
    return dict(
        read_labelled_stops(spark, data_dir).groupBy("stop_mainmode").count().collect()
    )


@pytest.mark.parametrize("name", ["forest", "elastic_net", "svm", "tree", "boosting"])
def test_model_beats_majority_baseline_on_holdout(spark, small_dir, name):
    rows = index_by_key(
        getattr(prediction, f"{name}_predict")(spark, small_dir), "stopid"
    )
    holdout_df = SurveyWaves.read(spark, small_dir).holdout["stopid", "stop_mainmode"]
    labels = sorted(class_sizes(spark, small_dir))
    assert {stop_id: row.truth for stop_id, row in rows.items()} == dict(
        holdout_df.collect()
    )
    assert {row.predicted for row in rows.values()} <= set(labels)
    assert_beats_majority_baseline(rows.values())
    if name == "tree":
        leaves = {(row.leaf_id, row.predicted, row.leaf_rows) for row in rows.values()}
        assert len(leaves) == len({leaf[0] for leaf in leaves})
        assert min(leaf[2] for leaf in leaves) >= 25
    if name == "boosting":
        assert all(
            row.predicted == labels[np.argmax(row.probability)] for row in rows.values()
        )
        assert [sum(row.probability) for row in rows.values()] == pytest.approx(
            [1] * len(rows)
        )


def test_fold_scores_match_out_of_fold_predictions(spark, small_dir):
    rows = index_by_key(
        prediction.cross_validate_tree(spark, small_dir), "stopid"
    ).values()
    assert Counter(row.truth for row in rows) == class_sizes(spark, small_dir)
    assert_beats_majority_baseline(rows)
    for fold in range(1, 6):
        fold_rows = [row for row in rows if row.fold == fold]
        expected = accuracy_and_macro_f1(
            [(row.truth, row.predicted) for row in fold_rows]
        )
        assert all(row[-2:] == pytest.approx(expected) for row in fold_rows)


def test_feature_importances_are_ranked_and_normalized(spark, small_dir, tmp_path):
    forest_pdf = (
        prediction.forest_importance(spark, small_dir).toPandas().sort_values("rank_no")
    )
    assert len(forest_pdf) == 32 and forest_pdf.importance.is_monotonic_decreasing
    assert forest_pdf.importance.sum() == pytest.approx(1)
    assert forest_pdf.set_index("feature").importance["hh_surveyyear"] == 0

    boosting_pdf = prediction.boosting_importance(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert list(boosting_pdf[["gain", "cover", "frequency"]].sum()) == pytest.approx(
        [1, 1, 1]
    )
    assert boosting_pdf.sort_values("rank_no").gain.is_monotonic_decreasing
    assert boosting_pdf.in_top.sum() == 20
    assert "hh_surveyyear" not in set(boosting_pdf.feature) and list(
        tmp_path.glob("*/*/*.csv")
    )


def test_training_curve_covers_all_rounds_and_loss_decreases(spark, tiny_dir):
    curve = index_by_key(
        prediction.boosting_training_curve(spark, tiny_dir), "metric", "iter"
    )
    class_counts = class_sizes(spark, tiny_dir)
    holdout_df = SurveyWaves.read(spark, tiny_dir).holdout
    assert len(curve) == 200 and curve["train_mlogloss", 1].n_rows == sum(
        class_counts.values()
    )
    n_known = holdout_df.where(holdout_df.stop_mainmode.isin(*class_counts)).count()
    assert curve["test_mlogloss", 100].n_rows == n_known
    first_loss, last_loss = (curve["train_mlogloss", i].value for i in (1, 100))
    assert 0 < last_loss < first_loss < math.log(len(class_counts))


def test_shapley_values_sum_to_margins(spark, small_dir, tmp_path):
    rows = index_by_key(
        prediction.boosting_shapley_values(spark, small_dir, str(tmp_path)),
        "stopid",
        "label",
    )
    class_counts = class_sizes(spark, small_dir)
    constant_feature_idx = SurveyWaves.read(spark, small_dir).features.index(
        "hh_surveyyear"
    )
    assert len(rows) == 1000 * len(class_counts) and list(tmp_path.glob("*/*/*.csv"))
    assert len({(row.label, row.bias) for row in rows.values()}) == len(class_counts)
    for row in rows.values():
        assert (
            len(row.contributions) == 32
            and row.contributions[constant_feature_idx] == 0
        )
        assert row.bias + sum(row.contributions) == pytest.approx(row.margin, abs=1e-9)
    true_labels = dict(
        SurveyWaves.read(spark, small_dir).train["stopid", "stop_mainmode"].collect()
    )
    predictions = {
        row.stopid: row.label
        for row in sorted(rows.values(), key=lambda row: row.margin)
    }
    assert_beats_majority_baseline(
        [
            Row(truth=true_labels[stop_id], predicted=predictions[stop_id])
            for stop_id in predictions
        ]
    )


def test_tree_rule_statistics_match_stops_meeting_each_condition(spark, small_dir):
    stops_pdf = SurveyWaves.read(spark, small_dir).train.toPandas()
    rows_by_node, predictions = {None: stops_pdf}, []
    for node in prediction.tree_rules(spark, small_dir).orderBy("depth").collect():
        rows = rows_by_node[node.parent_id]
        if node.feature:
            values = rows[node.feature].replace([np.inf, -np.inf], np.nan)
            compare = {
                "<=": values.le,
                ">": values.gt,
                "=": values.eq,
                "!=": values.ne,
            }[node.comparison]
            mask = compare(node.threshold if node.level is None else node.level)
            rows = rows[np.where(values.isna(), node.takes_gaps, mask)]
        rows_by_node[node.node_id], counts = rows, rows.stop_mainmode.value_counts()
        assert node.n_rows == len(rows) >= 25 and counts[node.predicted] == counts.max()
        assert node.purity == pytest.approx(counts.max() / len(rows))
        if node.is_leaf:
            predictions += [
                Row(truth=truth, predicted=node.predicted)
                for truth in rows.stop_mainmode
            ]
    assert len(predictions) == len(stops_pdf)
    assert_beats_majority_baseline(predictions)


def test_elastic_net_is_calibrated_and_marginal_effects_sum_to_zero(spark, small_dir):
    effects_pdf = prediction.elastic_net_effects(spark, small_dir).toPandas()
    assert effects_pdf.groupby("term").marginal_effect.sum().abs().max() < 1e-9

    stops_df = SurveyWaves.read(spark, small_dir).train
    model = prediction.fit_model("elastic_net", stops_df)
    terms = ["(intercept)", *model.recipe.feature_names(spark)]
    weights = effects_pdf.pivot(index="label", columns="term", values="coefficient")[
        terms
    ]
    probs = softmax(
        weights.to_numpy()
        @ model.inputs(as_block(model.recipe.encode(stops_df).toArrow())).T
    )
    assert probs.mean(axis=1) == pytest.approx(
        np.divide(model.classes.sizes, probs.shape[1]), abs=0.005
    )


def test_only_repeated_request_hits_model_cache(spark, small_dir):
    runs_pdf = prediction.reuse_cached_model(spark, small_dir).toPandas()
    assert list(runs_pdf.groupby("run_no").origin.max()) == [
        "trained",
        "cached",
        "trained",
        "trained",
    ]
    predictions = runs_pdf.pivot(index="stopid", columns="run_no", values="predicted")
    assert predictions.notna().all(axis=None) and predictions[1].equals(predictions[2])
    true_labels = dict(
        SurveyWaves.read(spark, small_dir).holdout["stopid", "stop_mainmode"].collect()
    )
    for _, run in predictions.items():
        assert_beats_majority_baseline(
            [
                Row(truth=true_labels[stop_id], predicted=run[stop_id])
                for stop_id in run.index
            ]
        )


@pytest.fixture(scope="module")
def searched(tmp_path_factory):
    return tmp_path_factory.mktemp("searches")
