"""Tests for behaviour shared by all five learners, and for the elastic net and SVM."""

from dataclasses import astuple, replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stopwise.models import linear, passes, store
from stopwise.models.blocks import Blocks, as_block
from stopwise.models.boosting import BoostedTrees
from stopwise.models.boosting_trees import softmax
from stopwise.models.forest import RandomForest
from stopwise.models.linear import ElasticNet
from stopwise.models.tree import DecisionTree
from stopwise.models.views import SharedRows
from stopwise.operators import recipes
from stopwise.operators.sampling import stratified_folds
from stopwise.session import run_concurrently
from tests.model_support import PASSTHROUGH_COLUMNS, MODELS, SCHEMA, TASK, scores
from tests.support import assert_rows_equal, index_by_key, table


@pytest.mark.parametrize("name", MODELS)
def test_model_fits_predicts_edge_cases_and_round_trips(
    spark, train, holdout, tmp_path, name
):
    learner, settings = MODELS[name]
    model = learner.fit(train, settings)
    predictions = model.predict(holdout, PASSTHROUGH_COLUMNS)
    assert min(scores(predictions)) > 0.88
    assert {row.predicted for row in index_by_key(predictions, "id").values()} == {
        "left",
        "rare",
        "right",
    }
    assert predictions.count() == 202

    model.save(spark, str(tmp_path))
    dummy_label_df = holdout.withColumn("y", F.lit("left")).repartition(3)
    reloaded_predictions = learner.model_type.load(spark, str(tmp_path)).predict(
        dummy_label_df, ["id"]
    )
    assert_rows_equal(reloaded_predictions, predictions.drop("truth").collect())


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("labels", ["a", "aab"])
def test_model_handles_degenerate_training_data(spark, holdout, name, labels):
    learner, settings = MODELS[name]
    tiny_df = table(
        spark,
        SCHEMA,
        *[(i, y, 1.0, None, "red", 1, None) for i, y in enumerate(labels)],
    )
    predictions = (
        learner.fit(tiny_df, settings).predict(holdout, PASSTHROUGH_COLUMNS).collect()
    )
    assert len(predictions) == 202 and {row.predicted for row in predictions} <= set(
        labels
    )


@pytest.mark.parametrize("name", MODELS)
def test_cross_validation_matches_standalone_fold_fit(train, name):
    learner, settings = MODELS[name]
    folds_df = stratified_folds(train, "y", "id", k=2)
    with learner.validator(folds_df) as validate:
        [[fold_metrics, _]] = validate([settings])
    predictions = learner.fit(folds_df.filter("fold = 2"), settings).predict(
        folds_df.filter("fold = 1"), PASSTHROUGH_COLUMNS
    )
    assert (fold_metrics["accuracy"], fold_metrics["macro_f1"]) == pytest.approx(
        scores(predictions)
    )


def test_block_totals_are_correct_with_multi_stage_aggregation(spark):
    df = spark.range(0, 2000, numPartitions=40).filter("id < 1000")
    totals = Blocks.pack(df).total(
        lambda block: {k: np.array([0, (block["id"] ** k).sum()]) for k in (0, 1)}
    )
    assert {key: list(sums) for key, sums in totals.items()} == {
        0: [0, 1000],
        1: [0, 499500],
    }


@pytest.mark.parametrize(
    "tolerance, error", [(1e-10, 1e-3), (ElasticNet.tolerance, 2e-2)]
)
def test_elastic_net_coefficients_match_mllib(spark, train, tolerance, error):
    model = replace(MODELS["elastic_net"][0], tolerance=tolerance).fit(
        train, {"penalty": 0.02, "mixture": 0.5}
    )
    block = as_block(
        model.recipe.encode(train, [f"{model.classes.number_sql} AS label"]).toArrow()
    )
    design_df = table(
        spark,
        "x array<double>, label int",
        *zip(model.inputs(block)[:, 1:], block["label"]),
    )
    estimator = LogisticRegression(
        regParam=0.02, elasticNetParam=0.5, standardization=False, tol=1e-9
    )
    expected = estimator.fit(
        design_df.coalesce(1).withColumn("features", array_to_vector("x"))
    )
    assert model.weights[:, 1:] == pytest.approx(
        expected.coefficientMatrix.toArray(), abs=error
    )
    assert (model.weights == 0).any()


def test_sparse_and_dense_indicators_give_same_coefficients(train, monkeypatch):
    learner = replace(MODELS["elastic_net"][0], tolerance=1e-10)
    dense_model = learner.fit(train, {"penalty": 0.02, "mixture": 0.5})
    monkeypatch.setattr(linear, "DENSE_INDICATORS", 1)
    sparse_model = learner.fit(train, {"penalty": 0.02, "mixture": 0.5})
    assert sparse_model.inputs.n_sparse == 3
    assert sparse_model.weights[:, 1:] == pytest.approx(
        dense_model.weights[:, 1:], abs=1e-3
    )


def test_elastic_net_fits_thousands_of_indicator_columns(spark):
    feature_names = [f"t{n}" for n in range(40)]
    df = spark.range(12_000).selectExpr(
        "id",
        *(f"string(pmod(hash(id, '{name}'), 60)) AS {name}" for name in feature_names),
    )
    df = df.withColumn("y", F.expr("string(int(t39) % 3)"))
    model = ElasticNet("y", "id", feature_names).fit(
        df, {"penalty": 0.002, "mixture": 0.5}
    )
    assert (
        model.weights.shape[1] > 2000
        and scores(model.predict(df, PASSTHROUGH_COLUMNS))[0] == 1
    )


def test_marginal_effects_match_mean_finite_differences(train):
    model = MODELS["elastic_net"][0].fit(train, MODELS["elastic_net"][1])
    x = model.inputs(as_block(model.recipe.encode(train).toArrow()))
    x_perturbed = x + 1e-7 * np.eye(x.shape[1])[1]
    slopes = (
        softmax(model.weights @ x_perturbed.T) - softmax(model.weights @ x.T)
    ).mean(axis=1) / 1e-7
    effects = index_by_key(model.effects(train), "term", "label")
    actual = [effects["a", label].marginal_effect for label in model.classes.labels]
    assert actual == pytest.approx(slopes, abs=1e-6)
    assert effects["(intercept)", "rare"].marginal_effect is None


def test_svm_approximates_rbf_kernel_and_minimises_squared_hinge_loss(train):
    model = replace(MODELS["svm"][0], tolerance=1e-10).fit(
        train, {"cost": 4.0, "gamma": 0.3}
    )
    block = as_block(
        model.recipe.encode(train, [f"{model.classes.number_sql} AS label"]).toArrow()
    )
    x = model.inputs(block)
    x_unmapped = replace(model.inputs, landmarks=None)(block)
    kernel = np.exp(-0.3 * ((x_unmapped[:, None] - x_unmapped[None]) ** 2).sum(axis=2))
    assert abs(x[:, 1:] @ x[:, 1:].T - kernel).mean() < 1e-3

    sign = np.where(block["label"] == np.arange(3)[:, None], 1, -1)
    gradient = 4.0 * (-2 * sign * np.maximum(0, 1 - sign * (model.weights @ x.T))) @ x
    gradient[:, 1:] += model.weights[:, 1:]
    assert abs(gradient).max() < 1e-2


@pytest.mark.parametrize(
    ("learner", "settings"),
    [
        (BoostedTrees(*TASK), {"max_depth": 2, "rounds": 7, "subsample": 0.8}),
        (ElasticNet(*TASK), {"penalty": 0.05, "mixture": 0.5}),
        (DecisionTree(*TASK), {"cp": 0.001, "max_depth": 6, "minbucket": 3}),
    ],
)
def test_fit_is_unchanged_by_cache_eviction_before_every_pass(
    train, holdout, monkeypatch, learner, settings
):
    expected = (
        learner.fit(train, settings).predict(holdout, PASSTHROUGH_COLUMNS).collect()
    )

    def with_cache_eviction(run_pass):
        def wrapper(*args, **kwargs):
            for rdd in list(
                SparkSession.active().sparkContext._jsc.getPersistentRDDs().values()
            ):
                rdd.unpersist(True)
            return run_pass(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(passes, "STEPS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(Blocks, "total", with_cache_eviction(Blocks.total))
    monkeypatch.setattr(
        passes.Passes, "reduce", with_cache_eviction(passes.Passes.reduce)
    )
    assert_rows_equal(
        learner.fit(train, settings).predict(holdout, PASSTHROUGH_COLUMNS), expected
    )


RECIPES = {
    "forest": lambda learner, fold: RandomForest(*astuple(learner)[:3])._recipe(fold),
    "elastic_net": lambda learner, fold: recipes.elastic_net_recipe(
        fold.train, learner.features
    ),
    "svm": lambda learner, fold: recipes.fit_svm_recipe(fold.train, learner.features),
    "tree": lambda learner, fold: recipes.tree_recipe(fold.train, learner.features),
    "boosting": lambda learner, fold: recipes.boosting_recipe(
        fold.train, learner.features, fold.classes.number_sql
    ),
}


@pytest.mark.parametrize("name", RECIPES)
def test_shared_rows_view_matches_fold_recipe_encoding(train, holdout, name):
    df = train.union(holdout.fillna("left", "y")).selectExpr(
        "*",
        "IF(id % 7 = 0 OR id < 0, 1, 2) AS fold",
        "IF(id % 90 = 0, NULL, string(id)) AS wide",
        "IF(id % 11 = 0, NULL, string(int(sqrt(abs(id) * 6)))) AS skewed",
        "IF(id % 13 = 0, NULL, id % 3 = 0) AS flag",
    )
    learner = DecisionTree("y", "id", [*TASK[2], "wide", "skewed", "flag"])
    folds = learner.folds(df)
    fitted_recipes = run_concurrently(
        df.sparkSession, [partial(RECIPES[name], learner, f) for f in folds]
    )
    shared_rows = SharedRows.of(learner, folds, fitted_recipes)
    shared_block = as_block(shared_rows.table.toArrow())
    assert len(shared_block["label"]) == 802

    def to_sorted_matrix(block):
        numeric_values = np.where(np.isfinite(block["numbers"]), block["numbers"], -1e9)
        return np.array(
            sorted(np.hstack([numeric_values, block["positions"]]).tolist())
        )

    for fold, recipe in zip(folds, fitted_recipes):
        expected = to_sorted_matrix(as_block(recipe.encode(df).toArrow()))
        assert to_sorted_matrix(
            shared_rows.views[fold.number](shared_block)
        ) == pytest.approx(expected)


@pytest.mark.parametrize("name", MODELS)
def test_cross_validation_caches_data_once_for_all_folds(train, monkeypatch, name):
    (learner, settings), cached_row_counts, original_enter = (
        MODELS[name],
        {},
        Blocks.__enter__,
    )

    def spy_enter(blocks):
        original_enter(blocks)
        cached_row_counts[blocks.rdd.id()] = blocks.rdd.map(
            lambda block: len(block["label"])
        ).sum()
        return blocks

    monkeypatch.setattr(Blocks, "__enter__", spy_enter)
    with learner.validator(stratified_folds(train, "y", "id", k=3)) as validate:
        [fold_metrics] = validate(
            [settings | ({"rounds": 2} if name == "boosting" else {})]
        )
    assert len(fold_metrics) == 3 and list(cached_row_counts.values()) == [600]


def test_learner_enforces_configured_class_and_indicator_limits(train):
    learner, settings = MODELS["tree"]
    with pytest.raises(ValueError, match="over 2 values"):
        replace(learner, max_classes=2).fit(train, settings)
    with pytest.raises(ValueError, match="max_indicators"):
        replace(learner, max_indicators=2).fit(train, settings)


def test_store_fits_only_on_cache_miss_or_when_forced(spark, train, tmp_path):
    learner, settings = MODELS["boosting"]
    model = learner.fit(train, settings)
    fit_calls = []

    def get_model(force=False):
        return store.fit_or_load(
            spark,
            learner,
            str(tmp_path),
            lambda folder: fit_calls.append(folder) or (model, settings),
            force,
        )

    origins = [get_model().origin, get_model().origin, get_model(force=True).origin]
    assert origins == ["trained", "cached", "trained"]
    assert get_model().folder == fit_calls[1] and get_model().settings == settings
    max(tmp_path.glob("*/settings.json")).unlink()
    assert get_model().origin == "trained" and len(fit_calls) == 3


def test_fingerprint_depends_on_content_not_row_order(spark):
    rows = [(1, None), (2, 3), (2, 3)]
    variants = [rows, rows[::-1], rows[:2], [(None, 1), *rows[1:]]]
    fingerprints = [
        store.compute_fingerprint(table(spark, "a int, b int", *variant))
        for variant in variants
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3
