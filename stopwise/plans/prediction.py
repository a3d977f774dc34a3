"""Jobs that fit models with tuned hyperparameters, then run predictions or explain them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import presets
from stopwise.models import store
from stopwise.models.base import Fold, Learner, Model
from stopwise.operators import metrics, sampling
from stopwise.plans.catalogue import (
    TUNED_PARAMS,
    KEY_AND_TRUTH_COLUMNS,
    build_learner,
    get_model_store_dir,
)
from stopwise.plans.inputs import SurveyWaves, get_feature_columns, read_labelled_stops
from stopwise.session import run_concurrently
from stopwise.sources import csv, workspace

N_TOP_FEATURES = 20


def fit_or_reuse(
    name: str, learner: Learner, train: DataFrame, cache_dir: str, force: bool = False
) -> store.FitResult:
    """Fit or load a model with its tuned parameters. ``cache_dir`` must be unique to ``train``."""
    params = TUNED_PARAMS[name]
    model_dir = f"{cache_dir}/{name}/{store.compute_signature(learner, params)}"
    return store.fit_or_load(
        train.sparkSession,
        learner,
        model_dir,
        lambda _: (learner.fit(train, params), params),
        force,
    )


def fit_model(name: str, train: DataFrame) -> Model:
    """Fit a model, cached by training data so prediction and explanation jobs can share it."""
    cache_dir = f"{get_model_store_dir(train.sparkSession, None)}/stops-{store.compute_fingerprint(train)}"
    return fit_or_reuse(name, build_learner(name, train), train, cache_dir).model


def _predict_holdout(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    waves = SurveyWaves.read(spark, data_dir)
    return fit_model(name, waves.train).predict(waves.holdout, KEY_AND_TRUTH_COLUMNS)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout stops with a class-weighted random forest."""
    return _predict_holdout("random_forest", spark, data_dir)


def elastic_net_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout stops with a multinomial elastic-net regression."""
    return _predict_holdout("elastic_net", spark, data_dir)


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout stops with an RBF-kernel support vector machine on seven features."""
    return _predict_holdout("svm", spark, data_dir)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout stops with a decision tree, including each stop's leaf node."""
    return _predict_holdout("decision_tree", spark, data_dir)


def boosting_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the holdout stops with class-weighted boosted trees."""
    return _predict_holdout("boosted_trees", spark, data_dir)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mode-choice rules from the decision tree, with each rule's coverage and purity."""
    return fit_model("decision_tree", read_labelled_stops(spark, data_dir)).rules(spark)


def elastic_net_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's effect on the probability of each travel mode."""
    stops = read_labelled_stops(spark, data_dir)
    return fit_model("elastic_net", stops).effects(stops)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest feature importance."""
    stops = read_labelled_stops(spark, data_dir)
    return fit_model("random_forest", stops).importance(get_feature_columns(stops))


def boosting_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the encoded features of the boosted trees by gain, and publish the ranking as CSV."""
    out_dir = out_dir or workspace.new_folder_path(spark, "importance")
    model = fit_model("boosted_trees", read_labelled_stops(spark, data_dir))
    ranking = model.importance(spark).withColumn(
        "in_top", F.col("rank_no") <= N_TOP_FEATURES
    )
    csv.publish_csv(ranking, f"{out_dir}/feature_importance")
    return ranking


def boosting_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track training and holdout log loss over all boosting rounds to detect overfitting."""
    waves = SurveyWaves.read(spark, data_dir)
    params = TUNED_PARAMS["boosted_trees"] | {"patience": None}
    model = build_learner("boosted_trees", waves.train).fit(
        waves.train, params, waves.holdout
    )
    return model.training_curve(spark)


def boosting_shapley_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-class Shapley values for the boosted trees on a sample of 1,000 stops.

    The mean absolute contribution per feature and class is published as CSV.
    """
    out_dir = out_dir or workspace.new_folder_path(spark, "shapley")
    stops = read_labelled_stops(spark, data_dir)
    features = get_feature_columns(stops)
    sample = sampling.sample_rows(
        stops, presets.STOP_KEY, presets.EXPLANATION_SAMPLE_SIZE
    )
    repartitioned = sample.repartition(
        min(spark.sparkContext.defaultParallelism, 50), presets.STOP_KEY
    )
    model = fit_model("boosted_trees", stops)
    shapley_values = workspace.checkpoint(
        model.explain(repartitioned, [presets.STOP_KEY], features)
    )
    mean_contributions = (
        shapley_values.select(
            "label", F.posexplode("contributions").alias("i", "contribution")
        )
        .groupBy(F.lit(features)[F.col("i")].alias("feature"), "label")
        .agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    )
    csv.publish_csv(mean_contributions, f"{out_dir}/mean_contributions")
    return shapley_values


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold out-of-fold decision tree predictions with per-fold metrics."""
    stops = read_labelled_stops(spark, data_dir)
    stops_with_folds = workspace.checkpoint(
        sampling.stratified_folds(stops, presets.TARGET, presets.STOP_KEY)
    )
    learner = build_learner("decision_tree", stops)

    def predict_fold(fold: Fold, model: Model) -> DataFrame:
        predictions = model.predict(fold.validation, [*KEY_AND_TRUTH_COLUMNS, "fold"])
        return predictions.select(presets.STOP_KEY, "truth", "predicted", "fold")

    folds = learner.folds(stops_with_folds)
    fold_predictions = map(
        predict_fold, folds, learner.fit_folds(folds, TUNED_PARAMS["decision_tree"])
    )
    predictions = workspace.checkpoint(reduce(DataFrame.unionByName, fold_predictions))
    class_counts = metrics.per_class_counts(
        metrics.confusion_counts(predictions, ["fold"]), ["fold"]
    )
    fold_metrics = metrics.summary_metrics(
        class_counts, ["fold"], F.col("n_true_classes")
    ).selectExpr("fold", "accuracy AS fold_accuracy", "macro_f1 AS fold_macro_f1")
    scored = predictions.join(F.broadcast(fold_metrics), "fold")
    return scored.select(*predictions.columns, "fold_accuracy", "fold_macro_f1")


def reuse_cached_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the model store by requesting the same tree four times and reporting each origin.

    The runs are an initial fit, a repeat request, a forced refit and a request after an
    interrupted save.
    """
    waves = SurveyWaves.read(spark, data_dir)
    learner = build_learner("decision_tree", waves.train)
    params = TUNED_PARAMS["decision_tree"]
    store_dir, interrupted_dir = (
        workspace.new_folder_path(spark, "model-store") for _ in range(2)
    )

    def request_model(model_dir: str, force: bool = False) -> store.FitResult:
        return store.fit_or_load(
            spark,
            learner,
            model_dir,
            lambda _: (learner.fit(waves.train, params), params),
            force,
        )

    def request_after_interrupted_save() -> store.FitResult:
        initial.model.save(
            spark, f"{workspace.next_version_path(spark, interrupted_dir)}/model"
        )
        return request_model(interrupted_dir)

    initial = request_model(store_dir)
    (repeated, forced), recovered = run_concurrently(
        spark,
        [
            lambda: (request_model(store_dir), request_model(store_dir, force=True)),
            request_after_interrupted_save,
        ],
    )
    run_predictions = [
        result.model.predict(waves.holdout, [presets.STOP_KEY]).selectExpr(
            f"{run_no} AS run_no",
            presets.STOP_KEY,
            f"'{result.origin}' AS origin",
            "predicted",
        )
        for run_no, result in enumerate([initial, repeated, forced, recovered], 1)
    ]
    return reduce(DataFrame.unionByName, run_predictions)
