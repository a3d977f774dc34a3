"""Jobs that analyze logs from previous hyperparameter searches and boosting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import presets
from stopwise.operators import trials
from stopwise.operators.columns import numeric_columns
from stopwise.sources import workspace
from stopwise.sources.tables import publish, read_table

_TRIAL_COLUMNS = ("trial_id", "search_id", "trial_no", "model")


def summarize_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fold results into a mean and spread per trial and metric."""
    return trials.summarize_folds(read_table(spark, data_dir, "fold_metrics"))


def trial_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trial with its cross-validated metrics, including failed trials."""
    tuning_trials = read_table(spark, data_dir, "tuning_trials").select(*_TRIAL_COLUMNS)
    return trials.scoreboard(tuning_trials, read_table(spark, data_dir, "fold_metrics"))


def select_best_trial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best trial per search, and publish its hyperparameters and score as JSON."""
    out_dir = out_dir or workspace.new_folder_path(spark, "best-trials")
    tuning_trials = read_table(spark, data_dir, "tuning_trials")
    params = F.struct(*numeric_columns(tuning_trials, exclude=_TRIAL_COLUMNS)).alias(
        "settings"
    )
    scored = trials.trial_scores(
        tuning_trials.select(*_TRIAL_COLUMNS, "objective", params),
        read_table(spark, data_dir, "fold_metrics"),
    )
    best_trials = publish(trials.best_trials(scored), f"{out_dir}/best_trials", "json")
    return best_trials.drop("settings", "n_folds")


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between training and validation scores for each trial."""
    return trials.overfit_gap(read_table(spark, data_dir, "fold_metrics"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping to find each boosting run's stopping round and best round."""
    return trials.early_stopping(
        read_table(spark, data_dir, "training_log"), presets.PATIENCE_VALUES
    )
