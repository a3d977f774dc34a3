"""Streaming jobs over prediction and tuning logs: daily confusion counts and best trials."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stopwise.operators import metrics, trials
from stopwise.session import cached, limit_shuffle_partitions
from stopwise.sources import workspace
from stopwise.sources.tables import read_table
from stopwise.streaming.files import backfill
from stopwise.streaming.upserts import UpsertTable, read_or_empty

_DAILY_KEY_COLUMNS = ("scored_on", "model", "role")


@dataclass(frozen=True)
class DailyConfusionJob:
    """Maintain confusion counts per day, model and role. Late rows update their event date's counts."""

    folder: str

    @property
    def _table(self) -> UpsertTable:
        schema = """scored_on date, model string, role string, truth string, predicted string,
            n_rows long"""
        return UpsertTable(
            f"{self.folder}/counts", schema, [*_DAILY_KEY_COLUMNS, "truth", "predicted"]
        )

    def writer(self, predictions: DataFrame) -> DataStreamWriter:
        with_date = predictions.withColumn("scored_on", F.col("scored_at").cast("date"))
        counts = metrics.confusion_counts(with_date, _DAILY_KEY_COLUMNS)
        return counts.writeStream.outputMode("update").foreachBatch(self._table.upsert)

    def read(self, spark: SparkSession) -> DataFrame:
        class_total = F.sum("n_rows").over(
            Window.partitionBy(*_DAILY_KEY_COLUMNS, "truth")
        )
        return self._table.read(spark).withColumn(
            "truth_share", F.col("n_rows") / class_total
        )


@dataclass(frozen=True)
class LeaderboardJob:
    """Track the best trial of each hyperparameter search.

    The best trial can drop in rank as its later folds arrive, so fold metrics are also persisted and
    each micro-batch re-ranks the affected searches. Duplicate fold metrics are counted once.
    """

    folder: str
    tuning_trials: DataFrame

    _VALUES = "trial_id long, role string, metric string, fold int, value double, search_id long"

    @property
    def _leaders(self) -> UpsertTable:
        schema = (
            "search_id long, objective string, trial_id long, score double, n_folds int"
        )
        return UpsertTable(f"{self.folder}/leaders", schema, ["search_id", "objective"])

    def writer(self, fold_metrics: DataFrame) -> DataStreamWriter:
        return fold_metrics.filter("role = 'validation'").writeStream.foreachBatch(
            self._update
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.tuning_trials.sparkSession
        objectives = self.tuning_trials.selectExpr(
            "trial_id", "objective AS metric", "search_id"
        )
        with cached(
            trials.fold_values(batch).join(objectives, ["trial_id", "metric"])
        ) as new_values:
            new_values.write.mode("append").parquet(f"{self.folder}/values")
            # Active searches have recent IDs, so this range filter lets the scans skip older files.
            min_id, max_id = new_values.select(
                F.min("search_id"), F.max("search_id")
            ).first()
            in_id_range = F.col("search_id").between(min_id, max_id)
            affected_trials = self.tuning_trials.filter(in_id_range).join(
                new_values, "search_id", "semi"
            )
            fold_values = read_or_empty(
                spark, f"{self.folder}/values", self._VALUES
            ).filter(in_id_range)
            current_best = self.read(spark).filter(in_id_range)
            scores = trials.trial_scores(
                affected_trials["search_id", "objective", "trial_id", "trial_no"],
                fold_values,
            )
            new_best = trials.best_trials(scores).select(current_best.columns)
            self._leaders.upsert(
                new_best.join(current_best, current_best.columns, "anti"), batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._leaders.read(spark)


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily confusion counts per model as predictions arrive, including late data."""
    job = DailyConfusionJob(
        out_dir or workspace.new_folder_path(spark, "confusion-stream")
    )
    session = limit_shuffle_partitions(spark, 16)
    backfill(session, data_dir, "stop_predictions", job.writer, job.folder)
    return job.read(spark)


def stream_best_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the best trial of each active search as fold metrics arrive."""
    folder = out_dir or workspace.new_folder_path(spark, "leader-stream")
    job = LeaderboardJob(folder, read_table(spark, data_dir, "tuning_trials"))
    backfill(spark, data_dir, "fold_metrics", job.writer, folder)
    return job.read(spark)
