"""Streaming jobs over survey stops: data quality metrics, preprocessing and travel mode prediction."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stopwise import presets
from stopwise.functions.missing import answered, exported, finite
from stopwise.models import store
from stopwise.models.base import Model
from stopwise.operators.columns import (
    categorical_columns,
    melt_numeric,
    melt_text,
    numeric_columns,
    lookup_by_column_no,
)
from stopwise.operators.duplicates import row_digest
from stopwise.plans.catalogue import TUNED_PARAMS, KEY_AND_TRUTH_COLUMNS, build_learner
from stopwise.plans.features import MODEL_FEATURES
from stopwise.plans.inputs import SurveyWaves
from stopwise.session import limit_shuffle_partitions
from stopwise.sources import workspace
from stopwise.streaming.files import backfill
from stopwise.streaming.upserts import UpsertTable, read_or_empty

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityMonitorJob:
    """Maintain running data quality metrics per column. The state store holds one row per column."""

    folder: str

    @property
    def _table(self) -> UpsertTable:
        schema = """column_name string, n_rows long, n_missing long, missing_pct double,
            n_zero long, min_value double, max_value double, mean double"""
        return UpsertTable(f"{self.folder}/quality", schema, ["column_name"])

    def writer(self, stops: DataFrame) -> DataStreamWriter:
        numeric_cols = numeric_columns(stops)
        text_cols = categorical_columns(stops)
        melted_text = melt_text(stops, text_cols, exported).selectExpr(
            f"column_no + {len(numeric_cols)} AS column_no",
            "IF(value IS NULL, NULL, 1D) AS value",
        )
        is_numeric = F.col("column_no") < len(numeric_cols)
        column_stats = (
            melt_numeric(stops, numeric_cols)
            .unionByName(melted_text)
            .groupBy("column_no")
            .agg(
                lookup_by_column_no(numeric_cols + text_cols, "string").alias(
                    "column_name"
                ),
                F.expr("count(*) AS n_rows"),
                F.expr("count(*) - count(value) AS n_missing"),
                F.expr("100D * (count(*) - count(value)) / count(*) AS missing_pct"),
                F.when(is_numeric, F.expr("count_if(value = 0)")).alias("n_zero"),
                F.when(is_numeric, F.min("value")).alias("min_value"),
                F.when(is_numeric, F.max("value")).alias("max_value"),
                F.when(is_numeric, F.avg("value")).alias("mean"),
            )
        )
        return (
            column_stats.drop("column_no")
            .writeStream.outputMode("update")
            .foreachBatch(self._table.upsert)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)


@dataclass(frozen=True)
class PrepareStopsJob:
    """Clean and deduplicate stops, and derive the model features.

    The state store holds one digest per distinct row. Rows without a travel mode are written to a
    separate partition.
    """

    folder: str

    _SCHEMA = """stopid string, stop_mainmode string, stop_origpurp1 string, stop_travtime double,
        trip_speed_ratio double, veh_per_person double, time_category string, status string"""

    def writer(self, stops: DataFrame) -> DataStreamWriter:
        text_cols = (presets.STOP_KEY, presets.TARGET, "stop_origpurp1")
        prepared = stops.select(
            row_digest(stops, ignore=[presets.ROW_NUMBER_COLUMN]).alias("digest"),
            *(F.expr(answered(name)).alias(name) for name in text_cols),
            F.expr(finite("stop_travtime")).alias("stop_travtime"),
            *(F.expr(sql).alias(name) for name, sql in MODEL_FEATURES.items()),
        )
        # Streaming deduplication has no map-side step, so deduplicate each Arrow batch before the shuffle.
        locally_deduped = prepared.mapInPandas(
            lambda batches: (pdf.drop_duplicates("digest") for pdf in batches),
            prepared.schema,
        )
        status = F.when(F.col(presets.TARGET).isNull(), "dropped").otherwise("kept")
        deduped = (
            locally_deduped.dropDuplicates(["digest"])
            .drop("digest")
            .withColumn("status", status)
        )
        return (
            deduped.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/stops"

    def read(self, spark: SparkSession, status: str = "kept") -> DataFrame:
        stops = read_or_empty(spark, self._path, self._SCHEMA)
        return stops.where(F.col("status") == status).drop("status")


@dataclass(frozen=True)
class ScoreStopsJob:
    """Score incoming stops and append the predictions with exactly-once semantics.

    Supports any model except ensembles too large to be scored in a single step.
    """

    folder: str
    model: Model

    def writer(self, stops: DataFrame) -> DataStreamWriter:
        predictions = self.model.predict(stops, KEY_AND_TRUTH_COLUMNS)[
            [presets.STOP_KEY, "truth", "predicted"]
        ]
        return predictions.writeStream.format("parquet").option(
            "path", f"{self.folder}/answers"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"{presets.STOP_KEY} string, truth string, predicted string"
        return read_or_empty(spark, f"{self.folder}/answers", schema)


def stream_survey_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update per-column data quality metrics as survey responses arrive."""
    job = QualityMonitorJob(
        out_dir or workspace.new_folder_path(spark, "quality-stream")
    )
    session = limit_shuffle_partitions(spark, 4)
    backfill(session, data_dir, "survey_stops", job.writer, job.folder)
    return job.read(spark)


def stream_prepare_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming stops, derive the model features, and write the deduplicated rows."""
    job = PrepareStopsJob(out_dir or workspace.new_folder_path(spark, "prepare-stream"))
    backfill(spark, data_dir, "survey_stops", job.writer, job.folder)
    log.info(
        "Dropped %d rows without a travel mode", job.read(spark, "dropped").count()
    )
    return job.read(spark)


def stream_score_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload a decision tree classifier, then use it to score incoming holdout stops."""
    out_dir = out_dir or workspace.new_folder_path(spark, "score-stream")
    waves = SurveyWaves.read(spark, data_dir)
    learner = build_learner("decision_tree", waves.train)
    params = TUNED_PARAMS["decision_tree"]
    model_dir = f"{out_dir}/model"
    store.fit_or_load(
        spark, learner, model_dir, lambda _: (learner.fit(waves.train, params), params)
    )
    job = ScoreStopsJob(out_dir, store.load_result(spark, learner, model_dir).model)
    backfill(spark, data_dir, "holdout_stops", job.writer, out_dir)
    return job.read(spark)
