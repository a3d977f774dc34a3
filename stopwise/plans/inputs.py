"""Input table readers and helpers shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import presets
from stopwise.functions.missing import as_stored
from stopwise.operators.classes import drop_missing_target
from stopwise.operators.columns import resolve_target
from stopwise.sources import csv, workspace
from stopwise.sources.tables import publish, read_table


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey: ``survey_stops.parquet``, or else CSV without a schema.

    The CSV is ``survey_stops.csv``, or ``data_dir`` itself if that is a CSV file or a folder of
    them. Jobs read the survey many times and by column, so it is parsed once into the shared folder.
    """
    if not workspace.exists(spark, f"{data_dir}/survey_stops.parquet"):
        for path in (f"{data_dir}/survey_stops.csv", data_dir):
            if any(".csv" in name for name in workspace.list_folder(spark, path)):
                return publish(
                    csv.read_csv(spark, path),
                    workspace.new_folder_path(spark, "survey"),
                )
    return read_table(spark, data_dir, "survey_stops")


def standardize_target_column(df: DataFrame) -> DataFrame:
    """Rename the travel-mode column to ``presets.TARGET``, raising an error if none is found."""
    target_col = resolve_target(df, presets.TARGET, presets.TARGET_KEYWORDS)
    return (
        df
        if target_col == presets.TARGET
        else df.withColumnRenamed(target_col, presets.TARGET)
    )


def read_labelled_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modelling extract, dropping rows without a travel mode."""
    stops_df = standardize_target_column(read_table(spark, data_dir, "model_stops"))
    return drop_missing_target(stops_df, presets.TARGET, as_stored)


def get_feature_columns(stops_df: DataFrame) -> list[str]:
    return [
        name
        for name in stops_df.columns
        if name not in (presets.STOP_KEY, presets.TARGET)
    ]


@dataclass(frozen=True)
class SurveyWaves:
    """The labelled training stops and the holdout stops from a later survey wave."""

    train: DataFrame
    holdout: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SurveyWaves:
        holdout = standardize_target_column(
            read_table(spark, data_dir, "holdout_stops")
        )
        return cls(read_labelled_stops(spark, data_dir), holdout)

    @property
    def features(self) -> list[str]:
        return get_feature_columns(self.train)

    @property
    def both(self) -> DataFrame:
        """The union of the training and holdout rows, tagged with a ``source`` column."""
        train = self.train.withColumn("source", F.lit("train"))
        return train.unionByName(self.holdout.withColumn("source", F.lit("holdout")))
