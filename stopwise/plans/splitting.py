"""Jobs that split, sample and weight the labelled stops for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise import presets
from stopwise.operators import sampling
from stopwise.operators.joins import lookup
from stopwise.plans.inputs import read_labelled_stops
from stopwise.sources import workspace
from stopwise.sources.splits import save_split


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = read_labelled_stops(spark, data_dir)
    return stops.select(presets.STOP_KEY, F.col(presets.TARGET).alias("label"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stops 80/20 with exact per-class sizes, using both ceiling and floor rounding."""
    ranked = sampling.with_random_positions(
        _read_labels(spark, data_dir), presets.STOP_KEY, "split", ["label"]
    )
    return ranked.select(
        presets.STOP_KEY,
        "label",
        sampling.assign_split(rounding="ceil").alias("split"),
        sampling.assign_split(rounding="floor").alias("split_floor"),
    )


def split_class_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload a stratified split, and return the train and test class distributions."""
    out_dir = out_dir or workspace.new_folder_path(spark, "split")
    stops = read_labelled_stops(spark, data_dir)
    split = sampling.stratified_split(stops, presets.TARGET, presets.STOP_KEY)
    saved_split = save_split(
        split, presets.TARGET, f"{out_dir}/split", keys=[presets.STOP_KEY]
    )
    counts = (
        saved_split.rows.groupBy(F.col(presets.TARGET).alias("label"))
        .agg(
            *(
                F.count_if(F.col("split") == subset).alias(subset)
                for subset in ("train", "test")
            )
        )
        .unpivot("label", ["train", "test"], "split", "n_rows")
    )
    share = F.try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy("split")))
    return counts.select("split", "label", "n_rows", share.alias("row_share"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stops to five stratified folds that can be reused across trials."""
    return sampling.stratified_folds(
        _read_labels(spark, data_dir), "label", presets.STOP_KEY
    )


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stops to five equal-sized folds without stratification."""
    return sampling.random_folds(_read_labels(spark, data_dir), presets.STOP_KEY)


def sample_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the deterministic sample of 1,000 labelled stops used for model explanations."""
    output_columns = [
        presets.STOP_KEY,
        presets.TARGET,
        "stop_travtime",
        "stop_network_dist",
    ]
    stops = read_labelled_stops(spark, data_dir).select(*output_columns)
    return sampling.sample_rows(
        stops, presets.STOP_KEY, presets.EXPLANATION_SAMPLE_SIZE
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced and median-frequency class weights to each training stop to offset imbalance."""
    labels = _read_labels(spark, data_dir)
    class_sizes = workspace.checkpoint(
        labels.groupBy("label").agg(F.count("*").alias("class_rows"))
    )
    mean_size, median_size = class_sizes.agg(
        F.avg("class_rows"), F.median("class_rows")
    ).first()
    return lookup(labels, class_sizes, "label").select(
        *labels.columns,
        "class_rows",
        (F.lit(mean_size) / F.col("class_rows")).alias("balanced_weight"),
        (F.lit(median_size) / F.col("class_rows")).alias("median_weight"),
    )
