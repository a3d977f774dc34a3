"""Feature screening jobs: association with travel mode, collinearity and columns to exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise import presets
from stopwise.operators import association, classes
from stopwise.operators.columns import drop_matching
from stopwise.operators.correlation import CollinearityTree
from stopwise.plans.inputs import read_survey, standardize_target_column


def _read_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_matching(read_survey(spark, data_dir), presets.INDEX_COLUMN_PATTERNS)


def rank_mode_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 numeric and top 20 categorical features by association with travel mode."""
    return association.top_associations(
        standardize_target_column(_read_attributes(spark, data_dir)), presets.TARGET
    )


def eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of each numeric column's variance explained by travel mode."""
    return association.eta_squared(
        standardize_target_column(_read_attributes(spark, data_dir)), presets.TARGET
    )


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V between each string column and travel mode."""
    return association.cramers_v(
        standardize_target_column(_read_attributes(spark, data_dir)), presets.TARGET
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are too sparse, are nearly constant or leak the target."""
    return association.screen_features(
        standardize_target_column(_read_attributes(spark, data_dir)), presets.TARGET
    )


def class_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize travel mode class imbalance: counts, shares, cumulative shares and rare classes."""
    return classes.class_pareto(
        standardize_target_column(read_survey(spark, data_dir)), presets.TARGET
    )


def collinearity_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dendrogram showing which numeric columns are collinear, and how strongly."""
    return CollinearityTree.of(_read_attributes(spark, data_dir)).merge_tree()


def collinearity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collinear numeric columns and select the most complete column in each cluster."""
    return CollinearityTree.of(_read_attributes(spark, data_dir)).clusters()
