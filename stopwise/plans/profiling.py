"""Data quality profiling jobs for the raw survey."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stopwise import presets
from stopwise.operators import correlation, duplicates, profile, sketches
from stopwise.operators.columns import numeric_columns, text_columns
from stopwise.operators.distribution import Distribution
from stopwise.plans.inputs import read_survey, standardize_target_column
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import publish


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey's rows and columns, including column counts by type."""
    return profile.table_shape(read_survey(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns: missing, distinct and zero counts, mean, spread and quartiles."""
    return profile.numeric_profile(read_survey(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns: missing and distinct counts, and the three most frequent values."""
    return profile.categorical_profile(read_survey(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values per string column to reveal invalid codes and typos."""
    survey = read_survey(spark, data_dir)
    return profile.top_values(survey, text_columns(survey), 10)


def mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each numeric column by MAD-based robust z-score."""
    return profile.mad_outliers(read_survey(spark, data_dir))


def zero_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric columns in which at least 90% of the values are 0."""
    return profile.zero_inflation(profile.zero_counts(read_survey(spark, data_dir)))


def high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List string columns whose cardinality is too high to encode, using exact counts."""
    return profile.high_cardinality(
        profile.categorical_profile(read_survey(spark, data_dir))
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric columns."""
    return correlation.find_correlated_pairs(read_survey(spark, data_dir))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing rate among labelled stops, and flag those too sparse to keep."""
    return profile.missing_rates(
        standardize_target_column(read_survey(spark, data_dir)), presets.TARGET
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stop ID is unique, and count duplicate rows with and without that key."""
    survey = read_survey(spark, data_dir)
    return duplicates.key_audit(
        survey, presets.STOP_KEY, ignore=[presets.ROW_NUMBER_COLUMN]
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows with a duplicate stop ID, and report whether the duplicates conflict."""
    survey = read_survey(spark, data_dir)
    duplicate_rows = duplicates.duplicate_key_rows(
        survey, presets.STOP_KEY, ignore=[presets.ROW_NUMBER_COLUMN]
    )
    output_columns = [
        presets.STOP_KEY,
        presets.ROW_NUMBER_COLUMN,
        "persid",
        presets.TARGET,
        "stop_travtime",
    ]
    return duplicate_rows.select(*output_columns, "n_copies", "n_versions")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns in a single pass, with approximate quartiles and distinct counts."""
    return sketches.approx_numeric_profile(read_survey(spark, data_dir))


def approx_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag string columns whose cardinality is too high to encode, using approximate counts."""
    return sketches.approx_high_cardinality(read_survey(spark, data_dir))


def approx_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each numeric column using approximate medians."""
    return sketches.approx_mad_outliers(read_survey(spark, data_dir))


def publish_quality_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Publish a table's profiles and a summary of findings as (section, subject, figure) rows.

    The input is scanned three times concurrently: for numeric value counts, string value counts
    and correlations. All other statistics are derived from these results.
    """
    spark = df.sparkSession

    def publish_numeric_reports() -> list[DataFrame]:
        distribution = Distribution.of(df, numeric_columns(df))
        return run_concurrently(
            spark,
            [
                lambda: publish(
                    profile.numeric_profile(df, distribution),
                    f"{out_dir}/numeric_profile",
                ),
                lambda: publish(
                    profile.mad_outliers(df, distribution=distribution),
                    f"{out_dir}/outliers",
                ),
            ],
        )

    (numeric_stats, outliers), categorical_stats, correlations = run_concurrently(
        spark,
        [
            publish_numeric_reports,
            lambda: publish(
                profile.categorical_profile(df), f"{out_dir}/categorical_profile"
            ),
            lambda: publish(
                correlation.find_correlated_pairs(df), f"{out_dir}/correlated_pairs"
            ),
        ],
    )
    missing_stats = numeric_stats.unionByName(
        categorical_stats, allowMissingColumns=True
    ).filter("n_missing > 0")
    findings = union_sections(
        shape=profile.table_shape(df),
        missing=missing_stats.select("column_name", "missing_pct"),
        outliers=outliers.filter("reported").select("column_name", "outlier_pct"),
        high_cardinality=profile.high_cardinality(categorical_stats).select(
            "column_name", "n_distinct"
        ),
        zero_inflated=profile.zero_inflation(numeric_stats).select(
            "column_name", "zero_pct"
        ),
        correlated=correlations.selectExpr("concat(var1, '~', var2)", "r"),
    )
    return publish(findings, f"{out_dir}/findings")


def union_sections(**sections: DataFrame) -> DataFrame:
    """Union two-column DataFrames into one with ``section``, ``subject`` and ``figure`` columns."""
    section_dfs = [
        df.toDF("subject", "figure").selectExpr(
            f"'{section}' AS section", "subject", "double(figure) AS figure"
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def profile_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report shape, missing values, outliers, high cardinality, zero inflation and correlations."""
    out_dir = out_dir or workspace.new_folder_path(spark, "profile")
    return publish_quality_report(read_survey(spark, data_dir), out_dir)
