"""Survey cleaning jobs: one per cleaning step, plus the full pipeline."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise import presets
from stopwise.functions.missing import answered
from stopwise.functions.sql import quoted
from stopwise.operators import cleaning, profile
from stopwise.operators.classes import drop_missing_target
from stopwise.operators.columns import (
    drop_matching,
    match_names,
    numeric_columns,
    select_columns,
    text_columns,
)
from stopwise.operators.duplicates import distinct_rows
from stopwise.plans.inputs import read_survey, standardize_target_column
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import publish

log = logging.getLogger(__name__)


def _select_with_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the row ID columns followed by ``columns``."""
    return df.selectExpr(
        *map(quoted, [presets.STOP_KEY, presets.ROW_NUMBER_COLUMN, *columns])
    )


def _impute_vehicle_columns(df: DataFrame) -> DataFrame:
    columns = match_names(df.columns, presets.VEHICLE_COLUMN_PATTERNS)
    numeric_cols = match_names(numeric_columns(df), presets.VEHICLE_COLUMN_PATTERNS)
    flagged_df = cleaning.add_imputation_flags(df, numeric_cols)
    walk_imputed_df = cleaning.impute_positive_median(
        flagged_df, match_names(numeric_cols, presets.VEHICLE_WALK_COLUMN_PATTERNS)
    )
    return cleaning.fill_structural(walk_imputed_df, columns, presets.NO_VEHICLE)


def _impute_trip_timing(df: DataFrame) -> DataFrame:
    duration_imputed_df = cleaning.impute_duration(df, presets.DURATION_PARTS)
    return cleaning.impute_departure(duration_imputed_df, presets.DEPARTURE_TIME_INPUTS)


def _get_journey_category_columns(df: DataFrame) -> list[str]:
    return match_names(
        text_columns(df, exclude=[presets.TARGET]), ["^trip_", "^stop_(?!veh)"]
    )


def _get_non_negative_columns(df: DataFrame) -> list[str]:
    return match_names(numeric_columns(df), presets.NON_NEGATIVE_COLUMNS)


def _get_numeric_text_columns(df: DataFrame) -> list[str]:
    string_cols = text_columns(df)
    return [
        name
        for pattern in presets.NUMERIC_TEXT_COLUMNS
        for name in match_names(string_cols, [pattern])
    ]


def _get_short_tailed_columns(df: DataFrame) -> list[str]:
    excluded_cols = match_names(
        df.columns, [*presets.LONG_TAILED_COLUMNS, *presets.INDEX_COLUMN_PATTERNS]
    )
    return numeric_columns(df, exclude=excluded_cols)


def _publish_distinct_rows(df: DataFrame, path: str) -> DataFrame:
    deduped_df = publish(
        distinct_rows(
            drop_matching(df, presets.INDEX_COLUMN_PATTERNS), presets.STOP_KEY
        ),
        path,
    )
    n_removed = deduped_df.selectExpr("coalesce(sum(n_copies - 1), 0)").first()[0]
    log.info("Removed %d exact repeats", n_removed)
    return deduped_df


def _prepare_labelled_rows(survey_df: DataFrame) -> DataFrame:
    survey_df = standardize_target_column(survey_df)
    n_unlabelled = survey_df.filter(f"{answered(presets.TARGET)} IS NULL").count()
    log.info("Removed %d rows without a travel mode", n_unlabelled)
    return cleaning.normalize_null_tokens(
        drop_missing_target(survey_df, presets.TARGET), learn=True
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stops without a travel mode, then drop sparsely populated columns."""
    return cleaning.drop_sparse_columns(
        _prepare_labelled_rows(read_survey(spark, data_dir))
    )


def fill_vehicle_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vehicle columns for stops made without a vehicle, and flag imputed numeric values."""
    imputed_df = _impute_vehicle_columns(read_survey(spark, data_dir))
    return _select_with_ids(
        imputed_df, match_names(imputed_df.columns, presets.VEHICLE_COLUMN_PATTERNS)
    )


def repair_trip_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing durations and departure times from related columns, or use typical values."""
    timing_cols = [
        f"{prefix}_{suffix}"
        for prefix in ("stop", "trip")
        for suffix in ("duration", "dephr", "deptime")
    ]
    return _select_with_ids(
        _impute_trip_timing(read_survey(spark, data_dir)), timing_cols
    )


def impute_commonest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical stop and trip columns with their most frequent value."""
    survey_df = read_survey(spark, data_dir)
    columns = _get_journey_category_columns(survey_df)
    return cleaning.impute_mode(_select_with_ids(survey_df, columns), columns)


def impute_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric table for analysis: drop constant columns and mean-impute missing values."""
    survey_df = read_survey(spark, data_dir)
    non_constant_df = cleaning.drop_constant_columns(
        select_columns(survey_df, kind="numeric")
    )
    columns = drop_matching(non_constant_df, presets.INDEX_COLUMN_PATTERNS).columns
    return cleaning.impute_mean(_select_with_ids(survey_df, columns), columns)


def drop_rows_near_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with missing values in columns that are almost fully populated."""
    filtered_df = cleaning.drop_rows_near_complete(read_survey(spark, data_dir))
    return _select_with_ids(filtered_df, [presets.TARGET])


def null_numeric_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels with null in numeric columns that cannot be negative."""
    survey_df = read_survey(spark, data_dir)
    columns = _get_non_negative_columns(survey_df)
    selected_df = _select_with_ids(survey_df, columns)
    return cleaning.nullify_numeric_sentinels(
        selected_df, columns, presets.NUMERIC_MISSING_CODES
    )


def null_text_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens and missing-value sentinels with null in all string columns."""
    normalized_df = cleaning.normalize_null_tokens(read_survey(spark, data_dir))
    return cleaning.nullify_string_sentinels(normalized_df, presets.TEXT_MISSING_CODES)


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric values from vehicle and distance columns stored as strings."""
    survey_df = read_survey(spark, data_dir)
    columns = _get_numeric_text_columns(survey_df)
    return cleaning.coerce_numeric_text(_select_with_ids(survey_df, columns), columns)


def distinct_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop row numbers and exact repeats, and publish the rest with all its columns."""
    out_dir = out_dir or workspace.new_folder_path(spark, "distinct")
    deduped_df = _publish_distinct_rows(
        read_survey(spark, data_dir), f"{out_dir}/distinct_stops"
    )
    return deduped_df.select(
        presets.STOP_KEY, "persid", presets.TARGET, "stop_travtime", "n_copies"
    )


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers to the IQR fences, skipping columns that are naturally long-tailed."""
    survey_df = read_survey(spark, data_dir)
    columns = _get_short_tailed_columns(survey_df)
    return cleaning.cap_iqr(_select_with_ids(survey_df, columns), columns)


def clean_table(survey_df: DataFrame) -> DataFrame:
    """Apply all cleaning steps in order, fitting each on the output of the previous step.

    Sentinels are nullified after imputation, so they remain visible as missing values. The
    expensive null-token scan runs once, and the data is written once, after deduplication.
    """
    spark = survey_df.sparkSession
    dense_df = cleaning.drop_sparse_columns(_prepare_labelled_rows(survey_df))
    # Safe to run concurrently: vehicle and timing imputation never read or modify journey categories.
    imputed_df, modes = run_concurrently(
        spark,
        [
            lambda: _impute_trip_timing(_impute_vehicle_columns(dense_df)),
            lambda: cleaning.compute_text_modes(
                dense_df, _get_journey_category_columns(dense_df)
            ),
        ],
    )
    filtered_df = cleaning.drop_rows_near_complete(
        cleaning.fill_missing(imputed_df, modes)
    )
    nullified_df = cleaning.nullify_numeric_sentinels(
        filtered_df,
        _get_non_negative_columns(filtered_df),
        presets.NUMERIC_MISSING_CODES,
    )
    nullified_df = cleaning.nullify_string_sentinels(
        nullified_df, presets.TEXT_MISSING_CODES
    )
    typed_df = cleaning.coerce_numeric_text(
        nullified_df, _get_numeric_text_columns(nullified_df)
    )
    deduped_df = _publish_distinct_rows(
        typed_df, workspace.new_folder_path(spark, "cleaning")
    ).drop("n_copies")
    return cleaning.cap_iqr(deduped_df, _get_short_tailed_columns(deduped_df))


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline on the raw survey."""
    return clean_table(read_survey(spark, data_dir))


def remaining_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that still have missing values after cleaning."""
    return profile.remaining_missing(clean_survey(spark, data_dir))
