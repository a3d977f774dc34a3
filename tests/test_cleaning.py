import logging
import re

import numpy as np
import pandas as pd
import pytest

from stopwise import presets
from stopwise.operators import cleaning, profile
from stopwise.plans.cleaning import (
    clean_survey,
    distinct_stops,
    drop_sparse_columns,
    impute_numeric_means,
)
from stopwise.sources.tables import read_published
from tests.support import INF, NAN, assert_rows_equal, column, table

NULL_TOKENS = ["", "Missing", "missing", "N/A", "NA", "n/a"]


def values(df):
    return [list(column_values) for column_values in zip(*df.collect())]


def test_nullifies_sentinels_only_when_all_negatives_are_sentinels(spark):
    df = table(
        spark, "a int, b int, c double", (-1, -1, -99.0), (5, -2, -INF), (None, 5, 1.0)
    )
    cleaned_df = cleaning.nullify_numeric_sentinels(
        df, df.columns, presets.NUMERIC_MISSING_CODES
    )
    assert values(cleaned_df) == [[None, 5, None], [-1, -2, 5], [-99, -INF, 1]]
    assert cleaned_df.dtypes == df.dtypes


def test_cap_iqr_preserves_nulls_and_skips_zero_iqr_columns(spark):
    df = table(
        spark, "a int, b double", *zip([1, 2, 3, 4, 100, None], [0, 0, 0, 0, 9, NAN])
    )
    assert values(cleaning.cap_iqr(df, df.columns)) == [
        [1, 2, 3, 4, 7, None],
        [0, 0, 0, 0, 9, None],
    ]


def test_imputers_change_only_missing_values(spark):
    df = table(
        spark,
        "a int, none double",
        *zip([1, 2, 3, 10, None], [None, NAN, INF, None, None]),
    )
    assert values(cleaning.impute_median(df, df.columns)) == [
        [1, 2, 3, 10, 2.5],
        [None] * 5,
    ]
    assert values(cleaning.impute_mean(df, df.columns)) == [
        [1, 2, 3, 10, 4],
        [None] * 5,
    ]
    assert values(cleaning.impute_positive_median(df, ["none"]))[1] == [0, 0, INF, 0, 0]
    assert values(cleaning.replace_non_finite_with_zero(df))[1] == [
        None,
        0,
        0,
        None,
        None,
    ]


def test_drops_columns_exactly_at_threshold(spark):
    rows = [
        (None, 1, "a", None),
        (NAN, 1, "a", "x"),
        (1.0, 1, "a", "x"),
        (2.0, None, "b", "y"),
    ]
    df = table(spark, "half double, one int, mostly string, t string", *rows)
    assert cleaning.drop_sparse_columns(df).columns == ["one", "mostly", "t"]
    assert cleaning.drop_constant_columns(df).columns == ["half", "mostly", "t"]
    assert cleaning.drop_near_constant(df, share=0.75).columns == ["half", "t"]


def test_drops_rows_with_missing_values_only_in_near_complete_columns(spark, caplog):
    df = spark.range(1000).selectExpr(
        "IF(id = 0, double('nan'), id) AS a", "IF(id > 997, NULL, 'x') AS b"
    )
    with caplog.at_level(logging.INFO, "stopwise"):
        assert cleaning.drop_rows_near_complete(df).count() == 999
    assert "Dropped 1 rows" in caplog.text


def test_impute_departure_falls_back_to_mode_of_rounded_values(spark):
    df = column(spark, "dephr double", [2.5, 1.5, 7.0, 7.0, None])
    imputed_df = cleaning.impute_departure(df, {"dephr": ("absent", "duration", 60)})
    assert values(imputed_df) == [[2.5, 1.5, 7, 7, 2]]


def test_distinct_stops_publishes_all_columns_and_logs_duplicate_count(
    spark, tiny_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "stopwise"):
        n_distinct = distinct_stops(spark, tiny_dir, str(tmp_path)).count()
    survey_df = spark.read.parquet(f"{tiny_dir}/survey_stops.parquet")
    assert f"Removed {survey_df.count() - n_distinct} exact repeats" in caplog.text
    published_df = read_published(spark, f"{tmp_path}/distinct_stops")
    assert published_df.columns == [*survey_df.drop("row_idx").columns, "n_copies"]


def matching_columns(df, pattern, dtype):
    return [name for name in df.select_dtypes(dtype) if re.search(pattern, name)]


def as_rows(df):
    return list(df.astype(object).where(df.notna(), None).itertuples(index=False))


def clean_with_pandas(df):
    for name in matching_columns(df, "", "object"):
        df[name] = df[name].mask(df[name].str.strip().isin(NULL_TOKENS))
    df = df.dropna(subset="stop_mainmode")
    df = df.loc[:, df.isna().mean() < 0.5].copy()
    for name in matching_columns(df, "^veh_|_veh", "number"):
        df[f"{name}_imputed"] = df[name].isna().astype(int)
        df[name] = df[name].fillna(
            df[name][df[name] > 0].median() if "walk" in name else 0
        )
    df = df.fillna(
        dict.fromkeys(matching_columns(df, "^veh_|_veh", "object"), "No Vehicle")
    )
    df["trip_duration"] = df.trip_duration.fillna(df.trip_travtime + df.trip_waittime)
    for prefix in ("stop", "trip"):
        duration = df[f"{prefix}_duration"] = df[f"{prefix}_duration"].fillna(
            df[f"{prefix}_duration"].median()
        )
        for unit, minutes in (("hr", 60), ("time", 1)):
            departure = df[f"{prefix}_dep{unit}"].fillna(
                df[f"{prefix}_arr{unit}"] - duration / minutes
            )
            df[f"{prefix}_dep{unit}"] = departure.fillna(departure.round().mode()[0])
    df = df.fillna(
        {
            name: df[name].mode()[0]
            for name in matching_columns(df, "^(stop|trip)_", "object")
        }
    )
    df = df.dropna(subset=df.columns[df.isna().mean() <= 0.001])
    for name in matching_columns(df, presets.NON_NEGATIVE_COLUMNS[0], "number"):
        if df[name][df[name] < 0].isin(presets.NUMERIC_MISSING_CODES).all():
            df[name] = df[name].mask(df[name] < 0)
    for name in matching_columns(df, "", "object"):
        df[name] = df[name].mask(df[name].isin(presets.TEXT_MISSING_CODES))
    for name in ("veh_vehyear", "veh_engine", "veh_seats", "trip_stated_dist"):
        extracted = df[name].str.replace(",", "").str.extract(r"(-?[0-9]*\.?[0-9]+)")
        df[name] = extracted[0].astype(float)
    df = df.drop(columns="row_idx").drop_duplicates()
    for name in matching_columns(
        df, "^(?!.*(dist|time|duration|fare|cost|amount))", "number"
    ):
        q1, q3 = df[name][np.isfinite(df[name])].quantile([0.25, 0.75])
        if q3 > q1:
            df[name] = (
                df[name].astype(float).clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            )
    return df


def test_clean_survey_matches_pandas_reference(spark, small_dir):
    expected = clean_with_pandas(pd.read_parquet(f"{small_dir}/survey_stops.parquet"))
    cleaned_df = clean_survey(spark, small_dir)
    assert cleaned_df.columns == list(expected)
    assert_rows_equal(cleaned_df, as_rows(expected))
    expected_missing = [
        (name, n, 100 * n / len(expected))
        for name, n in expected.isna().sum().items()
        if n
    ]
    assert_rows_equal(profile.remaining_missing(cleaned_df), expected_missing)


def test_column_sparsity_is_computed_on_labelled_stops(spark, tiny_dir):
    rates_df = profile.missing_rates(
        spark.read.parquet(f"{tiny_dir}/survey_stops.parquet"), "stop_mainmode"
    )
    dense_stats = rates_df.where("NOT sparse").collect()
    result_df = drop_sparse_columns(spark, tiny_dir)
    assert (
        set(result_df.columns) == {row.column_name for row in dense_stats}
        and len(dense_stats) < 179
    )
    assert result_df.count() == dense_stats[0].n_rows


def test_mean_imputation_matches_pandas_reference(spark, tiny_dir):
    raw_pdf = pd.read_parquet(f"{tiny_dir}/survey_stops.parquet").set_index(
        ["stopid", "row_idx"]
    )
    numeric_pdf = (
        raw_pdf.select_dtypes("number")
        .replace([INF, -INF], NAN)
        .loc[:, lambda df: df.nunique() > 1]
    )
    expected = numeric_pdf.fillna(numeric_pdf.mean()).reset_index()
    assert_rows_equal(impute_numeric_means(spark, tiny_dir), as_rows(expected))
