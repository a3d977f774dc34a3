"""Approximate profiling. Each task emits one fixed-size sketch per column, for any input size.

Sketches are merged in two stages, so no single reducer receives one from every task of a large scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.missing import exported
from stopwise.operators import profile
from stopwise.operators.columns import (
    categorical_columns,
    collect_per_column,
    melt_numeric,
    melt_text,
    attach_column_names,
    numeric_columns,
    lookup_by_column_no,
)

# At 99% confidence, quantile rank error is within 0.04% and distinct count error is within 1.5%.
KLL_SIZE = 8000
HLL_LOG_BUCKETS = 15

_TASKS_PER_MERGE = 500

# Metric name -> (partial aggregate expression, function that merges the partial results).
_AGGREGATES = {
    "n_rows": ("count(*)", "sum"),
    "n_values": ("count(value)", "sum"),
    "min_value": ("min(value)", "min"),
    "max_value": ("max(value)", "max"),
    "total": ("sum(value)", "sum"),
    "levels": (
        f"hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), {HLL_LOG_BUCKETS})",
        "hll_union_agg",
    ),
    "ranks": (f"kll_sketch_agg_double(value, {KLL_SIZE})", "kll_merge_agg_double"),
}
_N_DISTINCT_SQL = "least(n_values, hll_sketch_estimate(levels)) AS n_distinct"


def _aggregate_sketches(melted_df: DataFrame, *metrics: str) -> DataFrame:
    merge_group = F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    return (
        melted_df.withColumn("merge_no", merge_group)
        .groupBy("column_no", "merge_no")
        .agg(*(F.expr(_AGGREGATES[name][0]).alias(name) for name in metrics))
        .groupBy("column_no")
        .agg(
            *(F.expr(f"{_AGGREGATES[name][1]}({name})").alias(name) for name in metrics)
        )
    )


def _quantile_sql(quantile: float, alias: str) -> str:
    return f"kll_sketch_get_quantile_double(ranks, {quantile}D) AS {alias}"


def approx_numeric_profile(df: DataFrame) -> DataFrame:
    """Profile numeric columns: exact count, range and mean; estimated quartiles and cardinality."""
    columns = numeric_columns(df)
    melted_df = melt_numeric(df, columns).filter("value IS NOT NULL")
    exact_metrics = ["n_values", "min_value", "max_value"]
    stats_df = _aggregate_sketches(
        melted_df, *exact_metrics, "total", "levels", "ranks"
    ).selectExpr(
        "column_no",
        *exact_metrics,
        "total / n_values AS mean",
        _N_DISTINCT_SQL,
        _quantile_sql(0.25, "p25"),
        _quantile_sql(0.5, "median"),
        _quantile_sql(0.75, "p75"),
    )
    return attach_column_names(stats_df, columns, ["n_values", "n_distinct"])


def approx_high_cardinality(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each non-numeric column and flag high cardinality."""
    columns = categorical_columns(df)
    sketches_df = _aggregate_sketches(
        melt_text(df, columns, exported), "n_rows", "n_values", "levels"
    )
    counts_df = sketches_df.selectExpr("column_no", "n_rows", _N_DISTINCT_SQL)
    return profile.flag_high_cardinality(
        attach_column_names(counts_df, columns, ["n_rows", "n_distinct"])
    )


def approx_mad_outliers(
    df: DataFrame,
    z_threshold: float = profile.OUTLIER_Z_THRESHOLD,
    min_values: int = profile.OUTLIER_MIN_VALUES,
) -> DataFrame:
    """Count outliers exactly, using an approximate median and median absolute deviation (MAD).

    Each estimate is collected before the next pass, so a column's statistics are consistent.
    """
    columns = numeric_columns(df)
    melted_df = melt_numeric(df, columns).filter("value IS NOT NULL")
    medians = _approx_medians(melted_df, columns, min_values)
    median_expr = lookup_by_column_no([medians.get(name) for name in columns])
    deviations_df = melted_df.withColumns(
        {"value": F.abs(F.col("value") - median_expr), "n": F.lit(1)}
    )
    mads = _approx_medians(deviations_df, columns, min_values)
    return profile.count_outliers(deviations_df, columns, medians, mads, z_threshold)


def _approx_medians(
    melted_df: DataFrame, columns: Sequence[str], min_values: int
) -> dict[str, float]:
    eligible_df = _aggregate_sketches(melted_df, "n_values", "ranks").filter(
        F.col("n_values") >= max(1, min_values)
    )
    rows_by_column = collect_per_column(
        eligible_df.selectExpr("column_no", _quantile_sql(0.5, "median")), columns
    )
    return {name: row["median"] for name, row in rows_by_column.items()}
