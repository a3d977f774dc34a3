"""Data-quality reports with one row per column. Statistics are exact and unrounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.missing import answered, as_stored, exported, finite, not_nan
from stopwise.functions.sql import literal, quoted
from stopwise.operators.columns import (
    ColumnRule,
    categorical_columns,
    aggregate_columns,
    melt_numeric,
    melt_text,
    attach_column_names,
    numeric_columns,
    lookup_by_column_no,
)
from stopwise.operators.distribution import (
    Distribution,
    commonest,
    mean_and_sd,
    median_centred_sums,
    value_counts,
)

# Outlier threshold in MADs from the median, and the minimum values a column needs to be checked.
OUTLIER_Z_THRESHOLD = 7
OUTLIER_MIN_VALUES = 30


def table_shape(df: DataFrame) -> DataFrame:
    """Count rows, columns, numeric columns and non-numeric columns, as ``subject`` and ``n`` pairs."""
    n_numeric = len(numeric_columns(df))
    counts_df = df.selectExpr(
        "count(*) AS `rows`",
        f"{len(df.columns)}L AS `columns`",
        f"{n_numeric}L AS `numeric`",
        f"{len(df.columns) - n_numeric}L AS non_numeric",
    )
    return counts_df.unpivot([], counts_df.columns, "subject", "n")


def numeric_profile(
    df: DataFrame, distribution: Distribution | None = None
) -> DataFrame:
    """Profile numeric columns: missing, distinct and zero counts, mean, SD, range and quartiles."""
    distribution = distribution or Distribution.of(df, numeric_columns(df))
    quartiles_df = distribution.quantiles(p25=0.25, median=0.5, p75=0.75).drop(
        "n_values"
    )
    aggregates_df = (
        distribution.counts.join(F.broadcast(quartiles_df), "column_no", "left")
        .groupBy("column_no")
        .agg(
            F.expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
            F.expr("sum(IF(value = 0, n, 0)) AS n_zero"),
            *median_centred_sums(),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            *(F.max(name).alias(name) for name in ("p25", "median", "p75")),
        )
    )
    count_columns = ["n_values", "n_missing", "n_distinct", "n_zero"]
    stats_df = aggregates_df.select("*", *mean_and_sd("n_values"))
    return attach_column_names(
        stats_df, distribution.columns, count_columns
    ).selectExpr(
        "column_name",
        "n_values",
        "n_missing",
        "try_divide(100D * n_missing, n_values + n_missing) AS missing_pct",
        "n_distinct",
        "n_zero",
        "try_divide(100D * n_zero, n_values + n_missing) AS zero_pct",
        "mean",
        "sd",
        "min_value",
        "p25",
        "median",
        "p75",
        "max_value",
    )


def top_values(
    df: DataFrame, columns: Sequence[str], k: int, rule: ColumnRule = exported
) -> DataFrame:
    """Return the k most frequent values of each column, one row per value."""
    ranked_df = commonest(value_counts(melt_text(df, columns, rule)), k).filter(
        "rank_no > 0"
    )
    column_name = lookup_by_column_no(columns, "string").alias("column_name")
    return ranked_df.select(column_name, "rank_no", "value", F.col("n").alias("n_rows"))


def categorical_profile(
    df: DataFrame, k: int = 3, rule: ColumnRule = exported
) -> DataFrame:
    """Profile non-numeric columns: missing and distinct counts, and the k most frequent values."""
    columns = categorical_columns(df)
    counts_df = value_counts(melt_text(df, columns, rule))
    totals_df = counts_df.groupBy("column_no").agg(
        F.expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
        F.expr("count(value) AS n_distinct"),
    )
    top_k_df = (
        commonest(counts_df, k)
        .groupBy("column_no")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(rank_no, struct(value, n)))) AS top"
            )
        )
    )
    stats_df = totals_df.join(F.broadcast(top_k_df), "column_no", "left")

    def build_pct_sql(count_sql: str) -> str:
        return f"try_divide(100D * {count_sql}, n_values + n_missing)"

    return attach_column_names(
        stats_df, columns, ["n_values", "n_missing", "n_distinct"]
    ).selectExpr(
        "column_name",
        "n_values",
        "n_missing",
        f"{build_pct_sql('n_missing')} AS missing_pct",
        "n_distinct",
        *(
            expr
            for rank in range(1, k + 1)
            for expr in (
                f"top[{rank}].value AS top{rank}_value",
                f"top[{rank}].n AS top{rank}_count",
                f"{build_pct_sql(f'top[{rank}].n')} AS top{rank}_pct",
            )
        ),
    )


def count_outliers(
    deviations_df: DataFrame,
    columns: Sequence[str],
    medians: dict[str, float],
    mads: dict[str, float],
    z: float,
) -> DataFrame:
    """Count outliers per column, given ``n`` rows at each absolute deviation (``value``) from the median."""
    mad = lookup_by_column_no([mads.get(name) for name in columns])
    is_outlier = F.try_divide("value", mad) > z
    counts_df = deviations_df.groupBy("column_no").agg(
        F.sum("n").alias("n_values"),
        lookup_by_column_no([medians.get(name) for name in columns]).alias("median"),
        mad.alias("mad"),
        F.sum(F.col("n") * is_outlier.cast("long")).alias("n_outliers"),
    )
    return attach_column_names(counts_df, columns, ["n_values"]).withColumn(
        "outlier_pct", F.expr("try_divide(100D * n_outliers, n_values)")
    )


def mad_outliers(
    df: DataFrame,
    z: float = OUTLIER_Z_THRESHOLD,
    min_values: int = OUTLIER_MIN_VALUES,
    min_pct: float = 1,
    distribution: Distribution | None = None,
) -> DataFrame:
    """Count the values more than z unscaled median absolute deviations from the median."""
    distribution = distribution or Distribution.of(df, numeric_columns(df))
    medians = distribution.medians(min_values)
    deviations = distribution.distances(medians)
    report_df = count_outliers(
        deviations.counts, deviations.columns, medians, deviations.medians(), z
    )
    is_reported = F.coalesce(F.round("outlier_pct", 3) >= min_pct, F.lit(False))
    return report_df.withColumn("reported", is_reported)


def flag_high_cardinality(
    counts_df: DataFrame, max_levels: int = 100, max_pct: float = 50
) -> DataFrame:
    """Flag columns with too many levels to encode, based on ``n_rows`` and ``n_distinct``."""
    distinct_pct_sql = "100D * n_distinct / greatest(n_rows, 1)"
    return counts_df.selectExpr(
        "column_name",
        "n_rows",
        "n_distinct",
        f"{distinct_pct_sql} AS distinct_pct",
        f"n_distinct > {max_levels} OR round({distinct_pct_sql}, 2) > {max_pct} AS high_cardinality",
    )


def high_cardinality(profile_df: DataFrame) -> DataFrame:
    """Return the columns of a categorical profile that have too many levels to encode."""
    counts_df = profile_df.withColumn("n_rows", F.expr("n_values + n_missing"))
    return (
        flag_high_cardinality(counts_df)
        .filter("high_cardinality")
        .drop("high_cardinality")
    )


def zero_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_values`` and ``n_zero`` for numeric columns without the cost of a full profile."""
    columns = numeric_columns(df)
    counts_df = (
        melt_numeric(df, columns)
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS n_values"), F.expr("count_if(value = 0) AS n_zero")
        )
    )
    return attach_column_names(counts_df, columns, ["n_values", "n_zero"])


def zero_inflation(counts_df: DataFrame, min_pct: float = 90) -> DataFrame:
    """Filter ``zero_counts`` or a numeric profile to columns with at least ``min_pct`` percent zeros."""
    zero_pct_df = counts_df.selectExpr(
        "column_name",
        "n_values",
        "n_zero",
        "try_divide(100D * n_zero, n_values) AS zero_pct",
    )
    return zero_pct_df.filter(F.round("zero_pct", 2) >= min_pct)


def missing_counts(
    df: DataFrame,
    numeric_rule: ColumnRule = not_nan,
    text_rule: ColumnRule = as_stored,
    counted: str = "true",
) -> DataFrame:
    """Count missing values per column among the rows that match the SQL predicate ``counted``.

    ``n_rows`` is the number of matching rows and ``n_removed`` the number for which it is false.
    """
    numeric_cols = numeric_columns(df)
    text_cols = categorical_columns(df)
    value_exprs = [numeric_rule(f"double({quoted(name)})") for name in numeric_cols]
    value_exprs += [text_rule(f"string({quoted(name)})") for name in text_cols]
    counts_df = aggregate_columns(
        df.withColumn("_counted", F.expr(counted)),
        [f"count(IF(_counted, {expr}, NULL))" for expr in value_exprs or ["NULL"]],
        ["count_if(NOT _counted) AS n_removed", "count_if(_counted) AS n_rows"],
    ).selectExpr("column_no", "n_removed", "n_rows", "n_rows - total AS n_missing")
    return attach_column_names(
        counts_df, numeric_cols + text_cols, ["n_removed", "n_rows", "n_missing"]
    )


def missing_rates(df: DataFrame, target: str, sparse_rate: float = 0.5) -> DataFrame:
    """Rank all columns by missing rate, considering only rows with a non-missing target."""
    counts_df = missing_counts(
        df, finite, answered, f"{answered(quoted(target))} IS NOT NULL"
    )
    rate_sql = "try_divide(n_missing, n_rows)"
    return counts_df.withColumns(
        {
            "missing_rate": F.expr(rate_sql),
            "sparse": F.expr(f"coalesce({rate_sql} >= {literal(sparse_rate)}, false)"),
            "rank_no": F.row_number().over(
                Window.orderBy(F.desc("n_missing"), "column_name")
            ),
        }
    )


def remaining_missing(df: DataFrame) -> DataFrame:
    """Return the columns that still contain null or NaN, with the missing count and percentage."""
    missing_df = missing_counts(df).filter("n_missing > 0")
    return missing_df.selectExpr(
        "column_name", "n_missing", "100D * n_missing / n_rows AS missing_pct"
    )


def describe(df: DataFrame) -> DataFrame:
    """Summarize each column: ``kind``, missing count, and distinct count (text) or range and mean (numeric)."""
    numeric_cols = numeric_columns(df)
    text_cols = categorical_columns(df)
    numeric_df = (
        melt_numeric(df, numeric_cols)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean"),
        )
    )
    text_df = (
        value_counts(melt_text(df, text_cols))
        .groupBy("column_no")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
        )
    )
    text_summary_df, numeric_summary_df = (
        attach_column_names(stats_df, names, ["n_rows", "n_missing"]).selectExpr(
            "column_name", f"'{kind}' AS kind", "* EXCEPT (column_name)"
        )
        for kind, stats_df, names in (
            ("text", text_df, text_cols),
            ("numeric", numeric_df, numeric_cols),
        )
    )
    return text_summary_df.unionByName(numeric_summary_df, allowMissingColumns=True)
