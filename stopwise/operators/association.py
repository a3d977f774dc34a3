"""Feature-target association metrics and feature screening.

Rows with a missing target are ignored, and each feature is scored on its non-missing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.missing import answered
from stopwise.functions.sql import quoted
from stopwise.operators.classes import drop_missing_target
from stopwise.operators.columns import (
    categorical_columns,
    melt_numeric,
    melt_text,
    attach_column_names,
    numeric_columns,
)
from stopwise.operators.distribution import value_counts


def _compute_numeric_associations(df: DataFrame, target: str) -> DataFrame:
    """Compute eta squared as ``association`` from each numeric column's per-class moments."""
    columns = numeric_columns(df, exclude=[target])
    labelled_df = drop_missing_target(df, target)
    class_stats_df = (
        melt_numeric(labelled_df, columns, keep=[f"{quoted(target)} AS label"])
        .groupBy("column_no", "label")
        .agg(
            F.expr("count(*) AS n_labelled"),
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    column_window = Window.partitionBy("column_no")
    grand_mean = F.try_divide(
        F.expr("sum(n * mean)").over(column_window), F.sum("n").over(column_window)
    )
    ss_between = "sum(n * (mean - overall) * (mean - overall))"
    is_defined = "sum(n) >= 3 AND count(*) >= 2 AND min(low) < max(high)"
    eta_sq = f"IF({is_defined}, try_divide({ss_between}, {ss_between} + sum(n * variance)), NULL)"
    scores_df = (
        class_stats_df.withColumn("overall", grand_mean)
        .groupBy("column_no")
        .agg(
            F.expr("sum(n_labelled) AS n_labelled"),
            F.expr("sum(n) AS n_rows"),
            F.expr("count_if(n > 0) AS n_classes"),
            F.expr(f"{eta_sq} AS association"),
        )
    )
    named_df = attach_column_names(
        scores_df, columns, ["n_labelled", "n_rows", "n_classes"]
    )
    return named_df.withColumnRenamed("column_name", "feature")


def _compute_categorical_associations(df: DataFrame, target: str) -> DataFrame:
    """Compute bias-corrected Cramér's V (Bergsma 2013) as ``association``.

    Chi-square is computed as ``N * (sum(cell^2 / (level total * class total)) - 1)``, which accounts
    for empty cells without materializing them. Dividing by the class total after aggregating per class
    means the only window partition is one level's classes, even for a column of unique IDs.
    """
    columns = categorical_columns(df, exclude=[target])
    labelled_df = drop_missing_target(df, target)
    contingency_df = (
        melt_text(labelled_df, columns, keep=[f"{quoted(target)} AS label"])
        .groupBy("column_no", "value", "label")
        .agg(F.expr("count(*) AS n_labelled"))
        .withColumn("n", F.expr(f"IF({answered('value')} IS NULL, 0, n_labelled)"))
    )
    level_window = Window.partitionBy("column_no", "value")
    class_stats_df = (
        contingency_df.withColumns(
            {
                "level_total": F.sum("n").over(level_window),
                "first_label": F.min("label").over(level_window),
            }
        )
        .groupBy("column_no", "label")
        .agg(
            F.expr("sum(n_labelled) AS n_labelled"),
            F.expr("sum(n) AS class_total"),
            F.expr("sum(n * try_divide(n, level_total)) AS squares"),
            F.expr("count_if(n > 0 AND label = first_label) AS n_levels"),
            F.expr("max(level_total) AS top_count"),
        )
    )
    column_stats_df = class_stats_df.groupBy("column_no").agg(
        F.expr("sum(n_labelled) AS n_labelled"),
        F.expr("sum(class_total) AS n_rows"),
        F.expr("sum(n_levels) AS n_levels"),
        F.expr("count_if(class_total > 0) AS n_classes"),
        F.expr("max(top_count) AS top_count"),
        F.expr("greatest(0D, sum(try_divide(squares, class_total)) - 1) AS phi_square"),
    )
    r = "(n_levels - 1D)"
    c = "(n_classes - 1D)"
    n = "(n_rows - 1D)"
    is_at_least_2x2 = "n_levels >= 2 AND n_classes >= 2"
    is_defined = f"{is_at_least_2x2} AND greatest(n_levels, n_classes) < n_rows"
    corrected_phi_sq = f"greatest(0D, phi_square - {r} * {c} / {n})"
    divisor = f"least({r} - {r} * {r} / {n}, {c} - {c} * {c} / {n})"
    scores_df = column_stats_df.selectExpr(
        "*",
        f"IF({is_at_least_2x2}, n_rows * phi_square, NULL) AS chi_square",
        f"IF({is_defined}, least(1D, sqrt({corrected_phi_sq} / {divisor})), NULL) AS association",
    )
    count_cols = ["n_labelled", "n_rows", "n_levels", "n_classes", "top_count"]
    return attach_column_names(scores_df, columns, count_cols).withColumnRenamed(
        "column_name", "feature"
    )


def eta_squared(df: DataFrame, target: str) -> DataFrame:
    """Return the fraction of each numeric column's variance that is explained by the target class."""
    scores_df = _compute_numeric_associations(df, target)
    return scores_df.selectExpr(
        "feature", "n_rows", "n_classes", "association AS eta_sq"
    )


def cramers_v(df: DataFrame, target: str) -> DataFrame:
    """Return chi-square and bias-corrected Cramér's V between each non-numeric column and the target."""
    return _compute_categorical_associations(df, target).selectExpr(
        "feature",
        "n_rows",
        "n_levels",
        "n_classes",
        "chi_square",
        "association AS cramers_v",
    )


_MISSING_RATE_SQL = "try_divide(n_labelled - n_rows, n_labelled)"


def top_associations(
    df: DataFrame, target: str, k: int = 20, sparse_rate: float = 0.5
) -> DataFrame:
    """Return the top k numeric and top k categorical features by association with the target.

    Sparse columns are excluded because a few values can fit the target perfectly by chance.
    """
    select_exprs = ["feature", "association", f"{_MISSING_RATE_SQL} AS missing_rate"]
    numeric_df = _compute_numeric_associations(df, target).selectExpr(
        "'eta_sq' AS metric", *select_exprs
    )
    categorical_df = _compute_categorical_associations(df, target).selectExpr(
        "'cramers_v' AS metric", *select_exprs
    )
    rank_window = Window.partitionBy("metric").orderBy(
        F.round("association", 9).desc(), "feature"
    )
    return (
        numeric_df.unionByName(categorical_df)
        .filter(
            F.col("association").isNotNull() & (F.col("missing_rate") < sparse_rate)
        )
        .select(
            "metric",
            "feature",
            "association",
            F.row_number().over(rank_window).alias("rank_no"),
        )
        .filter(F.col("rank_no") <= k)
    )


def screen_features(
    df: DataFrame,
    target: str,
    sparse_rate: float = 0.5,
    constant_share: float = 0.94,
    leak_score: float = 0.95,
) -> DataFrame:
    """Assign each feature the first matching ``verdict``: sparse, near_constant, leak or keep."""
    columns = numeric_columns(df, exclude=[target])
    level_stats_df = (
        value_counts(melt_numeric(drop_missing_target(df, target), columns))
        .filter("value IS NOT NULL")
        .groupBy("column_no")
        .agg(F.count("*").alias("n_levels"), F.max("n").alias("top_count"))
    )
    level_stats_df = attach_column_names(
        level_stats_df, columns, ["n_levels", "top_count"]
    )
    numeric_df = _compute_numeric_associations(df, target).join(
        F.broadcast(level_stats_df.withColumnRenamed("column_name", "feature")),
        "feature",
    )
    features_df = numeric_df.unionByName(
        _compute_categorical_associations(df, target), allowMissingColumns=True
    ).withColumns(
        {
            "missing_rate": F.expr(_MISSING_RATE_SQL),
            "top_share": F.expr("top_count / greatest(n_labelled, 1)"),
        }
    )
    verdict = (
        F.when(F.col("missing_rate") >= sparse_rate, "sparse")
        .when(
            (F.col("top_share") >= constant_share) | (F.col("n_levels") == 1),
            "near_constant",
        )
        .when(F.col("association") >= leak_score, "leak")
        .otherwise("keep")
    )
    return features_df.select(
        "feature", "missing_rate", "top_share", verdict.alias("verdict")
    )
