"""Classification metrics, computed for any number of models, roles or folds at once.

Predictions are aggregated once, by ``confusion_counts``. The other operators take those counts, whose
size depends on the number of groups and classes but not on the number of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions import tails

# Per-class metrics; each is null where undefined.
_PRECISION_SQL = "try_divide(tp, n_predicted)"
_RECALL_SQL = "try_divide(tp, support)"
_F1_SQL = "IF(tp > 0, 2 * tp / (support + n_predicted), NULL)"
_MACRO_METRICS = {
    "macro_precision": _PRECISION_SQL,
    "macro_recall": _RECALL_SQL,
    "macro_f1": _F1_SQL,
}

MIN_P_VALUE = 1e-12


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group, ``truth`` and ``predicted``, excluding rows where either label is null."""
    valid_df = predictions_df.filter("truth IS NOT NULL AND predicted IS NOT NULL")
    return valid_df.groupBy(*by, "truth", "predicted").agg(F.count("*").alias("n_rows"))


def per_class_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``support``, ``n_predicted`` and true positives (``tp``) per group and ``label``."""
    unpivot_labels_sql = """inline(array(
        struct(truth AS label, n_rows AS support, 0L AS n_predicted),
        struct(predicted AS label, 0L AS support, n_rows AS n_predicted)))"""
    return (
        counts_df.selectExpr(*by, "truth = predicted AS correct", unpivot_labels_sql)
        .groupBy(*by, "label")
        .agg(
            F.expr("sum(support) AS support"),
            F.expr("sum(n_predicted) AS n_predicted"),
            F.expr("sum(IF(correct, support, 0)) AS tp"),
        )
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand the counts to a dense square matrix per group, with one row per cell, including zeros."""
    group_window = Window.partitionBy(*by)
    labels = F.array_union(
        *(F.collect_set(name).over(group_window) for name in ("truth", "predicted"))
    )
    is_first = F.row_number().over(group_window.orderBy("truth", "predicted")) == 1
    # Explode the first row of each group into every cell; it adds 0 to all cells but its own.
    return (
        counts_df.withColumn("labels", F.when(is_first, labels))
        .withColumn("down", F.expr("explode(coalesce(labels, array(truth)))"))
        .withColumn("across", F.expr("explode(coalesce(labels, array(predicted)))"))
        .groupBy(*by, "down", "across")
        .agg(
            F.expr("sum(IF(down = truth AND across = predicted, n_rows, 0)) AS n_rows")
        )
        .withColumnsRenamed({"down": "truth", "across": "predicted"})
    )


def class_diagnostics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest statistics for each class; null where the denominator is 0."""
    class_counts_df = (
        per_class_counts(counts_df, by)
        .withColumn("n", F.sum("support").over(Window.partitionBy(*by)))
        .withColumn("tn", F.expr("n - support - n_predicted + tp"))
    )
    specificity_sql = "try_divide(tn, n - support)"
    return class_counts_df.selectExpr(
        *by,
        "label",
        "tp",
        "n_predicted - tp AS fp",
        "support - tp AS fn",
        "tn",
        f"{_PRECISION_SQL} AS class_precision",
        f"{_RECALL_SQL} AS class_recall",
        f"{specificity_sql} AS specificity",
        "try_divide(tn, n - n_predicted) AS npv",
        f"{_F1_SQL} AS f1",
        "support / n AS prevalence",
        "tp / n AS detection_rate",
        "n_predicted / n AS detection_prevalence",
        f"({_RECALL_SQL} + {specificity_sql}) / 2 AS balanced_accuracy",
    )


def class_reports(matrix_df: DataFrame) -> DataFrame:
    """Return each class's confusion row and metrics from each ``model``'s dense ``confusion_matrix``."""
    confusion_row_sql = (
        "sort_array(collect_list(struct(predicted, n_rows))).n_rows AS confusion_row"
    )
    matrix_rows_df = matrix_df.groupBy("model", F.col("truth").alias("label")).agg(
        F.expr(confusion_row_sql)
    )
    return (
        per_class_counts(matrix_df, ["model"])
        .join(matrix_rows_df, ["model", "label"])
        .selectExpr(
            *(
                "model",
                "label",
                "support",
                "confusion_row",
                "n_predicted",
                "tp AS n_correct",
            ),
            f"{_PRECISION_SQL} AS class_precision",
            f"{_RECALL_SQL} AS class_recall",
            f"{_F1_SQL} AS f1",
        )
    )


def summary_metrics(
    class_counts_df: DataFrame, by: Sequence[str] = (), n_classes: Column | None = None
) -> DataFrame:
    """Compute accuracy, macro precision, recall and F1, and support-weighted F1.

    Undefined per-class metrics count as 0. Macro averages divide by ``n_classes``, which defaults to
    the number of labels in the group.
    """
    totals_df = class_counts_df.groupBy(*by).agg(
        F.expr("int(count(*)) AS n_classes"),
        F.expr("int(count_if(support > 0)) AS n_true_classes"),
        F.expr("coalesce(sum(support), 0) AS n_rows"),
        F.expr("try_divide(sum(tp), sum(support)) AS accuracy"),
        *(
            F.expr(f"sum(coalesce({expr}, 0)) AS {name}")
            for name, expr in _MACRO_METRICS.items()
        ),
        F.expr(
            f"try_divide(sum(support * coalesce({_F1_SQL}, 0)), sum(support)) AS weighted_f1"
        ),
    )
    if n_classes is not None:
        totals_df = totals_df.withColumn("n_classes", n_classes.cast("int"))
    return totals_df.withColumns(
        {name: F.try_divide(name, "n_classes") for name in _MACRO_METRICS}
    )


def _count_distinct_labels(class_counts_df: DataFrame) -> Column:
    """Return a scalar subquery that counts the distinct labels across all groups."""
    return class_counts_df.select(F.count_distinct("label")).scalar()


def macro_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute macro precision, recall and F1 under each ``convention`` for undefined class metrics.

    ``all_zero`` treats them as 0 and averages over the labels of all groups, ``truth_zero`` treats
    them as 0 and averages over the group's true labels, and ``skip`` excludes them from the average.
    """
    class_counts_df = per_class_counts(counts_df, by)
    totals_df = class_counts_df.groupBy(*by).agg(
        F.expr("count(*) AS n_own"),
        F.expr("count_if(support > 0) AS n_true"),
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS sum_{name}")
            for name, expr in _MACRO_METRICS.items()
        ),
        *(F.expr(f"avg({expr}) AS {name}") for name, expr in _MACRO_METRICS.items()),
    )

    def build_averages_sql(denominator: str) -> str:
        return ", ".join(f"sum_{name} / {denominator}" for name in _MACRO_METRICS)

    metric_names = ", ".join(_MACRO_METRICS)
    return totals_df.withColumn(
        "n_all", _count_distinct_labels(class_counts_df)
    ).selectExpr(
        *by,
        f"""stack(3,
            'all_zero', int(n_all), {build_averages_sql("n_all")},
            'truth_zero', int(n_true), {build_averages_sql("n_true")},
            'skip', int(n_own), {metric_names}) AS (convention, n_classes, {metric_names})""",
    )


def compare_models(counts_df: DataFrame) -> DataFrame:
    """Score and rank each ``model`` on five metrics, using the same set of classes for all models."""
    class_counts_df = per_class_counts(counts_df, ["model"])
    metrics_df = summary_metrics(
        class_counts_df, ["model"], _count_distinct_labels(class_counts_df)
    )
    rank_window = Window.partitionBy("metric").orderBy(F.round("score", 9).desc())
    long_df = metrics_df.unpivot(
        "model", ["accuracy", *_MACRO_METRICS, "weighted_f1"], "metric", "score"
    )
    return long_df.withColumn("rank_no", F.rank().over(rank_window))


def build_run_documents(counts_df: DataFrame) -> DataFrame:
    """Build one nested row per ``model`` with overall metrics, per-class metrics and confusion rows."""
    matrix_rows_df = counts_df.groupBy("model", F.col("truth").alias("label")).agg(
        F.expr("map_from_entries(collect_list(struct(predicted, n_rows))) AS answers")
    )
    class_struct = f"""struct(label, {_PRECISION_SQL} AS class_precision, {_RECALL_SQL} AS class_recall,
        {_F1_SQL} AS f1, answers)"""
    label_comparator = "(a, b) -> int(a.label > b.label) - int(a.label < b.label)"
    documents_df = (
        per_class_counts(counts_df, ["model"])
        .join(matrix_rows_df, ["model", "label"], "left")
        .groupBy("model")
        .agg(
            F.expr("sum(tp) / sum(support) AS accuracy"),
            F.expr("sum(tp) / sum(support) AS micro_f1"),
            F.expr(f"avg({_F1_SQL}) AS macro_f1"),
            F.expr(f"avg({_RECALL_SQL}) AS balanced_accuracy"),
            F.expr(
                f"array_sort(collect_list({class_struct}), {label_comparator}) AS classes"
            ),
        )
    )
    classes_sql = """transform(classes, own -> struct(
        own.label AS label,
        transform(classes, other -> coalesce(own.answers[other.label], 0L)) AS confusion_row,
        own.class_precision AS class_precision, own.class_recall AS class_recall, own.f1 AS f1))"""
    return documents_df.withColumn("classes", F.expr(classes_sql))


def _compute_significance(
    n: int, right: int, rate: float, mcnemar: float | None, n_pairs: int
) -> tuple:
    p_value = tails.chi_square_tail(mcnemar, n_pairs) if n_pairs else None
    return (
        *tails.clopper_pearson(right, n),
        tails.binomial_log10_tail(right, n, rate),
        0.0 if p_value is not None and p_value < MIN_P_VALUE else p_value,
    )


def overall_agreement(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, its exact confidence interval, Cohen's kappa, and binomial and McNemar tests."""
    squared_diff_sql = "pow(sum(IF(truth < predicted, n_rows, -n_rows)), 2)"
    mcnemar_terms_df = counts_df.groupBy(
        *by, F.array_sort(F.array("truth", "predicted"))
    ).agg(
        F.expr(f"{squared_diff_sql} / sum(IF(truth = predicted, NULL, n_rows)) AS term")
    )
    totals_df = (
        per_class_counts(counts_df, by)
        .unionByName(mcnemar_terms_df.select(*by, "term"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.expr("sum(support) AS n_rows"),
            F.expr("sum(tp) AS n_right"),
            F.expr(
                "sum(double(support) * n_predicted) / pow(sum(support), 2) AS chance"
            ),
            F.expr("max(support) / sum(support) AS no_information_rate"),
            F.expr("int(count(term)) AS n_pairs"),
            F.expr("sum(term) AS mcnemar"),
        )
        .filter("n_rows > 0")
    )
    # The Python UDF runs on one aggregated row per group, not on every prediction.
    stats_udf = F.udf(
        _compute_significance,
        "low double, high double, log10_p double, p double",
        useArrow=True,
    )
    input_columns = ("n_rows", "n_right", "no_information_rate", "mcnemar", "n_pairs")
    return totals_df.withColumn("tests", stats_udf(*input_columns)).selectExpr(
        *by,
        "n_rows",
        "n_right / n_rows AS accuracy",
        "try_divide(n_right / n_rows - chance, 1 - chance) AS kappa",
        "no_information_rate",
        "tests.low AS accuracy_lower",
        "tests.high AS accuracy_upper",
        "tests.log10_p AS accuracy_log10_p",
        "n_pairs",
        "mcnemar",
        "tests.p AS mcnemar_p",
    )


def prediction_diversity(counts_df: DataFrame) -> DataFrame:
    """Average per-fold statistics that show whether each ``model`` collapses to the majority classes."""
    n_classes = F.expr(
        "size(collect_set(IF(support > 0, label, NULL)) OVER (PARTITION BY model))"
    )
    class_counts_df = per_class_counts(counts_df, ["model", "fold"]).withColumn(
        "n_classes", n_classes
    )
    fold_stats_df = class_counts_df.groupBy("model", "fold", "n_classes").agg(
        F.expr("count_if(n_predicted > 0) AS n_answers"),
        F.expr("count_if(support > 0) AS n_present"),
        F.expr(f"100 * min({_RECALL_SQL}) AS recall_min"),
        F.expr(f"100 * max({_RECALL_SQL}) AS recall_max"),
        F.expr("100 * max(n_predicted) / sum(n_predicted) AS majority"),
    )
    return fold_stats_df.groupBy("model").agg(
        F.expr("int(count(*)) AS n_folds"),
        F.expr("max(n_classes) AS n_classes"),
        F.expr("int(rint(avg(n_answers))) AS classes_predicted"),
        F.expr("avg(IF(n_present < n_classes, 0, recall_min)) AS recall_min_pct"),
        F.expr("avg(recall_max) AS recall_max_pct"),
        F.expr("avg(majority) AS majority_pct"),
    )


def majority_baseline(
    train_df: DataFrame, test_df: DataFrame, target: str
) -> DataFrame:
    """Return one row of test metrics for a baseline that always predicts the majority training class."""

    def count_by_class(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df[target].alias("truth"))
            .agg(F.count("*").alias("n_rows"))
            .dropna()
        )

    majority_label = (
        count_by_class(train_df)
        .selectExpr("min(struct(-n_rows, truth)).truth")
        .first()[0]
    )
    prediction = F.lit(majority_label).cast("string")
    counts_df = count_by_class(test_df).withColumn("predicted", prediction)
    class_counts_df = per_class_counts(counts_df).dropna(subset="label")
    return summary_metrics(class_counts_df).select(
        prediction.alias("majority_label"),
        "n_rows",
        F.greatest("n_classes", F.lit(int(majority_label is not None))).alias(
            "n_classes"
        ),
        *(
            F.when(prediction.isNotNull(), F.col(name)).alias(name)
            for name in ("accuracy", *_MACRO_METRICS)
        ),
    )
