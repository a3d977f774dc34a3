"""Derive predictions and log loss from stored class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.derived import argmax_class
from stopwise.functions.missing import finite
from stopwise.functions.sql import literal
from stopwise.operators.joins import lookup

MIN_PROBABILITY = 1e-16


def attach_labels(
    scores_df: DataFrame, models_df: DataFrame, truth_df: DataFrame, key: str
) -> DataFrame:
    """Join each score row to its ``truth`` and its model's ``class_labels``, and add a ``usable`` flag.

    A row is usable if its model is known and ``probability`` holds one finite value per class label.
    """
    with_truth_df = lookup(scores_df, truth_df.select(key, "truth"), key)
    joined_df = lookup(
        with_truth_df,
        models_df.select("model", "class_labels"),
        "model",
        keys_from=scores_df,
    )
    usable_sql = f"""array_size(probability) > 0 AND array_size(probability) = array_size(class_labels)
        AND forall(probability, p -> {finite("p")} IS NOT NULL)"""
    return joined_df.withColumn("usable", F.expr(f"coalesce({usable_sql}, false)"))


def with_predictions(labelled_df: DataFrame) -> DataFrame:
    """Add ``predicted``, ``top_probability`` and ``correct``; all are null for unusable rows."""
    prediction_columns = {
        "predicted": F.expr(
            f"IF(usable, {argmax_class('probability', 'class_labels')}, NULL)"
        ),
        "top_probability": F.expr("IF(usable, array_max(probability), NULL)"),
    }
    return labelled_df.withColumns(prediction_columns).withColumn(
        "correct", F.expr("predicted = truth")
    )


def log_loss(labelled_df: DataFrame) -> DataFrame:
    """Compute the mean of -ln p(true class) per ``model``, unweighted and weighted by positive ``weight``."""
    position_sql = "int(array_position(class_labels, truth))"
    loss_sql = f"-ln(greatest(get(probability, {position_sql} - 1), {literal(MIN_PROBABILITY)}))"
    losses_df = labelled_df.selectExpr(
        "model",
        f"IF(usable AND {position_sql} > 0, {loss_sql}, NULL) AS loss",
        f"IF(weight > 0, {finite('weight')}, NULL) AS weight",
    )
    return losses_df.groupBy("model").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(loss) AS n_scored"),
        F.expr("avg(loss) AS log_loss"),
        F.expr(
            "sum(weight * loss) / sum(IF(loss IS NULL, NULL, weight)) AS weighted_log_loss"
        ),
    )
