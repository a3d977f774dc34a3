"""Order the levels of a categorical column so that a tree can split on it like a numeric feature.

For a multiclass target, no single ordering is optimal for every split. The first principal component
of the levels' class proportions is a good approximation (Coppersmith et al. 1999).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.sql import literal
from stopwise.operators.classes import ClassIndex
from stopwise.operators.columns import melt_text
from stopwise.operators.encoding import TargetEncode
from stopwise.operators.levels import MAX_INLINE_LEVELS, LevelMap
from stopwise.session import cached

# Loadings are rounded to multiples of this step so that their sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20


def fit_pca_level_encoder(
    train_df: DataFrame, columns: Sequence[str], classes: ClassIndex
) -> TargetEncode:
    """Fit an encoder that maps each level to its score on the first principal component.

    Unseen levels map to 0, the mean. The same method applies at any cardinality. All columns share
    one scan, and the PCA only collects an n_classes x n_classes matrix per column.
    """
    if not columns:
        return TargetEncode({}, 0.0)
    level_counts_df = (
        melt_text(train_df, columns, keep=[f"{classes.number_sql} AS label"])
        .filter("value IS NOT NULL")
        .groupBy("column_no", F.col("value").alias("level"), "label")
        .agg(F.count("*").cast("double").alias("n"))
        .groupBy("column_no", "level")
        .agg(
            F.sum("n").alias("n_level"),
            F.collect_list(F.struct("label", "n")).alias("mix"),
        )
    )
    with cached(level_counts_df):
        cross_products = np.zeros((len(columns), len(classes), len(classes)))
        n_levels = np.zeros(len(columns))
        for column_no, a, b, product, level_count in _compute_class_cross_products(
            level_counts_df
        ).collect():
            cross_products[column_no, a, b] = product
            n_levels[column_no] += level_count
        loadings = f"{literal([_compute_first_component(matrix) for matrix in cross_products])}[column_no]"
        weighted_sum = f"aggregate(mix, 0D, (total, part) -> total + part.n * {loadings}[part.label])"
        scores_df = level_counts_df.selectExpr(
            "column_no", "level", f"{weighted_sum} / n_level AS number"
        )

        inlined: dict[int, dict] = {
            i: {} for i, n in enumerate(n_levels) if n <= MAX_INLINE_LEVELS
        }
        for column_no, level, score in sorted(
            scores_df.filter(F.col("column_no").isin(*inlined)).collect()
        ):
            inlined[column_no][level] = score
        level_maps = {
            name: (
                LevelMap(len(inlined[i]), inlined[i])
                if i in inlined
                else LevelMap.of(scores_df.filter(F.col("column_no") == i))
            )
            for i, name in enumerate(columns)
        }
    return TargetEncode(level_maps, 0.0)


def _compute_class_cross_products(level_counts_df: DataFrame) -> DataFrame:
    """Sum the row-weighted products of class proportions over levels, per column and class pair.

    Also return a partial level count, which sums to the column's cardinality over all pairs.
    """
    return (
        level_counts_df.selectExpr("*", "posexplode(mix) AS (i, one)")
        .selectExpr("*", "posexplode(mix) AS (j, other)")
        .groupBy(
            "column_no", F.col("one.label").alias("a"), F.col("other.label").alias("b")
        )
        .agg(F.expr("sum(one.n * other.n / n_level)"), F.expr("count_if(i + j = 0)"))
    )


def _compute_first_component(cross_products: np.ndarray) -> list[float]:
    """Return the first component's loading for each class, centred so the mean over all rows is 0."""
    class_counts = cross_products.sum(axis=1)
    n_rows = max(class_counts.sum(), 1.0)
    covariance = np.round(
        (cross_products - np.outer(class_counts, class_counts) / n_rows) / n_rows, 10
    )
    pc1 = np.round(np.linalg.eigh(covariance).eigenvectors[:, -1], 8)
    pc1 *= np.sign(pc1[abs(pc1).argmax()])
    return (
        np.rint((pc1 - pc1 @ class_counts / n_rows) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    ).tolist()
