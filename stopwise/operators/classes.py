"""Class distribution, imbalance statistics and class weights for a target column."""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.missing import answered
from stopwise.functions.sql import literal, quoted
from stopwise.operators.columns import ColumnRule

MAX_CLASSES = 10_000


def drop_missing_target(
    df: DataFrame, target: str, rule: ColumnRule = answered
) -> DataFrame:
    """Drop rows whose target is null or is treated as missing by ``rule``."""
    return df.filter(
        f"{quoted(target)} IS NOT NULL AND {rule(quoted(target))} IS NOT NULL"
    )


def class_distribution(
    df: DataFrame, target: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for each non-null ``label``, overall or per group."""
    counts = (
        df.groupBy(*group_by, F.col(quoted(target)).alias("label"))
        .agg(F.count("*").alias("n_rows"))
        .filter("label IS NOT NULL")
    )
    total = F.sum("n_rows").over(Window.partitionBy(*group_by))
    return counts.withColumn("row_share", F.col("n_rows") / total)


def class_pareto(df: DataFrame, target: str, rare_threshold: float = 0.02) -> DataFrame:
    """Rank classes by descending row count, adding cumulative shares and a rare-class flag."""
    rank_window = Window.orderBy(F.desc("n_rows"), "label")
    total = F.sum("n_rows").over(Window.partitionBy())
    return class_distribution(drop_missing_target(df, target), target).withColumns(
        {
            "rank_no": F.row_number().over(rank_window),
            "cum_share": F.sum("n_rows").over(rank_window) / total,
            "rare": F.col("row_share") < rare_threshold,
        }
    )


@dataclass(frozen=True)
class ClassIndex:
    """Training class labels, indexed from 0 in code-point order, and their row counts."""

    target: str
    labels: list[str]
    sizes: list[int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, target: str, max_classes: int = MAX_CLASSES
    ) -> ClassIndex:
        counts = train_df.groupBy(
            F.col(quoted(target)).cast("string").alias("label")
        ).count()
        rows = sorted(counts.dropna().orderBy("label").limit(max_classes + 1).collect())
        if len(rows) > max_classes:
            raise ValueError(
                f"{target} has over {max_classes} values, too many for a class column"
            )
        return cls(target, [label for label, _ in rows], [size for _, size in rows])

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def n_rows(self) -> int:
        return sum(self.sizes)

    @property
    def balanced_weights(self) -> list[float]:
        """Class weights that give each class equal total weight, with a mean row weight of 1."""
        nonzero_sizes = [size for size in self.sizes if size]
        return [
            self.n_rows / (len(nonzero_sizes) * size) if size else 0.0
            for size in self.sizes
        ]

    @property
    def median_weights(self) -> list[float]:
        """Class weights that scale each class's total weight to the median class size."""
        median = statistics.median([size for size in self.sizes if size] or [0])
        return [median / size if size else 0.0 for size in self.sizes]

    @property
    def labels_sql(self) -> str:
        return f"CAST({literal(self.labels)} AS array<string>)"

    @property
    def number_sql(self) -> str:
        """SQL expression for a row's class index; null if the label is null or unseen in training."""
        position = f"array_position({self.labels_sql}, string({quoted(self.target)}))"
        return f"int(nullif({position}, 0) - 1)"

    def label_sql(self, index_sql: str) -> str:
        """Return a SQL expression that maps a class index back to its label."""
        return f"get({self.labels_sql}, {index_sql})"
