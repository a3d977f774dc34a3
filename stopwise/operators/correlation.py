"""Pairwise Pearson correlation of numeric columns, and hierarchical clustering of collinear ones.

Eighty columns yield over three thousand pairs, each with its own set of complete rows. Each task
computes the moments of all pairs with four matrix products per Arrow batch, and Spark merges the
per-partition results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions.sql import literal, quoted
from stopwise.operators.columns import numeric_columns
from stopwise.sources.tables import from_rows

# Recompute a pair separately if centring leaves less than this fraction of its sum of squares
# (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-5


def _stable_mean(values: np.ndarray) -> float:
    """Return the mean, with no rounding error if all values are equal."""
    return float(values[0] + (values - values[0]).mean()) if len(values) else 0.0


def _compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return matrices of counts, means, and centred sums of squares and cross-products.

    Entry [i, j] describes column i over the rows where column j is also finite.
    """
    is_finite = np.isfinite(values)
    shift = np.array(
        [_stable_mean(column[valid]) for column, valid in zip(values, is_finite)]
    )[:, None]
    x = np.where(is_finite, values - shift, 0.0)
    mask = is_finite.astype(np.float64)
    n = mask @ mask.T
    sums = x @ mask.T
    raw_squares = (x * x) @ mask.T
    offset = sums / np.maximum(n, 1)
    mean = shift + offset
    squares = raw_squares - offset * sums
    products = x @ x.T - offset * sums.T

    imprecise = squares < _CANCELLATION_TOLERANCE * raw_squares
    for i, j in np.argwhere(np.triu(imprecise | imprecise.T)):
        both_finite = is_finite[i] & is_finite[j]
        mean[i, j], mean[j, i] = _stable_mean(values[i, both_finite]), _stable_mean(
            values[j, both_finite]
        )
        a = values[i, both_finite] - mean[i, j]
        b = values[j, both_finite] - mean[j, i]
        squares[i, j], squares[j, i], products[i, j] = a @ a, b @ b, a @ b
    return n, mean, squares, products


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's batch moments (Chan, Golub and LeVeque 1979) into one row per pair."""
    n = mean = squares = products = 0.0
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_n, batch_mean, batch_squares, batch_products = _compute_batch_moments(
            values
        )
        weight = batch_n / np.maximum(n + batch_n, 1)
        delta = batch_mean - mean
        squares = squares + batch_squares + n * weight * delta * delta
        products = products + batch_products + n * weight * delta * delta.T
        n, mean = n + batch_n, mean + weight * delta
    if np.any(n):
        i, j = np.nonzero(np.triu(n))
        yield pa.record_batch(
            {
                "i": i,
                "j": j,
                "n": n[i, j].astype(np.int64),
                "mean_x": mean[i, j],
                "mean_y": mean[j, i],
                "xx": squares[i, j],
                "yy": squares[j, i],
                "xy": products[i, j],
            }
        )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, means and centred sums per column pair ``i <= j``, where both are finite."""
    schema = "i long, j long, n long, mean_x double, mean_y double, xx double, yy double, xy double"
    cast_exprs = [f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns)]
    partial_df = df.selectExpr(*cast_exprs or ["double(NULL)"]).mapInArrow(
        _compute_partition_moments, schema
    )
    window = Window.partitionBy("i", "j")

    def pooled_mean(mean_col: str):
        weighted_mean = F.sum(F.col("n") * F.col(mean_col)).over(window) / F.sum(
            "n"
        ).over(window)
        return F.greatest(
            F.min(mean_col).over(window),
            F.least(F.max(mean_col).over(window), weighted_mean),
        )

    return (
        partial_df.withColumns({"x": pooled_mean("mean_x"), "y": pooled_mean("mean_y")})
        .groupBy("i", "j")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(x) AS mean_x"),
            F.expr("max(y) AS mean_y"),
            F.expr("sum(xx + n * (mean_x - x) * (mean_x - x)) AS xx"),
            F.expr("sum(yy + n * (mean_y - y) * (mean_y - y)) AS yy"),
            F.expr("sum(xy + n * (mean_x - x) * (mean_y - y)) AS xy"),
        )
    )


def find_correlated_pairs(df: DataFrame, min_abs: float = 0.95) -> DataFrame:
    """Return numeric column pairs with ``|r| >= min_abs``, using pairwise-complete rows."""
    columns = numeric_columns(df)
    names_sql = f"CAST({literal(columns)} AS array<string>)"
    return (
        compute_pairwise_moments(df, columns)
        .filter("i < j AND xx > 0 AND yy > 0")
        .selectExpr(
            f"{names_sql}[i] AS var1",
            f"{names_sql}[j] AS var2",
            "n AS n_rows",
            "greatest(-1D, least(1D, try_divide(xy, sqrt(xx) * sqrt(yy)))) AS r",
        )
        .withColumn("abs_r", F.abs("r"))
        .filter(F.col("abs_r") >= min_abs)
    )


@dataclass(frozen=True)
class ClusterMerge:
    """A merge of two clusters, each identified by the name of its first member."""

    first: str
    second: str
    n_members: int
    height: float


def average_linkage(names: Sequence[str], distance: np.ndarray) -> list[ClusterMerge]:
    """Run average-linkage agglomerative clustering on sorted names, breaking ties by lowest name."""
    distance = distance.astype(np.float64)
    sizes = np.ones(len(names), dtype=int)
    np.fill_diagonal(distance, np.inf)
    merges = []
    for _ in range(len(names) - 1):
        i, j = np.unravel_index(np.argmin(distance.round(9)), distance.shape)
        height = max(float(distance[i, j]), merges[-1].height if merges else 0.0)
        merged_distance = (sizes[i] * distance[i] + sizes[j] * distance[j]) / (
            sizes[i] + sizes[j]
        )
        distance[i], distance[:, i] = merged_distance, merged_distance
        distance[j], distance[:, j] = np.inf, np.inf
        sizes[i] += sizes[j]
        merges.append(ClusterMerge(names[i], names[j], int(sizes[i]), height))
    return merges


@dataclass(frozen=True)
class CollinearityTree:
    """Dendrogram of numeric columns using distance ``1 - |r|``, with missing values mean-imputed."""

    spark: SparkSession
    n_missing: dict[str, int]
    merges: list[ClusterMerge]

    @classmethod
    def of(cls, df: DataFrame, min_abs: float = 0.2) -> CollinearityTree:
        """Cluster the columns that have ``|r| >= min_abs`` with another column, in a single scan.

        Only the moments are collected to the driver: one row per column pair, regardless of row count.
        """
        columns = sorted(numeric_columns(df))
        # Append a non-null constant column to get the row count from the same scan.
        moments = compute_pairwise_moments(
            df.withColumn("_one", F.lit(1)), [*columns, "_one"]
        ).collect()
        diagonal = {row.i: row for row in moments if row.i == row.j}
        abs_corr = np.zeros((len(columns), len(columns)))
        for row in moments:
            x, y = diagonal[row.i], diagonal[row.j]
            if row.i != row.j and x.xx > 0 and y.xx > 0:
                # Imputed values equal the column mean, so they add nothing to a centred sum.
                xy = row.xy + row.n * (row.mean_x - x.mean_x) * (row.mean_y - y.mean_x)
                abs_r = min(1.0, abs(xy) / np.sqrt(x.xx) / np.sqrt(y.xx))
                abs_corr[row.i, row.j] = abs_corr[row.j, row.i] = abs_r
        non_constant = [i for i in sorted(diagonal) if diagonal[i].xx > 0]
        correlated = [i for i in non_constant if abs_corr[i].max() >= min_abs]
        n_missing = {
            columns[i]: diagonal[len(columns)].n - diagonal[i].n for i in correlated
        }
        merges = average_linkage(
            list(n_missing), 1 - abs_corr[np.ix_(correlated, correlated)]
        )
        return cls(df.sparkSession, n_missing, merges)

    def merge_tree(self) -> DataFrame:
        rows = [
            (step, merge.first, merge.second, merge.n_members, merge.height)
            for step, merge in enumerate(self.merges, 1)
        ]
        schema = "step int, first_cluster string, second_cluster string, n_members int, height double"
        return from_rows(self.spark, rows, schema)

    def clusters(self, max_distance: float = 0.2) -> DataFrame:
        """Cut the tree at ``max_distance``. Each cluster's most complete column is its ``representative``."""
        members = {name: [name] for name in self.n_missing}
        for merge in self.merges:
            if round(merge.height, 9) <= max_distance:
                members[merge.first] += members.pop(merge.second)
        rows = []
        for cluster, names in members.items():
            representative = min(names, key=lambda name: (self.n_missing[name], name))
            rows += [
                (n, cluster, len(names), self.n_missing[n], n == representative)
                for n in names
            ]
        schema = (
            "feature string, cluster_name string, n_members int, n_missing bigint, "
            "representative boolean"
        )
        return from_rows(self.spark, rows, schema)
