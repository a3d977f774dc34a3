"""Exact quantiles and modes for many columns at once, computed from value counts.

Spark's ``percentile`` and ``mode`` hold all of a column's distinct values in one buffer. These
operators count values with a regular aggregation instead, which also combines hot keys before the
shuffle, and then sort only the range slices that contain a requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.functions.missing import finite
from stopwise.functions.sql import literal
from stopwise.operators.columns import (
    ColumnRule,
    collect_per_column,
    melt_numeric,
    lookup_by_column_no,
)
from stopwise.operators.ranking import assign_range_slices, compute_slice_offsets


def value_counts(long_df: DataFrame) -> DataFrame:
    """Return the count ``n`` per ``column_no`` and ``value`` of a melted DataFrame, including nulls."""
    return long_df.groupBy("column_no", "value").agg(F.count("*").alias("n"))


def commonest(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's k most frequent values with ``rank_no``, and its null count as rank 0.

    Ties are broken by lowest value. Spark applies the limit within each partition before the shuffle,
    so a column of unique IDs sends only a few rows per partition to its window.
    """
    column_window = Window.partitionBy("column_no")
    rank_window = column_window.orderBy(
        F.col("value").isNotNull(), F.desc("n"), "value"
    )
    return (
        counts.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k + 1)
        .withColumn(
            "rank_no",
            F.col("rank_no") - F.expr("max(int(value IS NULL))").over(column_window),
        )
        .filter(F.col("rank_no") <= k)
    )


@dataclass(frozen=True)
class Distribution:
    """Value counts of numeric columns in ordered range slices, so many statistics can share one scan."""

    columns: Sequence[str]
    counts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], rule: ColumnRule = finite
    ) -> Distribution:
        return cls.of_cells(melt_numeric(df, columns, rule), columns)

    @classmethod
    def of_cells(cls, long_df: DataFrame, columns: Sequence[str]) -> Distribution:
        return cls(
            columns, assign_range_slices(value_counts(long_df), "column_no", "value")
        )

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return ``column_no``, ``n_values`` and each named quantile for every non-empty column.

        Quantile q linearly interpolates the sorted values at zero-based position q * (n - 1).
        """
        positions = {
            name: f"{float(q)}D * (group_size - 1)" for name, q in probabilities.items()
        }
        slice_predicate = " OR ".join(
            f"(slice_offset <= ceil({position}) AND floor({position}) < slice_offset + slice_size)"
            for position in positions.values()
        )
        return (
            self._running_counts(slice_predicate)
            .groupBy("column_no")
            .agg(
                F.max("group_size").alias("n_values"),
                *(
                    _interpolate_value_at(position).alias(name)
                    for name, position in positions.items()
                ),
            )
        )

    def cut_points(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``column_no`` and each ``value`` where the cumulative share crosses a probability."""

        def crosses_threshold(lower: str, upper: str) -> str:
            threshold = "share * group_size"
            return f"exists({literal(probabilities)}, share -> {lower} <= {threshold} AND {threshold} < {upper})"

        counts = self._running_counts(
            crosses_threshold("slice_offset", "slice_offset + slice_size")
        )
        return counts.filter(crosses_threshold("n_so_far - n", "n_so_far")).select(
            "column_no", "value"
        )

    def _running_counts(self, slice_predicate: str) -> DataFrame:
        """Return value counts for matching slices, with their column's ``n_so_far`` and ``group_size``."""
        non_null_df = self.counts.filter("value IS NOT NULL")
        # Callers select at most two slices per column and quantile, which bounds the broadcast size.
        slices_df = compute_slice_offsets(
            non_null_df, ["column_no"], F.sum("n")
        ).filter(slice_predicate)
        cumulative_window = (
            Window.partitionBy("column_no", "slice")
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return non_null_df.join(
            F.broadcast(slices_df), ["column_no", "slice"]
        ).withColumn(
            "n_so_far", F.col("slice_offset") + F.sum("n").over(cumulative_window)
        )

    def medians(self, min_values: int = 1) -> dict[str, float]:
        """Return the median of each column with at least ``min_values`` non-null values."""
        medians_df = self.quantiles(median=0.5).filter(F.col("n_values") >= min_values)
        stats = collect_per_column(medians_df, self.columns)
        return {name: row["median"] for name, row in stats.items()}

    def median_filled(self) -> dict[str, dict]:
        """Return each non-empty column's ``median``, and ``mean`` and ``sd`` after median imputation."""
        sums = (
            self.counts.join(F.broadcast(self.quantiles(median=0.5)), "column_no")
            .groupBy("column_no", "median")
            .agg(F.expr("sum(n) AS n_rows"), *median_centred_sums())
        )
        mean, sd = mean_and_sd("n_rows")
        stats_df = sums.select(
            "column_no", "median", mean, F.coalesce(sd, F.lit(0.0)).alias("sd")
        )
        return collect_per_column(stats_df, self.columns)

    def distances(self, centres: dict[str, float]) -> Distribution:
        """Return the distribution of absolute deviations ``|value - centre|`` for non-missing values."""
        centre = lookup_by_column_no([centres.get(name) for name in self.columns])
        counts = self.counts.filter("value IS NOT NULL").select(
            "column_no", F.abs(F.col("value") - centre).alias("value"), "n"
        )
        return Distribution(
            self.columns, assign_range_slices(counts, "column_no", "value")
        )


def median_centred_sums() -> list[Column]:
    """Return aggregates for the sum and sum of squares of deviations from the median.

    The input must be value counts joined with their column's ``median``. The median is always within
    one standard deviation of the mean, so centring on it avoids precision loss, even for
    eleven-digit zone codes.
    """
    return [
        F.expr("sum(n * (value - median)) AS offsets"),
        F.expr("sum(n * (value - median) * (value - median)) AS squares"),
    ]


def mean_and_sd(n: str) -> list[Column]:
    """Derive the mean and sample standard deviation of n values from ``median_centred_sums``."""
    mean_offset = f"try_divide(offsets, {n})"
    return [
        F.expr(f"median + {mean_offset}").alias("mean"),
        F.expr(f"sqrt(try_divide(squares - offsets * {mean_offset}, {n} - 1))").alias(
            "sd"
        ),
    ]


def _interpolate_value_at(position: str) -> Column:
    low = f"min(IF(n_so_far > floor({position}), value, NULL))"
    high = f"min(IF(n_so_far > ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
    )


def compute_modes(long_df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the mode of each non-empty melted column, breaking ties by lowest value."""
    modes_df = (
        value_counts(long_df.filter("value IS NOT NULL"))
        .groupBy("column_no")
        .agg(F.expr("min(struct(-n, value)).value AS value"))
    )
    return {
        name: row["value"]
        for name, row in collect_per_column(modes_df, columns).items()
    }


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Return the mean and sample standard deviation of each column that has finite values.

    For a constant column, the mean is exactly its value and the standard deviation is 0.
    """
    stats_df = (
        melt_numeric(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_no")
        .agg(
            F.expr("IF(min(value) < max(value), avg(value), min(value)) AS mean"),
            F.expr("IF(min(value) < max(value), stddev_samp(value), 0D) AS sd"),
        )
    )
    stats = collect_per_column(stats_df, columns)
    return {name: (row["mean"], row["sd"]) for name, row in stats.items()}
