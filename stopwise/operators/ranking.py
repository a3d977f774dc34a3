"""Compute exact ranks within groups of any size.

A window over an entire group would sort it in a single task. Instead, rows are range-partitioned into
ordered slices. Each slice is ranked independently and offset by the total size of the preceding
slices, which gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.sources.workspace import checkpoint


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and add ``slice``, a partition ID that is non-decreasing in sort order.

    Spark picks the range boundaries from a sample, so the result is checkpointed to keep them fixed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def compute_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], size_agg: Column
) -> DataFrame:
    """Compute ``slice_size``, the within-group ``slice_offset`` and ``group_size`` per group and slice."""
    group_window = Window.partitionBy(*group_by)
    sizes_df = sliced_df.groupBy(*group_by, "slice").agg(size_agg.alias("slice_size"))
    return sizes_df.withColumns(
        {
            "slice_offset": F.sum("slice_size").over(group_window.orderBy("slice"))
            - F.col("slice_size"),
            "group_size": F.sum("slice_size").over(group_window),
        }
    )


def add_group_positions(
    sliced_df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replace ``slice`` with the zero-based ``position`` within the group, and add ``group_size``.

    Rows with a null group key are dropped.
    """
    offsets_df = compute_slice_offsets(sliced_df, group_by, F.count("*"))
    slice_window = Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    return (
        sliced_df.join(offsets_df, [*group_by, "slice"])
        .withColumn(
            "position", F.col("slice_offset") + F.row_number().over(slice_window) - 1
        )
        .drop("slice", "slice_size", "slice_offset")
    )
