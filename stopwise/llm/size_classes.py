"""Length filtering for oversized blocks: co-locate rows only if their set sizes allow a match.

An upper bound on a set's overlap limits the size of any similar set, stored as ``largest``. Rows are
bucketed into size classes, and each probe is sent only to classes whose bounds are compatible with
its own. Rows generated from one template but too dissimilar to match are therefore compared with
nothing, or only with the bare template, and are shuffled at most once.

A row is a "host" if it can match a row of its own size. In any similar pair the smaller row is a host.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.frames import Materializer
from stopwise.operators.joins import lookup

# The sizes within one class differ by less than this factor.
_CLASS_WIDTH = 1.25


def max_partner_size(
    size_col: str, max_overlap_col: str, threshold: Fraction
) -> Column:
    """Solve ``max_overlap / (size + partner - max_overlap) >= threshold`` for the largest partner size."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(
        f"bigint({max_overlap_col}) * {numerator + denominator} div {numerator} - {size_col}"
    ).alias("largest")


def assign_tiles(
    probes: DataFrame,
    members: DataFrame,
    id_col: str,
    capacity: float,
    materialize: Materializer,
) -> DataFrame:
    """Replicate rows into tiles so each probe is co-located with every block member it could match.

    Both inputs need ``block``, ``size``, ``largest`` and ``weight``. The result has the columns of
    ``members`` plus ``tile`` and ``is_probe``. Rows are hash-partitioned into strips by ``id_col``,
    so the total weight on each side of a tile is at most about ``capacity``.
    """
    size, largest = F.col("size"), F.col("largest")
    is_host = largest >= size

    def aggregate_bounds(df: DataFrame, *keys: str | Column) -> DataFrame:
        n_strips = F.ceil(F.sum("weight") / capacity).alias("n_strips")
        bounds = F.min(size).alias("size"), F.max(largest).alias("largest"), n_strips
        return df.groupBy(*keys).agg(
            F.struct(*bounds, F.max(is_host).alias("hosts")).alias("extent")
        )

    def may_match(bounds: Column) -> Column:
        return (
            (bounds["size"] <= largest)
            & (size <= bounds["largest"])
            & (bounds["hosts"] | is_host)
        )

    class_members = members.withColumn(
        "class", F.xxhash64("block", F.floor(F.log(_CLASS_WIDTH, size)), is_host)
    )
    class_list = F.collect_list(F.struct("class", F.col("extent").alias("held"))).alias(
        "classes"
    )
    block_classes = materialize(
        aggregate_bounds(class_members, "block", "class")
        .groupBy("block")
        .agg(class_list)
    )
    candidate_classes = F.inline(
        F.filter("classes", lambda size_class: may_match(size_class["held"]))
    )
    class_probes = lookup(probes, block_classes, "block", "inner").select(
        *members.columns, candidate_classes
    )
    grid = materialize(
        aggregate_bounds(class_probes, "class", "held").withColumnRenamed(
            "extent", "visiting"
        )
    )

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        strips = {
            side: F.pmod(F.xxhash64(id_col), F.col(side)["n_strips"]),
            other_side: F.col("copy"),
        }
        return (
            lookup(df, grid, "class", "inner")
            .filter(may_match(F.col(other_side)))
            .withColumn(
                "copy",
                F.explode(F.sequence(F.lit(0), F.col(other_side)["n_strips"] - 1)),
            )
            .select(
                *members.columns,
                F.xxhash64("class", strips["visiting"], strips["held"]).alias("tile"),
                F.lit(side == "visiting").alias("is_probe"),
            )
        )

    return replicate_to_tiles(class_probes.drop("held"), "visiting", "held").union(
        replicate_to_tiles(class_members, "held", "visiting")
    )
