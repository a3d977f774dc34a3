"""Skew-resistant many-to-one joins that salt hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.functions.sql import literal, quoted

ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 500
_SAMPLES_PER_TASK = 100


def find_hot_keys(
    rows: DataFrame, key_hash: Column, rows_per_task: int
) -> dict[int, int]:
    """Map the hashes of the most frequent keys exceeding ``rows_per_task`` to the task count each needs.

    A small sample is sufficient: the estimate only affects partitioning, never the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    hot_keys_df = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .agg((F.count("*") / (fraction * rows_per_task)).alias("n_tasks"))
        .filter("n_tasks > 1")
        .orderBy(F.desc("n_tasks"))
        .limit(MAX_HOT_KEYS)
    )
    return {row.key_hash: math.ceil(row.n_tasks) for row in hot_keys_df.collect()}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` is left, inner, semi or anti.

    Spark broadcasts the table if it is small enough, and shuffles otherwise. To avoid shuffle skew,
    each hot key, including null, is salted across several tasks, and its lookup row is replicated
    once per salt value. ``keys_from`` is an optional DataFrame with the same keys as ``rows`` but a
    cheaper plan, used to detect the hot keys.
    """
    key_hash = f"xxhash64({quoted(key)})"
    keys_df = rows if keys_from is None else keys_from
    hot_keys = (
        {}
        if keys_df.isStreaming
        else find_hot_keys(keys_df, F.expr(key_hash), rows_per_task)
    )
    if not hot_keys:
        return rows.join(table, key, how)
    n_salts = f"coalesce(try_element_at({literal(hot_keys)}, {key_hash}), 1)"
    salted_df = rows.withColumn(
        "_salt", F.expr(f"pmod(spark_partition_id(), {n_salts})")
    )
    replicated_df = table.withColumn(
        key, F.col(quoted(key)).cast(rows.schema[key].dataType)
    ).withColumn("_salt", F.expr(f"explode(sequence(0, {n_salts} - 1))"))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
