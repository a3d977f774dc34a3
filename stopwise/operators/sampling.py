"""Deterministic, exact-size train/test splits, cross-validation folds and samples.

Rows are ordered by a seeded hash of their key, so results depend only on the keys and the seed,
not on partitioning or row order. Keys must be unique (see ``with_row_key``), and the class label
must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.functions.sql import quoted
from stopwise.operators.duplicates import row_digest, separate_repeats
from stopwise.operators.joins import ROWS_PER_TASK
from stopwise.operators.ranking import add_group_positions
from stopwise.sources.workspace import checkpoint, checkpoint_as_parquet

SEED = 5003
N_FOLDS = 5
TRAIN_SHARE = Fraction(4, 5)

_SLICES_PER_PARTITION = 8


def draw(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(quoted(key)))


def with_row_key(
    df: DataFrame,
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
    near_unique_key: str | None = None,
) -> DataFrame:
    """Add a unique surrogate key made of the row hash and a sequence number among duplicates.

    Duplicate rows are counted and then re-expanded in batches of at most ``rows_per_task``. Keys
    therefore depend only on the table's content, for any partitioning or number of duplicates.
    Unique rows are not shuffled. Pass a ``near_unique_key`` to speed up duplicate detection.
    """
    (unique_df, duplicates_df), row_hash = separate_repeats(df, near_unique_key), F.hex(
        row_digest(df)
    )
    counts_df = duplicates_df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    batch_start = F.explode(
        F.sequence(F.lit(1), "_copies", F.lit(rows_per_task))
    ).alias("_first")
    batch_end = F.least(F.col("_first") + rows_per_task - 1, "_copies")
    expanded_df = (
        counts_df.select("*", row_hash.alias("_digest"), batch_start)
        .repartition("_digest", "_first")
        .withColumn("_copy", F.explode(F.sequence("_first", batch_end)))
    )
    key = F.concat_ws("-", "_digest", "_copy").alias(name)
    keyed_df = unique_df.select("*", F.concat_ws("-", row_hash, F.lit("1")).alias(name))
    return checkpoint_as_parquet(
        keyed_df.union(expanded_df.select(*map(quoted, df.columns), key)),
        "keyed",
        df.count(),
    )


def compute_class_sampling_rates(
    class_sizes: Sequence[int], n_rows: int
) -> list[float]:
    """Return per-class sampling rates for a sample of ``n_rows``.

    Small classes are kept in full and the others are downsampled to an equal size.
    """
    remaining_rows = float(n_rows)
    for n_classes_left, size in zip(
        range(len(class_sizes), 0, -1), sorted(class_sizes)
    ):
        if size > remaining_rows / n_classes_left:
            return [
                min(1.0, remaining_rows / n_classes_left / max(count, 1))
                for count in class_sizes
            ]
        remaining_rows -= size
    return [1.0] * len(class_sizes)


def with_random_positions(
    df: DataFrame, key: str, salt: str, group_cols: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add each row's random zero-based ``position`` within its group, and the ``group_size``.

    The leading bits of the hash split each group into even buckets, so large groups avoid skew.
    """
    n_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    bucket_bits = (int(n_partitions) * _SLICES_PER_PARTITION).bit_length()
    hashed_df = df.withColumn("_draw", draw(key, salt, seed))
    bucketed_df = hashed_df.withColumn("slice", F.shiftright("_draw", 64 - bucket_bits))
    ranked_df = add_group_positions(bucketed_df, group_cols, ["_draw", quoted(key)])
    return ranked_df.selectExpr(*map(quoted, df.columns), "position", "group_size")


def assign_split(share: Fraction = TRAIN_SHARE, rounding: str = "ceil") -> Column:
    """Return 'train' for the first ``share`` of each group's positions and 'test' for the rest."""
    rounding_offset = {"ceil": share.denominator - 1, "floor": 0}[rounding]
    n_train = F.expr(
        f"(group_size * {share.numerator} + {rounding_offset}) div {share.denominator}"
    )
    return F.when(F.col("position") < n_train, "train").otherwise("test")


def stratified_split(
    df: DataFrame,
    target: str,
    key: str,
    share: Fraction = TRAIN_SHARE,
    rounding: str = "ceil",
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns exactly the rounded ``share`` of each class to 'train'.

    Only labels and keys are ranked, to find the last training row of each class. These boundaries
    are broadcast to avoid shuffling full rows. Falls back to ranking full rows if a duplicate key
    spans a boundary.
    """

    def split_by_rank(input_df: DataFrame) -> DataFrame:
        ranked_df = with_random_positions(input_df, key, "split", [target], seed)
        return ranked_df.withColumn("split", assign_split(share, rounding)).drop(
            "position", "group_size"
        )

    sort_key = F.struct(
        draw(key, "split", seed).alias("draw"), F.col(quoted(key)).alias("key")
    )
    is_train = F.col("split") == "train"
    label = F.col(quoted(target))
    boundaries_df = checkpoint(
        split_by_rank(df)
        .groupBy(label.alias("_class"))
        .agg(
            F.max(F.when(is_train, sort_key)).alias("_last"),
            F.min(F.when(~is_train, sort_key)).alias("_next"),
        )
    )
    if not boundaries_df.filter("_last = _next").isEmpty():
        return split_by_rank(df)
    split_expr = F.when(sort_key <= F.col("_last"), "train").otherwise("test")
    joined_df = df.join(F.broadcast(boundaries_df), label == F.col("_class"))
    return joined_df.withColumn("split", split_expr).drop(*boundaries_df.columns)


def stratified_folds(
    df: DataFrame, target: str, key: str, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column (1 to k), with fold sizes differing by at most 1 within each class.

    Round-robin assignment starts at a per-class offset, so tiny classes do not all land in fold 1.
    """
    offset = F.pmod(draw(target, "first fold", seed), k)
    fold = ((F.col("position") + offset) % k + 1).cast("int")
    ranked_df = with_random_positions(df, key, "fold", [target], seed)
    return ranked_df.withColumn("fold", fold).drop("position", "group_size")


def random_folds(
    df: DataFrame, key: str, k: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add an unstratified ``fold`` column (1 to k). Any remainder goes to the first folds."""
    fold = (F.col("position") % k + 1).cast("int")
    ranked_df = with_random_positions(df, key, "fold", seed=seed)
    return ranked_df.withColumn("fold", fold).drop("position", "group_size")


def compute_draw_threshold(n: int, n_rows: int) -> int:
    """Return an upper bound on the n smallest of ``n_rows`` hashes (failure probability < 1e-30).

    Pre-filtering on this bound stops a top-n query from collecting n rows from every scan task.
    """
    return min(2**63 - 1, (2 * n + 100) * 2**64 // max(n_rows, 1) - 2**63)


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample the n rows with the smallest key hashes, or all rows if there are fewer than n."""
    key_hash = draw(key, "sample", seed)
    n_rows = df.count()
    prefiltered_df = df.filter(key_hash <= compute_draw_threshold(n, n_rows))
    candidates_df = prefiltered_df if prefiltered_df.count() >= min(n, n_rows) else df
    return candidates_df.orderBy(key_hash, quoted(key)).limit(n)
