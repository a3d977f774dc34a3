"""Exact Jaccard similarity within blocks of texts, computed as a tiled sparse matrix product.

If ``A`` is the text-by-shingle incidence matrix, ``A @ A.T`` holds all pairwise intersection sizes.
Blocks can be arbitrarily large, so each is split into strips with bounded row and byte counts, and
a task multiplies one tile (one or two strips) at a time. A caller-supplied function summarizes the
similar pairs into the task's output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm import frames, ragged, words
from stopwise.operators.joins import lookup

STRIP_BYTES = 2 << 20
STRIP_ROWS = 512
_MIN_STRIP_ROWS = 48
_SPARSE_COLUMN_THRESHOLD = 12
_PANEL_COLUMNS = 2048
_PAIRS_AT_ONCE = 1 << 20


class SimilarPairs(NamedTuple):
    """Row indices of a tile's similar pairs, with its shingle set sizes and overlap matrix."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    overlaps: np.ndarray

    def jaccard(self) -> np.ndarray:
        intersection = self.overlaps[self.left, self.right]
        return intersection / (
            self.sizes[self.left] + self.sizes[self.right] - intersection
        )


SummaryFn = Callable[[pa.RecordBatch, SimilarPairs], pa.RecordBatch]


def weight() -> Column:
    """Return the fraction of a full strip that a row occupies."""
    byte_fraction = F.least(F.octet_length("text") / STRIP_BYTES, F.lit(1.0))
    return F.greatest(byte_fraction, F.lit(1 / STRIP_ROWS)).alias("weight")


def compute_strip_capacity(members_df: DataFrame) -> float:
    """Return the strip fill factor, reduced if there are too few full strips to keep all tasks busy."""
    n_tasks = int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = (members_df.agg(F.sum("weight")).first()[0] or 0) / n_tasks
    return min(max(weight_per_task / 2, _MIN_STRIP_ROWS / STRIP_ROWS), 1.0)


def count_strips(members_df: DataFrame, capacity: float) -> DataFrame:
    """Return ``block`` and ``n_strips`` for the blocks that need more than one strip."""
    counts_df = members_df.groupBy("block").agg(
        F.ceil(F.sum("weight") / capacity).alias("n_strips")
    )
    return counts_df.filter("n_strips > 1")


def assign_strip_tiles(members_df: DataFrame, strip_counts_df: DataFrame) -> DataFrame:
    """Assign one ``tile`` per strip, which covers all pairs in single-strip blocks.

    Larger blocks are hash-partitioned into strips twice, with different salts. The two partitionings
    overlap, which connects a cluster of near-duplicates at a cost linear in its size.
    """
    salts = F.when(F.isnull("n_strips"), F.lit([0])).otherwise(F.lit([0, 1]))
    salted_df = lookup(members_df, strip_counts_df, "block").withColumn(
        "deal", F.explode(salts)
    )
    strip_id = F.pmod(
        F.xxhash64("block", "deal", "text"), F.coalesce("n_strips", F.lit(1))
    )
    return salted_df.select(
        *members_df.columns, F.xxhash64("block", "deal", strip_id).alias("tile")
    )


def multiply_tiles(
    tiled_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    summary_fn: SummaryFn,
    schema: str,
) -> DataFrame:
    """Call ``summary_fn`` with the rows and similar pairs of each tile that has at least one pair.

    Small tiles are batched into one product. Pairs found across those tiles are still valid matches.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile_offsets = ragged.run_offsets(batch["tile"].to_numpy())
        tile_weights = ragged.reduce_rows(
            np.add, batch["weight"].to_numpy(), tile_offsets
        )
        for tile_slice in ragged.bounded_slices(
            np.ceil(1024 * tile_weights).astype(np.int64), 256
        ):
            rows = batch[tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]]
            sizes, overlaps = overlap_counts(
                *words.hash_shingles(rows["text"], shingle_size), len(rows)
            )
            left, right = np.nonzero(overlaps)
            # Jaccard test overlap / (sizes - overlap) >= threshold, rearranged to avoid division.
            bound = threshold.numerator * (sizes[left] + sizes[right])
            is_similar = (
                overlaps[left, right] * (threshold.numerator + threshold.denominator)
                >= bound
            )
            if is_similar.any():
                yield summary_fn(
                    rows,
                    SimilarPairs(left[is_similar], right[is_similar], sizes, overlaps),
                )

    return frames.map_groups(tiled_df, "tile", process_batch, schema)


def overlap_counts(
    rows: np.ndarray, columns: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonal and strict lower triangle of ``A @ A.T``.

    ``A`` is a binary matrix given as (row, column) coordinates sorted by row. Sparse columns
    increment each of their row pairs directly; the other columns are multiplied as dense panels.
    """
    order = np.argsort(columns, kind="stable")
    order = order[ragged.is_run_start(columns[order], rows[order])]
    rows = rows[order]
    column_nnz = np.diff(ragged.run_offsets(columns[order]))
    overlaps = np.zeros((n, n), np.int64)

    is_dense = column_nnz > _SPARSE_COLUMN_THRESHOLD
    in_dense_column = np.repeat(is_dense, column_nnz)
    n_pairs = np.where(in_dense_column, 0, ragged.ranges(0, column_nnz))
    for chunk in ragged.bounded_slices(n_pairs, _PAIRS_AT_ONCE):
        pair_idx = ragged.ranges(
            np.arange(chunk.start, chunk.stop) - n_pairs[chunk], n_pairs[chunk]
        )
        np.add.at(
            overlaps.ravel(),
            np.repeat(rows[chunk], n_pairs[chunk]) * n + rows[pair_idx],
            1,
        )

    dense_rows = rows[in_dense_column]
    column_nnz = column_nnz[is_dense]
    offsets = ragged.lengths_to_offsets(column_nnz)
    for start in range(0, len(column_nnz), _PANEL_COLUMNS):
        column_idx = ragged.owners(column_nnz[start : start + _PANEL_COLUMNS])
        panel = np.zeros((n, column_idx[-1] + 1), np.float32)
        panel[
            dense_rows[offsets[start] : offsets[start] + len(column_idx)], column_idx
        ] = 1
        overlaps += np.tril(panel @ panel.T, -1).astype(np.int64)
    return np.bincount(rows, minlength=n), overlaps
