"""Partition documents into shards of nearly equal byte size using histogram sort.

Candidate boundaries are prefixes of the sort keys. Each pass over a narrow key table counts the
exact bytes and rows below every candidate. Only intervals that contain a split point are refined,
using longer prefixes, until each is within tolerance. The documents are then shuffled once.

A shard of a large corpus is far too big for one task, so the same search splits it further into
ranges. The exact row counts below the split points are used to number rows across those ranges.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stopwise.llm import frames
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

ROW_OVERHEAD = 16
# Caps the number of splitters, which are the only data collected or broadcast.
MAX_RANGES = 1 << 18
_PROBE_DIGITS = 2


@dataclass(frozen=True)
class Splitter:
    """The start key of a range, with the total bytes and rows that sort before it."""

    key: str
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
    bytes_per_task: int = 256 << 20,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the contiguous zero-based index in the shard.

    Rows are sorted by the bytes of ``key`` and then by id, so even a heavily skewed key is split
    evenly. The default key is a hash of the text, which interleaves sources and keeps identical texts
    adjacent. A shard deviates from its target size by at most the fraction ``tolerance``, or by one
    document.

    A row's size is the UTF-8 byte length of its text plus 16. A null text counts as empty, and null
    keys and ids sort first. Rows with the same key and id get adjacent slots in one shard. Small
    inputs can leave shards empty, and empty input gives an empty result. Existing columns with the
    output names are overwritten. Texts are never split, so a very long one can make its shard oversized.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(f"n_shards must be between 1 and {MAX_RANGES}")
    size = F.octet_length(frames.text_or_empty()).cast("long") + ROW_OVERHEAD
    keyed_docs = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"), _sort_key(key).alias("key"), size.alias("size")
    )
    with workspace.scratch_table(keyed_docs.drop("row"), "shard-keys") as keys:
        total_bytes = keys.agg(F.sum("size")).first()[0] or 0
        tasks_per_shard = math.ceil(total_bytes / n_shards / bytes_per_task)
        ranges_per_shard = max(1, min(tasks_per_shard, MAX_RANGES // n_shards))
        splitters = find_splitters(
            keys, total_bytes, n_shards * ranges_per_shard, tolerance
        )

    row_offsets = [splitter.rows_below for splitter in splitters]
    first_slots = _string_array_literal(
        [n - row_offsets[i - i % ranges_per_shard] for i, n in enumerate(row_offsets)]
    )
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return (
        keyed_docs.withColumn("range", _find_range_index(F.col("key"), splitters))
        .repartitionById(len(splitters), "range")
        .select(
            "row.*",
            "size",
            F.floor(F.col("range") / ranges_per_shard).cast("int").alias("shard"),
            (first_slots[F.col("range")].cast("long") + index_in_range).alias("slot"),
        )
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Publish the result of ``assign_shards`` as Parquet, partitioned by shard."""
    with workspace.new_version(sharded_docs.sparkSession, output_dir) as version_dir:
        sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(version_dir)


def find_splitters(
    keys: DataFrame, total_bytes: int, n_ranges: int, tolerance: float
) -> list[Splitter]:
    """Return the splitter that starts each range, given a table of hex ``key`` and ``size``."""
    target_bytes = total_bytes / n_ranges
    splitters = [Splitter("", 0, 0)] * n_ranges
    intervals = [("", 0, 0)] if total_bytes and n_ranges > 1 else []
    prefix_len, common_len = 0, 0
    while intervals:
        buckets = _refine_intervals(
            keys,
            intervals,
            prefix_len,
            common_len + _PROBE_DIGITS,
            target_bytes,
            n_ranges,
        )
        oversized = []
        for bucket in buckets:
            if bucket.bytes > tolerance * target_bytes and bucket.low != bucket.high:
                oversized.append(bucket)
                continue
            bounds = (
                Splitter(bucket.low, bucket.bytes_below, bucket.rows_below),
                Splitter(
                    f"{bucket.high}0",
                    bucket.bytes_below + bucket.bytes,
                    bucket.rows_below + bucket.rows,
                ),
            )
            for i in range(bucket.first_cut, bucket.next_cut):
                splitters[i] = bounds[
                    i * target_bytes - bucket.bytes_below > bucket.bytes / 2
                ]
        intervals = [
            (bucket.probe, bucket.bytes_below, bucket.rows_below)
            for bucket in oversized
        ]
        # Skip the prefix common to all keys in an interval, as it needs no pass of its own.
        prefix_len = common_len + _PROBE_DIGITS
        common_len = min(
            (len(os.path.commonprefix([b.low, b.high])) for b in oversized), default=0
        )
    return splitters


def _refine_intervals(
    keys: DataFrame,
    intervals: list[tuple],
    prefix_len: int,
    probe_len: int,
    target_bytes: float,
    n_ranges: int,
) -> list[Row]:
    """Subdivide the unresolved intervals and return only the buckets that contain a split point."""
    intervals_df = from_rows(
        keys.sparkSession, intervals, "prefix string, bytes0 long, rows0 long"
    )
    cumulative_window = Window.partitionBy("prefix").orderBy("probe")
    bytes_below = (
        F.col("bytes0") + F.sum("bytes").over(cumulative_window) - F.col("bytes")
    )
    return (
        keys.withColumn("prefix", F.substring("key", 1, prefix_len))
        .join(F.broadcast(intervals_df), "prefix")
        .groupBy(
            "prefix", "bytes0", "rows0", F.substring("key", 1, probe_len).alias("probe")
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .withColumns(
            {
                "bytes_below": bytes_below,
                "rows_below": F.col("rows0")
                + F.sum("rows").over(cumulative_window)
                - F.col("rows"),
                "first_cut": F.ceil(bytes_below / target_bytes),
                "next_cut": F.least(
                    F.ceil((bytes_below + F.col("bytes")) / target_bytes),
                    F.lit(n_ranges),
                ),
            }
        )
        .filter("first_cut < next_cut")
        .collect()
    )


def _sort_key(key: Column | None) -> Column:
    """Encode the key's bytes, a zero byte and the id as an order-preserving hex string."""
    key = F.xxhash64(frames.text_or_empty()) if key is None else key
    key_hex = F.when(
        F.typeof(key).isin("tinyint", "smallint", "int", "bigint"),
        _sortable_hex(key.cast("string").try_cast("long")),
    ).otherwise(F.hex(key.cast("string")))
    return F.concat_ws("", key_hex, F.lit("00"), _sortable_hex(frames.doc_id()))


def _sortable_hex(number: Column) -> Column:
    return F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")


def _string_array_literal(values: list) -> Column:
    """Build a string array that is a single literal in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _find_range_index(key: Column, splitters: list[Splitter]) -> Column:
    """Binary search for the index of the last splitter at or below the key."""
    start_keys = _string_array_literal([splitter.key for splitter in splitters])
    steps = F.lit(
        [1 << power for power in reversed(range(len(splitters).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(start_keys, idx + step) <= key, idx + step
        ).otherwise(idx),
    )
