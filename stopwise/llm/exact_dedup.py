"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The directory maps the key's leading bits to a bucket, which covers
a key range and is stored as one partition of the index. A bucket that exceeds its capacity splits
on the next bit, and the directory doubles when it needs more bits. One task owns each bucket: it
scans the keys in order, chains texts that share a key, and compares their bytes, so a hash
collision never merges different texts.

Splitting a bucket cannot separate duplicates of the same text. To handle this skew, heavy keys are
salted across overflow pages, each with its own owner task, and only per-page aggregates are merged
afterwards.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm import frames, ragged, words
from stopwise.sources import workspace

# The directory has at most 2 ** MAX_DEPTH slots. Bucket capacity grows to stay within that limit,
# which keeps the number of heavy keys below a quarter of it. Nothing larger is collected or broadcast.
MAX_DEPTH = 22
_EXTRA_DEPTH = 4
_HEAVY_KEY_FACTOR = 4

_ENTRY_SCHEMA = "key long, link int, text binary, doc_ids array<long>, keep_id long, group_size long, owner int"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "link": pa.int32(),
        "text": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "owner": pa.int32(),
    }
)


@dataclass(frozen=True)
class Directory:
    """An extendible hash directory, stored as the local depth of each bucket in key order."""

    depths: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        return max(self.depths)

    def slots(self) -> np.ndarray:
        """Return the bucket id for each key prefix of ``depth`` bits."""
        return ragged.owners(1 << (self.depth - np.array(self.depths)))

    def split(self, prefix_bytes: np.ndarray, capacity: int) -> Directory:
        """Split buckets until they fit ``capacity``, given the bytes per fixed-length key prefix."""
        max_depth = len(prefix_bytes).bit_length() - 1
        cumulative_bytes = ragged.lengths_to_offsets(prefix_bytes)
        depths = np.array(self.depths)
        while True:
            bucket_sizes = np.diff(
                cumulative_bytes[ragged.lengths_to_offsets(1 << (max_depth - depths))]
            )
            needs_split = (bucket_sizes > capacity) & (depths < max_depth)
            if not needs_split.any():
                return Directory(tuple(depths.tolist()))
            depths = np.repeat(depths + needs_split, 1 + needs_split)


@dataclass(frozen=True)
class HashIndex:
    """One version of an index. ``owner`` ids beyond the last bucket refer to overflow pages."""

    directory: Directory
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex | None:
        version_path = workspace.latest_version_path(spark, folder)
        if version_path is None:
            return None
        directory = Directory(
            tuple(workspace.read_json(spark, f"{version_path}/directory.json"))
        )
        return cls(
            directory,
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{version_path}/buckets"),
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per indexed row.

        Each duplicate group keeps its largest id, or a null id if it has no other. If that row was
        inserted more than once, exactly one copy is kept.
        """
        entries_df = self.entries.withColumn("text_sha256", F.sha2("text", 256))
        is_overflow = F.col("owner") >= len(self.directory.depths)
        join_keys = ["owner", "key", "link"]
        text_window = Window.partitionBy("key", "text")
        rank_window = text_window.orderBy(F.desc_nulls_last("keep_id"), "owner")
        totals_df = entries_df.filter(is_overflow).select(
            *join_keys,
            F.max("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
            (F.row_number().over(rank_window) == 1).alias("leads"),
        )
        overflow_df = (
            entries_df.filter(is_overflow)
            .drop("keep_id", "group_size")
            .join(totals_df, join_keys)
        )
        return (
            entries_df.filter(~is_overflow)
            .withColumn("leads", F.lit(True))
            .unionByName(overflow_df)
            .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
            .withColumn("kept", F.col("leads") & (F.col("place") == 0))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a new index of ``docs`` in the shared folder and return its ``HashIndex.documents``."""
    return insert(
        docs, workspace.new_folder_path(docs.sparkSession, "hash-index")
    ).documents()


def insert(
    docs: DataFrame, folder: str, bucket_bytes: int = 128 << 20, key_bits: int = 64
) -> HashIndex:
    """Add ``docs`` to the index in ``folder`` and publish the result as a new version.

    Texts are compared without normalisation, and null is treated as empty. Every row is indexed,
    including duplicates and rows with a null id. An empty DataFrame adds nothing. Only ids and
    texts are stored. Very long texts are stored and compared in full.
    """
    spark = docs.sparkSession
    df = docs.select(
        frames.text_or_empty().cast("binary").alias("text"),
        F.array(frames.doc_id()).alias("doc_ids"),
    )
    existing_index = HashIndex.open(spark, folder)
    if existing_index:
        df = df.unionByName(existing_index.entries.select(*df.columns))
    df = df.withColumn("key", F.shiftleft(F.xxhash64("text"), 64 - key_bits))
    key_size = F.sum(
        F.octet_length("text") + 16 * F.size("doc_ids").cast("long")
    ).alias("load")

    with (
        frames.scratch_tables(spark, "key-loads") as materialize,
        workspace.new_version(spark, folder) as version_path,
    ):
        key_sizes_df = materialize(df.groupBy("key").agg(key_size))
        initial_directory = existing_index.directory if existing_index else Directory()
        directory, partitioned_df = _partition_by_bucket(
            df, key_sizes_df, initial_directory, bucket_bytes
        )
        entries_df = partitioned_df.sortWithinPartitions("key").mapInArrow(
            _build_entries, _ENTRY_SCHEMA
        )
        entries_df.write.partitionBy("owner").parquet(
            f"{version_path}/buckets", compression="zstd"
        )
        workspace.write_json(spark, f"{version_path}/directory.json", directory.depths)
    return HashIndex.open(spark, folder)


def _partition_by_bucket(
    df: DataFrame, key_sizes_df: DataFrame, directory: Directory, bucket_bytes: int
) -> tuple[Directory, DataFrame]:
    """Grow the directory to fit the key sizes, and repartition rows by bucket or overflow page."""
    spark = df.sparkSession
    total_bytes = key_sizes_df.agg(F.sum("load")).first()[0] or 1
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = min(
        max(math.ceil(total_bytes / bucket_bytes), n_tasks),
        1 << (MAX_DEPTH - _EXTRA_DEPTH),
    )
    capacity = math.ceil(total_bytes / target_buckets)
    is_heavy = F.col("load") * _HEAVY_KEY_FACTOR > capacity

    max_depth = max(directory.depth, (target_buckets - 1).bit_length() + _EXTRA_DEPTH)
    prefix = F.when(is_heavy, 1 << max_depth).otherwise(_leading_bits(max_depth))
    prefix_sizes = (
        key_sizes_df.groupBy(prefix.alias("prefix"))
        .agg(F.sum("load").alias("load"))
        .toArrow()
    )
    histogram = np.zeros((1 << max_depth) + 1, np.int64)
    histogram[prefix_sizes["prefix"].to_numpy()] = prefix_sizes["load"].to_numpy()
    directory = directory.split(histogram[:-1], capacity)
    n_buckets = len(directory.depths)
    n_pages = int(histogram[-1]) // capacity + 1

    buckets = directory.slots()
    slots_df = spark.createDataFrame(
        pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
    )
    n_salts = F.ceil(F.col("load") * _HEAVY_KEY_FACTOR / capacity).alias("spread")
    page = F.pmod(
        F.xxhash64("key", F.pmod(F.xxhash64("doc_ids"), "spread")), F.lit(n_pages)
    )
    partition_id = F.when(F.isnull("spread"), F.col("bucket")).otherwise(
        n_buckets + page
    )
    assigned_df = (
        df.withColumn("slot", _leading_bits(directory.depth))
        .join(F.broadcast(slots_df), "slot")
        .join(
            F.broadcast(key_sizes_df.filter(is_heavy).select("key", n_salts)),
            "key",
            "left",
        )
        .select("key", "text", "doc_ids", partition_id.cast("int").alias("owner"))
    )
    return directory, assigned_df.repartitionById(n_buckets + n_pages, "owner")


def _leading_bits(n: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - n)


def _build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's rows, sorted by key, into one index entry per distinct text."""
    rows = (
        row
        for batch in batches
        for row_slice in words.text_slices(batch["text"])
        for row in batch[row_slice].to_pylist()
    )
    entries, n_bytes = [], 0
    for _, group in itertools.groupby(rows, lambda row: row["key"]):
        chain: list[dict] = []
        for row in group:
            entry = next(
                (entry for entry in chain if entry["text"] == row["text"]), None
            )
            if entry is None:
                chain.append(row | {"link": len(chain)})
            else:
                entry["doc_ids"] += row["doc_ids"]
        for entry in chain:
            ids = entry["doc_ids"]
            ids.sort(key=lambda doc_id: math.inf if doc_id is None else -doc_id)
            entries.append(entry | {"keep_id": ids[0], "group_size": len(ids)})
            n_bytes += len(entry["text"]) + 64 * len(ids)
        if n_bytes >= words.CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)
            entries, n_bytes = [], 0
    if entries:
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)
