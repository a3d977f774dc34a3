"""Encoded rows stored as blocks of NumPy arrays, for iterative learners.

An iterative fit makes hundreds of passes, each of which only sums a few arrays. As in MLlib's own
learners, rows are therefore stacked into blocks within their partitions and cached as an RDD. Each
pass is a single ``treeReduce``, which avoids query planning overhead.
"""

from __future__ import annotations

import gc
import math
import os
import pickle
import socket
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources import workspace

Block = dict[str, np.ndarray]

# Model input columns produced by ``Recipe.encode``.
INPUT_COLUMNS = ["numbers", "positions"]
# Maximum number of partial sums merged at one node of the ``treeReduce``.
_FAN_IN = 16
_LOW_LATENCY_TCP_OPTIONS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]


def as_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a 1-D array, or to a 2-D array if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not isinstance(column, (pa.ListArray, pa.LargeListArray)):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def as_column(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. This is the inverse of ``as_array``."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, as_column(values.reshape(-1, *values.shape[2:]))
    )


def as_block(batch: pa.RecordBatch | pa.Table) -> Block:
    return {
        name: as_array(column)
        for name, column in zip(batch.schema.names, batch.columns)
    }


def select_rows(block: Block, indexer: np.ndarray | slice) -> Block:
    return {name: values[indexer] for name, values in block.items()}


def coalesce_blocks(blocks: Iterable[Block], target_bytes: int) -> Iterator[Block]:
    """Concatenate blocks in order, flushing each time the buffer reaches ``target_bytes``."""

    def concat_buffer() -> Block:
        return {
            name: np.concatenate([block[name] for block in buffer])
            for name in buffer[0]
        }

    buffer: list[Block] = []
    for block in blocks:
        buffer.append(block)
        if (
            sum(values.nbytes for buffered in buffer for values in buffered.values())
            >= target_bytes
        ):
            yield concat_buffer()
            buffer = []
    if buffer:
        yield concat_buffer()


def with_scores(batch: pa.RecordBatch, scores: Block) -> pa.RecordBatch:
    """Append the model's output columns to the batch and drop its input columns."""
    for name, values in scores.items():
        batch = batch.append_column(name, as_column(values))
    return batch.drop_columns(INPUT_COLUMNS)


def scored_schema(encoded_df: DataFrame, scores: str) -> StructType:
    return StructType(
        [*encoded_df.drop(*INPUT_COLUMNS).schema, *StructType.fromDDL(scores)]
    )


def score_rows(
    encoded_df: DataFrame, score_fn: Callable[[Block], Block], schema: str
) -> DataFrame:
    """Replace the input columns with the output columns that ``score_fn`` computes from them."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            with_scores(batch, score_fn(as_block(batch.select(INPUT_COLUMNS))))
            for batch in batches
        )

    return encoded_df.mapInArrow(score_partition, scored_schema(encoded_df, schema))


def reduce_worker_latency() -> None:
    """Remove fixed delays of tens of milliseconds each from short tasks. Call before reading input.

    A worker runs a full garbage collection after every task, so objects from imported modules are
    frozen to exclude them. Also, unless the session uses Unix domain sockets, Nagle's algorithm and
    delayed ACKs stall the last bytes of a task's input and output, so both are disabled.
    """
    module_count = str(len(sys.modules))
    if os.environ.get("STOPWISE_SETTLED_MODULES") != module_count:
        os.environ["STOPWISE_SETTLED_MODULES"] = module_count
        socket_fds = (
            obj.fileno() for obj in gc.get_objects() if type(obj) is socket.socket
        )
        os.environ.setdefault("STOPWISE_CONNECTIONS", " ".join(map(str, socket_fds)))
        gc.freeze()
        # Freeing one large array makes the C allocator retain the memory of later ones for reuse.
        np.empty(30 << 20, np.uint8)
    for fd in os.environ["STOPWISE_CONNECTIONS"].split():
        with suppress(OSError), socket.fromfd(
            int(fd), socket.AF_INET, socket.SOCK_STREAM
        ) as sock:
            for option in _LOW_LATENCY_TCP_OPTIONS:
                sock.setsockopt(socket.IPPROTO_TCP, option, 1)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@dataclass(frozen=True)
class Blocks:
    """An RDD of blocks. As a context manager, it persists on entry and unpersists on exit."""

    rdd: RDD

    @classmethod
    def pack(cls, encoded_df: DataFrame) -> Blocks:
        """Convert each Arrow batch to a block, preserving the partitioning."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stream = bytes(batch.schema.serialize()) + bytes(batch.serialize())
                yield pa.record_batch({"stream": [stream]})

        workspace.get_shared_folder(encoded_df.sparkSession)
        streams = encoded_df.mapInArrow(serialize_batches, "stream binary").rdd
        return cls(
            streams.map(lambda row: as_block(pa.ipc.open_stream(row[0]).read_all()))
        )

    def __enter__(self) -> Blocks:
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_: object) -> None:
        self.rdd.unpersist()

    def total(self, aggregate_block: Callable[[Block], Mapping]) -> dict:
        """Apply ``aggregate_block`` to every block and sum the resulting arrays by key."""
        depth = max(1, math.ceil(math.log(self.rdd.getNumPartitions(), _FAN_IN)))

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[dict]:
            reduce_worker_latency()
            yield _compress_sums(reduce(_merge_sums, map(aggregate_block, blocks), {}))

        def merge(left: dict, right: dict) -> dict:
            return _merge_sums(_decompress_sums(left), _decompress_sums(right))

        return _decompress_sums(
            self.rdd.mapPartitions(aggregate_partition).treeReduce(merge, depth)
        )


def _merge_sums(sums: Mapping, more: Mapping) -> dict:
    return {
        **sums,
        **{key: sums[key] + v if key in sums else v for key, v in more.items()},
    }


def _compress_sums(sums: Mapping) -> dict:
    """Sparse-encode one partition's sums for transfer. Sums for deep tree nodes are mostly zeros."""
    return {
        key: (
            values.shape,
            np.packbits(nonzero_mask := values != 0),
            values.take(np.flatnonzero(nonzero_mask)),
        )
        for key, values in sums.items()
    }


def _decompress_sums(sums: Mapping) -> dict:
    def to_dense(
        shape: tuple, nonzero_bitmap: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        dense = np.zeros(shape, values.dtype)
        dense.ravel()[np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))] = values
        return dense

    return {key: to_dense(*v) if isinstance(v, tuple) else v for key, v in sums.items()}
