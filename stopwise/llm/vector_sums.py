"""Sum large per-partition vectors on the executors, so that the driver collects only the total."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are shuffled in parts of this length, and each part is reduced by a single task.
PART_LENGTH = 1 << 13
_PART_SCHEMA = "part long, values binary"

Batches = Iterator[pa.RecordBatch]


def total(
    df: DataFrame,
    summary_fn: Callable[[Batches], np.ndarray],
    length: int,
    dtype: type,
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum the vectors of the given ``length`` and ``dtype`` that ``summary_fn`` returns per partition.

    Vectors are added in partition order, so floating-point rounding is deterministic. ``finalize_fn``
    is applied to each summed part before it is collected and may downcast it. Parts that are zero
    in every vector are not shuffled and remain zero in the result.
    """

    def split_vector(batches: Batches) -> Batches:
        parts = np.split(summary_fn(batches), range(PART_LENGTH, length, PART_LENGTH))
        return (
            _encode_part(part_id, values)
            for part_id, values in enumerate(parts)
            if values.any()
        )

    def sum_parts(batches: Batches) -> Batches:
        for part_id, group in groupby(
            _decode_parts(batches, dtype), lambda row: row[0]
        ):
            yield _encode_part(part_id, finalize_fn(sum(values for _, values in group)))

    parts_df = df.mapInArrow(split_vector, _PART_SCHEMA).withColumn(
        "origin", F.spark_partition_id()
    )
    # Summing is cheap, so running more tasks than cores would only add task startup overhead.
    shuffled_df = parts_df.repartition("part").coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    summed_df = shuffled_df.sortWithinPartitions("part", "origin").mapInArrow(
        sum_parts, _PART_SCHEMA
    )
    result = np.zeros(length, finalize_fn(np.zeros(1, dtype)).dtype)
    for part_id, values in _decode_parts(
        summed_df.toArrow().to_batches(), result.dtype
    ):
        result[part_id * PART_LENGTH :][:PART_LENGTH] = values
    return result


def _encode_part(part_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [part_id], "values": [values.tobytes()]})


def _decode_parts(batches: Batches, dtype: type) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for part_id, values in zip(
            batch["part"].to_pylist(), batch["values"], strict=True
        ):
            yield part_id, np.frombuffer(values.as_buffer(), dtype)
