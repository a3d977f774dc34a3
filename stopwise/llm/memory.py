"""Limit executor memory usage when transferring text between the JVM and Python.

Arrow buffers and Python workers use memory outside the JVM heap, so Spark cannot spill them.
Both also retain the memory allocated for their largest batch for the lifetime of the executor.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at ``BATCH_BYTES`` for the rest of the session. Rows are never split."""
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_BATCH_BYTES_CONF)
    )
    if limit > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_arrow_batch_size`` within the context and restore the previous limit on exit."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def release_unused() -> None:
    """Release a worker's unused memory to the operating system. Call this at the end of a task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
