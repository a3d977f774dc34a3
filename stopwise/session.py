"""SparkSession setup with tuned defaults, and helpers for running jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # These save tens of milliseconds per Python task and per step of a wide query plan.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` come from the cluster."""
    builder = SparkSession.builder.appName("stopwise")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(overrides or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone the session with config overrides that do not affect jobs in other threads."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap codegen method size to allow JIT compilation, however ``spark`` was built."""
    key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(key)
    spark.conf.set(key, min(original_limit, DEFAULT_SPARK_CONF[key], key=int))
    try:
        yield
    finally:
        spark.conf.set(key, original_limit)


def limit_shuffle_partitions(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Clone the session with capped shuffle partitions, since each has its own state store.

    Intended for streaming queries with little state.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": min(configured, max_partitions)}
    )


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent steps concurrently in the caller's job group and return results in order.

    If a step fails, any steps that have not started are skipped.
    """
    failed = Event()

    def run_step(step: Callable[[], T]) -> T | None:
        try:
            return None if failed.is_set() else step()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            failed.set()


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a step in a background thread in the caller's job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
