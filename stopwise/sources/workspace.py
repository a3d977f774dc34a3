"""Utilities for the cluster's shared folder and for small files on any file system Spark supports.

Outputs are never overwritten in place. Each run writes a new version alongside the existing ones
and then marks it complete, and readers use the latest complete version. Results are therefore
replaced atomically, and a job that fails mid-write leaves the previous result intact.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow.fs
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_MIN_ROWS_PER_FILE = 10_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stopwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/stopwise/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(
    df: DataFrame, purpose: str, n_rows: int | None = None
) -> DataFrame:
    """Checkpoint a wide DataFrame as Parquet, which is much smaller and supports column pruning."""
    return _materialize_parquet(df, new_folder_path(df.sparkSession, purpose), n_rows)


@contextmanager
def scratch_checkpoint(spark: SparkSession, rdd: RDD) -> Iterator[None]:
    """Checkpoint a new RDD on its next action, and delete the checkpoint files on exit."""
    if rdd.isCheckpointed():
        raise ValueError("the RDD has a checkpoint already")
    rdd.checkpoint()
    try:
        yield
    finally:
        if checkpoint_file := rdd.getCheckpointFile():
            fs, path = _resolve_hadoop_path(spark, checkpoint_file)
            fs.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder for intermediate tables, and delete it on exit."""
    folder = new_folder_path(spark, purpose)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_table(
    df: DataFrame, purpose: str, n_rows: int | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table for repeated columnar reads, deleted on exit."""
    with scratch_folder(df.sparkSession, purpose) as folder:
        yield _materialize_parquet(df, f"{folder}/rows", n_rows)


def _materialize_parquet(df: DataFrame, folder: str, n_rows: int | None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Given an approximate ``n_rows``, cap the rows per file so that each core has a file to read, even
    when few tasks write.
    """
    spark, writer = df.sparkSession, df.write
    if n_rows is not None:
        rows_per_core = n_rows // spark.sparkContext.defaultParallelism + 1
        writer = writer.option(
            "maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE)
        )
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_path(spark: SparkSession, location: str, description: str) -> str:
    """Return ``location``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"{description} not found: {location}")
    return location


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_file_signature(spark: SparkSession, location: str) -> list[int] | None:
    """Return a file's size and modification time, for change detection, or None for a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    status = fs.getFileStatus(path)
    return [status.getLen(), status.getModificationTime()] if status.isFile() else None


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder to ``target``, which must not already exist."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if not file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        False,
        hadoop_conf,
    ):
        raise OSError(f"could not copy {source} to {target}")


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with Spark's default scheme and host so that tasks can open it."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from ``qualify_uri``, for use inside tasks."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically write a small document as single-line JSON."""
    folder, _, name = location.rpartition("/")
    temp_location = f"{folder}/_{name}.{uuid.uuid4().hex[:8]}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(document).encode() + b"\n")
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_folder(spark, folder) if _VERSION_PATTERN.fullmatch(name)
    ]


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return an unused version path that sorts after all existing versions in the folder."""
    version_numbers = [
        int(_VERSION_PATTERN.fullmatch(name)[1])
        for name in _list_versions(spark, folder)
    ]
    return f"{folder}/v{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path, and commit it as the current version if the block succeeds."""
    version_path = next_version_path(spark, folder)
    yield version_path
    write_json(spark, f"{version_path}/{_COMPLETE_MARKER}", {})


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    for name in reversed(_list_versions(spark, folder)):
        if exists(spark, f"{folder}/{name}/{_COMPLETE_MARKER}"):
            return f"{folder}/{name}"
    return None
