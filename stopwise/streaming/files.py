"""Stream incoming Parquet files and backfill streaming jobs from stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stopwise.sources import workspace
from stopwise.sources.tables import table_location

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    folder: str,
) -> None:
    """Run a streaming job over a stored table in micro-batches, resuming from ``folder/checkpoint``.

    A table stored as a folder is streamed in place, including its partitions, regardless of file
    count. A single-file table cannot grow, so it is split into files that are moved to
    ``folder/inbox`` in two groups. In both cases, a rerun only processes the remaining data. If the
    single source file has since been replaced, the call fails because new rows cannot be identified.
    """
    location = table_location(spark, data_dir, table_name)
    source_df = spark.read.parquet(location)
    signature = workspace.get_file_signature(spark, location)

    def run_stream(input_dir: str, n_files: int) -> None:
        files_per_batch = min(
            MAX_FILES_PER_BATCH, math.ceil(n_files / BACKFILL_BATCHES)
        )
        stream = read_file_stream(spark, input_dir, source_df.schema, files_per_batch)
        run_available_now(build_writer(stream), f"{folder}/checkpoint")

    def list_parquet_files(path: str) -> list[str]:
        return [
            name
            for name in workspace.list_folder(spark, path)
            if name.endswith(".parquet")
        ]

    staging_dir = workspace.latest_version_path(spark, f"{folder}/pending")
    if (
        staging_dir
        and workspace.read_json(spark, f"{staging_dir}/_source.json") != signature
    ):
        raise ValueError(
            f"{location} was replaced after {folder} took it in; use a new folder"
        )
    if signature is None:
        run_stream(location, len(source_df.inputFiles()))
        return

    if staging_dir is None:
        with workspace.new_version(spark, f"{folder}/pending") as staging_dir:
            rows_per_file = math.ceil(source_df.count() / BACKFILL_BATCHES)
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir
            )
            workspace.write_json(spark, f"{staging_dir}/_source.json", signature)
    file_names = list_parquet_files(staging_dir)
    for file_group in (
        [file_names[:-1], file_names[-1:]] if len(file_names) > 1 else [file_names]
    ):
        for name in file_group:
            workspace.move(spark, f"{staging_dir}/{name}", f"{folder}/inbox/{name}")
        run_stream(f"{folder}/inbox", len(list_parquet_files(f"{folder}/inbox")))
