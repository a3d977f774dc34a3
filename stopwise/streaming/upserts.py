"""A Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

BATCHES_PER_SNAPSHOT = 50


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has been written yet."""
    if workspace.exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    return from_rows(spark, [], schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches append changed rows, and readers take the latest row per key.

    Write cost scales with the number of changed rows rather than the table size. Upserts are
    idempotent, because a batch retried after a failure only appends the same rows again. The table
    is periodically compacted into a snapshot, and readers skip the batches that the snapshot covers.
    """

    folder: str
    schema: str
    keys: Sequence[str]

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        spark = updates.sparkSession
        era, offset = divmod(batch_id, BATCHES_PER_SNAPSHOT)
        updates.select("*", batch_id_col).write.mode("append").parquet(
            f"{self.folder}/era={era}"
        )
        if offset == BATCHES_PER_SNAPSHOT - 1:
            with workspace.new_version(
                spark, f"{self.folder}/_snapshots"
            ) as snapshot_path:
                self.read(spark).select("*", batch_id_col).write.parquet(snapshot_path)
                workspace.write_json(spark, f"{snapshot_path}/_era.json", era)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, batch_id long"
        snapshot_path = workspace.latest_version_path(
            spark, f"{self.folder}/_snapshots"
        )
        era = (
            workspace.read_json(spark, f"{snapshot_path}/_era.json") + 1
            if snapshot_path
            else 0
        )
        changes = read_or_empty(spark, f"{self.folder}/era={era}", schema)
        if snapshot_path:
            changes = changes.union(spark.read.schema(schema).parquet(snapshot_path))
        value_struct = F.struct(*changes.drop(*self.keys, "batch_id").columns)
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest.select(*self.keys, "latest.*")
