"""Read Parquet input tables and publish versioned Parquet or JSON results."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.sources import workspace


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return workspace.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, name))


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from a small list, such as one row per feature.

    Uses Arrow so that no Python worker has to deserialize the rows.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def publish(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new version in ``folder``, superseding earlier runs, and read it back."""
    spark = df.sparkSession
    with workspace.new_version(spark, folder) as version_path:
        df.write.format(file_format).partitionBy(*partition_by).save(version_path)
    return spark.read.schema(df.schema).format(file_format).load(version_path)


def read_published(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest complete version of a published result."""
    version_path = workspace.latest_version_path(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.format(file_format).load(version_path)
