"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from stopwise.llm import memory, ragged
from stopwise.sources import workspace

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GROUPED_BYTES = 4 << 20
_PARTITIONS_PER_NARROW_FILE = 48


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(docs: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add the named struct fields as columns, without a temporary column name that could collide."""
    struct_name = names[0]
    return docs.withColumn(struct_name, struct).withColumns(
        {n: F.col(struct_name)[n] for n in names}
    )


def row_key() -> Column:
    """Return a row key that tolerates null or duplicate ids. It sorts by id, with nulls last."""
    return F.struct(
        F.coalesce(doc_id(), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_row_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to a narrow DataFrame that has one row per ``row_key``.

    Uses a shuffle hash join with the narrow table as the build side, to avoid sorting the texts.
    """
    join_key = unique_column_name(docs, "row_key")
    narrow_df = results_df.withColumnRenamed("row_key", join_key).hint("shuffle_hash")
    return docs.join(narrow_df, row_key() == F.col(join_key), "left").drop(join_key)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to the shared folder and reads it back.

    This truncates lineage in a way that survives executor loss. The tables are deleted on exit.
    Partitions are sized for text data, so tables with only numeric or boolean columns are
    repartitioned into fewer files.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small_batches = memory.small_batches(spark)
    with workspace.scratch_folder(spark, purpose) as folder, releasing_shuffles(
        spark
    ), small_batches:
        table_ids = itertools.count()

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            if all(
                isinstance(field.dataType, (NumericType, BooleanType))
                for field in df.schema
            ):
                df = df.repartition(n_partitions // _PARTITIONS_PER_NARROW_FILE + 2)
            # These tables mostly contain hashes, which do not benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", False).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, each call receives many groups, which scales to millions of small
    groups. The caller is responsible for bounding the size of each group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in rebatch_by_group(
            batches, lambda rows: ragged.run_offsets(rows[key].to_numpy())[:-1]
        ):
            yield from function(groups)
        memory.release_unused()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    get_group_starts: Callable[[pa.RecordBatch], Sequence[int]],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows at the group boundaries given by ``get_group_starts``, so no group is split."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        split_index = max(get_group_starts(batch)[-1:], default=0)
        if (
            split_index
            and sum(part.nbytes for part in [*buffered, batch]) >= _GROUPED_BYTES
        ):
            yield pa.concat_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def store_blobs(df: DataFrame, folder: str) -> DataFrame:
    """Write megabyte-sized rows to Parquet and read them back. Small row groups bound reader memory."""
    sizes = {
        "block.size": 16 << 20,
        "page.size.row.check.min": 1,
        "page.size.row.check.max": 1,
    }
    options = {f"parquet.{name}": size for name, size in sizes.items()}
    df.write.options(**options).option("parquet.enable.dictionary", False).parquet(
        folder
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], T], source: str
) -> Callable[[], T]:
    """Return a function that lazily computes ``build(source)`` once per Python worker.

    Workers retain broadcast values across tasks, so the result is cached inside a broadcast value.
    """
    cache_bc = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        if "built" not in cache_bc.value:
            cache_bc.value["built"] = build(cache_bc.value["source"])
        return cache_bc.value["built"]

    return get_or_build
