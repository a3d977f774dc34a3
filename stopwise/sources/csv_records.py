"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. Escaped quotes come in pairs, so the parity of the preceding
quotes determines this. The first pass counts the lines with an odd number of quotes in each split,
and a prefix sum gives each split's initial quote state. The second pass assembles lines into records
within each split. Only the fragments of records that span a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.session import clone_session
from stopwise.sources import workspace

_MIN_SPLIT_BYTES = 128 << 10
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# ``from_csv`` treats this character as a line separator.
_PARSER_LINE_SEP = "\uffff"
# ``owner`` is the offset of the split where the fragment's record begins, or null for a complete record.
_FRAGMENT_SCHEMA = (
    "file bigint, start bigint, owner bigint, is_header boolean, text string"
)
_COMPLETE_HEADER_OWNER = -1

# (file ID, start byte offset of the split)
Split = tuple[int, int]


def read_fields(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    csv_options: Mapping[str, object],
    max_partition_bytes: int | None = None,
) -> DataFrame:
    """Read the records after each file's header as string columns, materialized in the shared folder.

    Records end in LF or CRLF, and empty lines between them are skipped. An unclosed quote, or a
    stray quote that would merge two records, raises an error.
    """
    # Both passes must use the same splits, even if executors are added or removed between them.
    split_conf = {
        "spark.sql.files.minPartitionNum": max(
            2, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": _MIN_SPLIT_BYTES,
    }
    if max_partition_bytes is not None:
        split_conf["spark.sql.files.maxPartitionBytes"] = max_partition_bytes
    lines = clone_session(spark, split_conf).read.text(path, lineSep="\n")
    lines = lines.selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "value",
    )
    # Safe to broadcast: at most one entry per split, and the driver already lists all splits to schedule them.
    owners = spark.sparkContext.broadcast(_find_open_quote_splits(lines, path))
    fragments = lines.mapInArrow(
        lambda batches: _pieces(batches, owners.value), _FRAGMENT_SCHEMA
    )

    is_complete = F.isnull("owner")
    folder = workspace.new_folder_path(spark, "csv")
    parsed = fragments.withColumns(
        {
            "record": F.when(
                is_complete,
                _parse_record(F.col("text"), len(column_names), csv_options),
            ),
            "text": F.when(~is_complete, F.col("text")),
        }
    )
    parsed.write.parquet(f"{folder}/pieces")
    stored = spark.read.schema(parsed.schema).parquet(f"{folder}/pieces")

    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "text")))["text"], "\n"
    )
    reassembled = (
        stored.filter(~is_complete)
        .groupBy("file", "owner")
        .agg(F.max("is_header").alias("is_header"), text.alias("text"))
        .select(
            "is_header",
            _parse_record(F.col("text"), len(column_names), csv_options).alias(
                "record"
            ),
        )
    )
    reassembled.write.parquet(f"{folder}/joined")
    cross_split = (
        spark.read.schema(reassembled.schema)
        .parquet(f"{folder}/joined")
        .filter("NOT is_header")
    )
    return (
        stored.filter(is_complete)
        .select("record.*")
        .union(cross_split.select("record.*"))
        .toDF(*column_names)
    )


def _find_open_quote_splits(lines: DataFrame, path: str) -> dict[Split, int]:
    """Map each split that starts inside quotes to the offset of the split where the quote opened."""
    quote_parity = F.expr(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = (
        lines.groupBy("file", "start")
        .agg(F.sum(quote_parity).alias("n_odd"))
        .select(
            "file",
            "start",
            F.max(F.when(F.col("n_odd") > 0, F.col("start")))
            .over(preceding_window)
            .alias("owner"),
            (F.sum("n_odd").over(preceding_window) % 2 == 1).alias("starts_inside"),
            (F.sum("n_odd").over(file_window) % 2 == 1).alias("never_closes"),
        )
    )
    open_splits = splits.filter("starts_inside OR never_closes").collect()
    if any(split.never_closes for split in open_splits):
        raise ValueError(f"a quote is never closed in {path}")
    return {(split.file, split.start): split.owner for split in open_splits}


def _parse_record(
    text: Column, n_fields: int, csv_options: Mapping[str, object]
) -> Column:
    record = F.when(
        text.endswith("\r"), F.substring(text, 1, F.length(text) - 1)
    ).otherwise(text)
    is_malformed = (record.contains("\n") | record.contains("\r")) & ~record.rlike(
        _RECORD_PATTERN
    )
    error_message = F.concat(
        F.lit("a line break lies outside quotes in: "), F.substring(text, 1, 200)
    )
    validated = F.when(is_malformed, F.raise_error(error_message)).otherwise(record)
    names = [f"f{i}" for i in range(n_fields)]
    options = {k: str(v) for k, v in csv_options.items()}
    fields = F.from_csv(
        validated, ", ".join(f"{name} string" for name in names), options
    )
    return F.when(
        text.contains(_PARSER_LINE_SEP), _parse_with_regex(validated, names)
    ).otherwise(fields)


def _parse_with_regex(record: Column, field_names: Sequence[str]) -> Column:
    """Parse a record with a regex, as a slower fallback that gives the same fields as ``from_csv``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.nullif(
            F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
        )

    def to_struct(fields: Column) -> Column:
        return F.struct(
            *(F.get(fields, i).alias(name) for i, name in enumerate(field_names))
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.transform(F.array(F.transform(raw_fields, unquote)), to_struct)[0]


def _pieces(
    batches: Iterable[pa.RecordBatch], owners: Mapping[Split, int]
) -> Iterator[pa.RecordBatch]:
    for split, chunks in groupby(
        _iter_split_lines(batches), key=lambda chunk: chunk[0]
    ):
        owner, is_first = owners.get(split), True
        for texts, is_closed in _assemble_records(
            (lines for _, lines in chunks), owner is not None
        ):
            if is_first and len(texts) and (owner is not None or split[1] == 0):
                header_owner = _COMPLETE_HEADER_OWNER if is_closed else 0
                yield _build_record_batch(
                    split,
                    texts[:1],
                    header_owner if owner is None else owner,
                    owner is None,
                )
                texts, is_first = texts[1:], False
            yield _build_record_batch(
                split, texts, None if is_closed else split[1], False
            )


def _iter_split_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.Array]]:
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        offsets = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield (int(file_ids[start]), int(offsets[start])), batch["value"][
                start:stop
            ]


def _assemble_records(
    chunks: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """A split's lines, joined up to each one that ends outside quotes, and then any that are left."""

    def join_lines(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
        line_groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)
        return pc.binary_join(line_groups, pa.scalar("\n", lines.type))

    pending: list[pa.Array] = []
    for lines in chunks:
        quote_parity = (
            np.cumsum(pc.count_substring(lines, '"').to_numpy()) + in_quotes
        ) % 2
        offsets = np.append(
            0, sum(map(len, pending)) + np.flatnonzero(quote_parity == 0) + 1
        )
        lines = pa.concat_arrays([*pending, lines])
        records = join_lines(lines, offsets)
        pending = [lines[offsets[-1] :]]
        in_quotes = quote_parity[-1]
        yield records.filter(
            pc.invert(pc.is_in(records, pa.array(["", "\r"], records.type)))
        ), True
    if in_quotes:
        yield join_lines(pending[0], [0, len(pending[0])]), False


def _build_record_batch(
    split: Split, texts: pa.Array, owner: int | None, is_header: bool
) -> pa.RecordBatch:
    int_scalars = (pa.scalar(value, pa.int64()) for value in (*split, owner))
    constant_columns = [
        pa.repeat(value, len(texts)) for value in (*int_scalars, is_header)
    ]
    return pa.record_batch(
        [*constant_columns, texts], ["file", "start", "owner", "is_header", "text"]
    )
