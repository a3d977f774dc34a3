"""CSV I/O for our own exports and for external deliveries that need line-by-line validation.

Both formats escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
Spark's CSV reader silently repairs malformed quoting, so deliveries are read as text lines and
split with a regular expression that only accepts well-formed records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from stopwise.functions.missing import (
    DELIVERY_NULL_TOKENS,
    EXPORT_NULL_TOKENS,
    finite,
    nullify_codes,
)
from stopwise.functions.sql import with_pushdown_barrier, literal, quoted
from stopwise.functions.text import is_integer, is_number
from stopwise.operators.columns import (
    map_columns,
    attach_column_names,
    with_expressions,
)
from stopwise.sources import csv_records, workspace
from stopwise.sources.tables import publish

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches a field and its comma. Possessive quantifiers prevent stack overflows on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_SPECIAL_NUMBERS = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
_SPARK_TYPES = {
    "integer": "bigint",
    "double": "double",
    "string": "string",
    "empty": "string",
}
# Types that the CSV reader parses with the same result as a cast from string, but much faster.
_PRIMITIVE_TYPES = ("string", "double", "int", "bigint", "boolean")
# Maximum fields per exported file: about 60 MB at typical survey field lengths.
FIELDS_PER_FILE = 10_000_000
_INFERENCE_SAMPLE_SIZE = 1_000


def write_csv(df: DataFrame, path: str, fields_per_file: int = FIELDS_PER_FILE) -> None:
    """Write CSV files with a header to a new directory. Nulls are written as NA.

    CSV is many times larger than Parquet, and files are not splittable when read in multiline
    mode, so each task rolls over to a new file after ``fields_per_file`` fields.
    """
    max_records = max(1, fields_per_file // len(df.columns))
    df.write.options(**_CSV_OPTIONS, nullValue="NA", maxRecordsPerFile=max_records).csv(
        path
    )


def publish_csv(df: DataFrame, path: str) -> str:
    """Write CSV as a new version under ``path``, replacing the last, and return the version path."""
    with workspace.new_version(df.sparkSession, path) as version_path:
        write_csv(df, version_path)
    return version_path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = EXPORT_NULL_TOKENS,
    multi_line: bool = True,
    bytes_per_task: int | None = None,
) -> DataFrame:
    """Read CSV with a header. Without a schema, types are inferred from all records.

    Large files are split across tasks, parsed once and materialized in the shared workspace. If no
    field contains a line break, pass ``multi_line=False`` to read the files directly instead.
    """
    if multi_line:
        columns = _read_raw_fields(spark, path, schema, multi_line=True).columns
        raw_df = csv_records.read_fields(
            spark, path, columns, _CSV_OPTIONS, bytes_per_task
        )
    else:
        raw_df = _read_raw_fields(spark, path, schema, multi_line=False)
    return _apply_schema(raw_df, schema, null_tokens)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output directly, since each file is small enough for a single task."""
    if schema is not None and all(
        field.dataType.simpleString() in _PRIMITIVE_TYPES for field in schema
    ):
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue="NA", emptyValue="NA"
        )
        return reader.csv(
            workspace.require_path(spark, path, "CSV input"), schema, mode="FAILFAST"
        )
    return _apply_schema(
        _read_raw_fields(spark, path, schema, multi_line=True),
        schema,
        EXPORT_NULL_TOKENS,
    )


def _read_raw_fields(
    spark: SparkSession, path: str, schema: StructType | None, multi_line: bool
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(
            ", ".join(f"{quoted(name)} string" for name in schema.names)
        )
    return reader.csv(workspace.require_path(spark, path, "CSV input"))


def _apply_schema(
    raw_df: DataFrame, schema: StructType | None, null_tokens: Sequence[str]
) -> DataFrame:
    string_df = map_columns(
        raw_df, raw_df.columns, lambda value: nullify_codes(value, null_tokens)
    )
    if schema is not None:
        spark_types = {field.name: field.dataType.simpleString() for field in schema}
    else:
        # One non-numeric value in the sample makes a column a string. The rest need a full scan.
        inferred = _infer_column_types(
            raw_df.limit(_INFERENCE_SAMPLE_SIZE), raw_df.columns, null_tokens
        )
        inferred |= _infer_column_types(
            raw_df,
            [name for name in raw_df.columns if inferred[name] != "string"],
            null_tokens,
        )
        spark_types = {name: _SPARK_TYPES[dtype] for name, dtype in inferred.items()}
    casts = {
        name: f"CAST({quoted(name)} AS {dtype})" for name, dtype in spark_types.items()
    }
    return with_expressions(string_df, casts)


def _infer_column_types(
    raw_df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str]
) -> dict[str, str]:
    """Map each of the given raw string columns to its ``inferred_type``."""
    if not columns:
        return {}
    columns_sql = ", ".join(map(quoted, columns))
    cells = raw_df.selectExpr(
        f"posexplode(array({columns_sql})) AS (column_no, field)"
    ).withColumn(
        "value", F.expr(_normalize_special_numbers(nullify_codes("field", null_tokens)))
    )
    return {
        row.field: row.inferred_type
        for row in _summarize_field_types(cells, columns).collect()
    }


def _normalize_special_numbers(value: str) -> str:
    """Build SQL that maps NaN, infinities and bigint overflows to '0.0' so they infer as double."""
    is_long_integer = f"length({value}) > 18 AND {is_integer(value)}"
    overflows_bigint = f"{is_long_integer} AND try_cast({value} AS bigint) IS NULL"
    return f"IF(array_contains({literal(_SPECIAL_NUMBERS)}, {value}) OR {overflows_bigint}, '0.0', {value})"


def _summarize_field_types(cells: DataFrame, field_names: Sequence[str]) -> DataFrame:
    type_code = f"""CASE WHEN value IS NULL THEN 0 WHEN {is_integer("value")} THEN 1
        WHEN {is_number("value")} THEN 2 ELSE 3 END"""
    count_columns = ["n_null", "n_integer", "n_decimal", "n_text"]
    counts = (
        cells.groupBy("column_no", F.expr(type_code).alias("kind"))
        .count()
        .groupBy("column_no")
        .agg(
            *(
                F.expr(f"sum(IF(kind = {i}, count, 0)) AS {name}")
                for i, name in enumerate(count_columns)
            )
        )
    )
    return attach_column_names(counts, field_names, count_columns).selectExpr(
        "column_name AS field",
        f"int(array_position({literal(list(field_names))}, column_name)) AS field_no",
        *count_columns,
        """CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
            WHEN n_integer > 0 THEN 'integer' ELSE 'empty' END AS inferred_type""",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery's UTF-8 files as rows of ``file_name`` and ``line``.

    A file may also arrive as part files in a partition directory named ``file_name=NAME``.
    """
    lines = spark.read.text(workspace.require_path(spark, path, "CSV delivery"))
    file_name_expr = (
        "string(file_name)" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return lines.selectExpr(f"{file_name_expr} AS file_name", "value AS line")


def _is_data_line(field_names: Sequence[str]) -> str:
    return f"line NOT IN ('', {literal(','.join(field_names))})"


def _split_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split data lines into ``raw`` fields, recording any structural error in ``problem``."""
    fields_expr = f"regexp_extract_all(concat(line, ','), {literal(_FIELD_PATTERN)}, 1)"
    tokenized = lines.filter(_is_data_line(field_names)).selectExpr(
        "*", with_pushdown_barrier(fields_expr, "raw")
    )
    matched_bytes = "octet_length(array_join(raw, ','))"
    error_expr = f"""CASE WHEN {matched_bytes} <> octet_length(line) THEN 'broken quoting'
        WHEN size(raw) <> {len(field_names)} THEN 'wrong number of fields' END"""
    return tokenized.withColumn("problem", F.expr(error_expr))


def _unquote_field(raw: str, null_tokens: Sequence[str]) -> str:
    unescaped = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
    null_variants = [*null_tokens, *(f'"{token}"' for token in null_tokens)]
    return f"""CASE WHEN {nullify_codes(raw, null_variants)} IS NULL THEN NULL
        WHEN startswith({raw}, '"') THEN {unescaped} ELSE {raw} END"""


def _strict_cast(expr: str, field: StructField) -> str:
    """Build SQL that casts a string to the field's type, or yields null unless strictly valid."""
    cast_expr = f"try_cast({expr} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"IF({is_integer(expr)}, {cast_expr}, NULL)"
    if isinstance(field.dataType, NumericType):
        return f"IF({is_number(expr)} AND {finite(cast_expr)} IS NOT NULL, {cast_expr}, NULL)"
    return cast_expr


def infer_types(
    lines: DataFrame,
    field_names: Sequence[str],
    null_tokens: Sequence[str] = DELIVERY_NULL_TOKENS,
) -> DataFrame:
    """Count each field's values by type and infer its data type, using only well-formed records."""
    cells = (
        _split_records(lines.select("line"), field_names)
        .filter("problem IS NULL")
        .selectExpr("posexplode(raw) AS (column_no, field)")
        .withColumn("value", F.expr(_unquote_field("field", null_tokens)))
    )
    return _summarize_field_types(cells, field_names)


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    null_tokens: Sequence[str] = DELIVERY_NULL_TOKENS,
) -> DataFrame:
    """Parse non-empty, non-header lines into a typed ``record``, with any error in ``problem``."""
    unquote_expr = f"transform(raw, field -> {_unquote_field('field', null_tokens)})"
    records = _split_records(lines, schema.names).selectExpr(
        "*", with_pushdown_barrier(unquote_expr, "texts")
    )
    string_exprs = {name: f"get(texts, {i})" for i, name in enumerate(schema.names)}
    casts = {
        field.name: _strict_cast(string_exprs[field.name], field) for field in schema
    }
    cast_errors = [
        f"IF({string_exprs[name]} IS NOT NULL AND {casts[name]} IS NULL, {literal('bad ' + name)}, NULL)"
        for name in schema.names
        if schema[name].dataType.typeName() != "string"
    ]
    struct_fields = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in casts.items()
    )
    return records.selectExpr(
        *map(quoted, lines.columns),
        f"coalesce({', '.join(['problem', *cast_errors])}) AS problem",
        f"struct({struct_fields}) AS record",
    )


def ingest_lines(lines: DataFrame, schema: StructType, out_dir: str) -> DataFrame:
    """Parse the lines once, publish them as ``delivery``, and return the accepted records.

    The table is partitioned by ``status``. Valid lines are stored as typed records in ``accepted``.
    Invalid lines are stored unchanged in ``quarantine``, with the rejection reason in ``problem``.
    """
    input_metrics = Observation()
    parse_metrics = Observation()
    records = parse_lines(lines.observe(input_metrics, F.count("*")), schema)
    is_valid = F.isnull("problem")
    output_df = records.observe(parse_metrics, F.count("*"), F.count("problem")).select(
        F.when(is_valid, F.col("record")).alias("record"),
        *(F.when(~is_valid, F.col(quoted(name))).alias(name) for name in lines.columns),
        "problem",
        F.when(is_valid, "accepted").otherwise("quarantine").alias("status"),
    )
    delivery = publish(output_df, f"{out_dir}/delivery", partition_by=["status"])
    [n_lines], [n_records, n_rejected] = (
        input_metrics.get.values(),
        parse_metrics.get.values(),
    )
    log.info(
        "Of %d lines, %d were skipped, %d rejected and %d accepted",
        *(n_lines, n_lines - n_records, n_rejected, n_records - n_rejected),
    )
    return delivery.filter("status = 'accepted'").select("record.*")


def ingest_delivery(
    spark: SparkSession, path: str, schema: StructType, out_dir: str
) -> DataFrame:
    """Ingest a directory of delivered CSV files and return the accepted records."""
    return ingest_lines(read_lines(spark, path), schema, out_dir)
