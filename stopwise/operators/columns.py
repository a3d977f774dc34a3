"""Column selection by type or name, bulk column transforms, and wide-to-long reshaping."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stopwise.functions.missing import as_stored, finite
from stopwise.functions.sql import literal, quoted

ColumnRule = Callable[[str], str]

MELT_WIDTH = 20


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return all non-numeric columns. Reports treat booleans and dates as strings."""
    excluded = {*numeric_columns(df), *exclude}
    return [name for name in df.columns if name not in excluded]


def match_names(names: Iterable[str], patterns: Sequence[str]) -> list[str]:
    """Return the names that contain a case-insensitive match for any of the regex patterns."""
    return [
        name
        for name in names
        if any(re.search(p, name, re.IGNORECASE) for p in patterns)
    ]


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    kind: str | None = None,
    patterns: Sequence[str] | None = None,
) -> DataFrame:
    """Select the columns that match all given filters; ``kind`` is numeric, categorical or text."""
    selected = list(df.columns if names is None else names)
    if missing_columns := [name for name in selected if name not in df.columns]:
        raise ValueError(f"no such columns: {', '.join(missing_columns)}")
    if kind is not None:
        selectors = {
            "numeric": numeric_columns,
            "categorical": categorical_columns,
            "text": text_columns,
        }
        matching_columns = selectors[kind](df)
        selected = [name for name in selected if name in matching_columns]
    if patterns is not None:
        selected = match_names(selected, patterns)
    return df.selectExpr(*map(quoted, selected))


def drop_matching(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Drop columns whose names match a pattern, such as IDs, row numbers or known target leakage."""
    return df.drop(*match_names(df.columns, patterns))


def resolve_target(df: DataFrame, name: str, keywords: Sequence[str] = ()) -> str:
    """Find the target column by case-insensitive name, or else the first containing all keywords."""
    matches = [column for column in df.columns if column.lower() == name.lower()]
    if keywords:
        matches += [
            column
            for column in df.columns
            if all(kw in column.lower() for kw in keywords)
        ]
    if not matches:
        raise ValueError(f"the table has no target column {name!r}")
    return matches[0]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns from SQL expressions in a single projection."""
    if not expressions:
        return df
    aliased_exprs = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | aliased_exprs).values()
    )


def map_columns(df: DataFrame, columns: Iterable[str], rule: ColumnRule) -> DataFrame:
    """Apply ``rule`` to each of the given columns."""
    return with_expressions(df, {name: rule(quoted(name)) for name in columns})


def _melt(
    df: DataFrame,
    columns: Sequence[str],
    kind: str,
    rule: ColumnRule,
    keep: Sequence[str],
) -> DataFrame:
    def melt_batch(start: int) -> DataFrame:
        values_sql = ", ".join(
            f"{kind}({quoted(name)})" for name in columns[start : start + MELT_WIDTH]
        )
        explode_sql = (
            f"posexplode(CAST(array({values_sql}) AS array<{kind}>)) AS (_place, _cell)"
        )
        return df.selectExpr(*keep, explode_sql).selectExpr(
            "* EXCEPT (_place, _cell)",
            f"_place + {start} AS column_no",
            f"{rule('_cell')} AS value",
        )

    return reduce(
        DataFrame.union, map(melt_batch, range(0, len(columns) or 1, MELT_WIDTH))
    )


def melt_numeric(
    df: DataFrame,
    columns: Sequence[str],
    rule: ColumnRule = finite,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to rows of the ``keep`` expressions, ``column_no`` and ``value`` with ``rule`` applied.

    In long format, one small aggregation handles any number of columns. Columns are read in batches
    of ``MELT_WIDTH`` to keep the scans within whole-stage code generation. With a columnar source no
    value is read twice; materialize a wide table first if it is row-oriented or has an expensive plan.
    """
    return _melt(df, columns, "double", rule, keep)


def melt_text(
    df: DataFrame,
    columns: Sequence[str],
    rule: ColumnRule = as_stored,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``melt_numeric``, but with string values."""
    return _melt(df, columns, "string", rule, keep)


def aggregate_columns(
    df: DataFrame, agg_exprs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per aggregate: the ``keep`` aggregates, its index ``column_no`` and its ``total``.

    This is much cheaper than melting for statistics that need no grouping by value. As in
    ``melt_numeric``, each batch of ``MELT_WIDTH`` expressions shares one scan.
    """

    def aggregate_batch(start: int) -> DataFrame:
        agg_df = df.selectExpr(
            *keep,
            f"array({', '.join(agg_exprs[start : start + MELT_WIDTH])}) AS _totals",
        )
        long_df = agg_df.selectExpr(
            "* EXCEPT (_totals)", "posexplode(_totals) AS (column_no, total)"
        )
        return long_df.withColumn("column_no", F.col("column_no") + start)

    return reduce(
        DataFrame.union, map(aggregate_batch, range(0, len(agg_exprs), MELT_WIDTH))
    )


def lookup_by_column_no(values: Sequence[object], kind: str = "double") -> Column:
    """Index ``values``, which has one entry per melted column, by each row's ``column_no``."""
    return F.expr(f"CAST({literal(list(values))} AS array<{kind}>)[column_no]")


def build_column_index(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from ``column_no`` to ``column_name``."""
    index_df = spark.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return index_df.withColumn("column_name", lookup_by_column_no(columns, "string"))


def attach_column_names(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column_no`` with ``column_name`` in a DataFrame with at most one row per column.

    Columns absent from ``stats_df`` get a row with 0 for ``count_columns`` and null for the rest.
    """
    joined_df = build_column_index(stats_df.sparkSession, columns).join(
        F.broadcast(stats_df), "column_no", "left"
    )
    return joined_df.drop("column_no").fillna(0, subset=list(count_columns))


def collect_per_column(stats_df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Collect a DataFrame with at most one row per column into dicts keyed by column name."""
    return {columns[row.column_no]: row.asDict() for row in stats_df.collect()}
