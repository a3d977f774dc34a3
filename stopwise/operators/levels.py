"""Count, compare, sanitize and map the levels of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions.sql import literal, quoted
from stopwise.functions.text import safe_name
from stopwise.operators.columns import melt_text, lookup_by_column_no, with_expressions
from stopwise.operators.distribution import commonest, value_counts
from stopwise.operators.joins import lookup
from stopwise.session import cached
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

# Maximum levels per column to collect to the driver; larger mappings stay in a table.
MAX_INLINE_LEVELS = 512


@dataclass(frozen=True)
class Levels:
    """Counts of a column's top levels, most frequent first. ``complete`` if all levels are included."""

    counts: dict[str, int]
    n_rows: int
    n_missing: int

    @property
    def n_values(self) -> int:
        return self.n_rows - self.n_missing

    @property
    def complete(self) -> bool:
        return sum(self.counts.values()) == self.n_values

    @property
    def commonest(self) -> str | None:
        return next(iter(self.counts), None)


def count_levels(
    df: DataFrame, columns: Sequence[str], at_most: int = MAX_INLINE_LEVELS
) -> dict[str, Levels]:
    """Count the levels of all given columns in one scan and collect the most frequent of each."""
    # Append an all-null column: its null count gives the total row count.
    melted_df = melt_text(
        df.withColumn("_nothing", F.lit(None)), [*columns, "_nothing"]
    )
    column_counts: list[dict] = [{} for _ in range(len(columns) + 1)]
    for row in sorted(
        commonest(value_counts(melted_df), at_most).collect(), key=lambda r: r.rank_no
    ):
        column_counts[row.column_no][row.value] = row.n
    n_rows = column_counts.pop().get(None, 0)
    n_missing = [counts.pop(None, 0) for counts in column_counts]
    return {
        name: Levels(column_counts[i], n_rows, n_missing[i])
        for i, name in enumerate(columns)
    }


@dataclass(frozen=True)
class LevelMap:
    """A mapping from each of a column's ``size`` levels to a numeric value.

    A small mapping is held in ``entries`` and inlined as a literal in the query plan. A large one is
    stored as a (level, number) Parquet table at ``location`` and applied with a join.
    """

    size: int
    entries: dict[str, float] | None = None
    location: str | None = None

    @classmethod
    def of(cls, mapping_df: DataFrame) -> LevelMap:
        """Build the mapping from a DataFrame with ``level`` and ``number`` columns."""
        spark = mapping_df.sparkSession
        with cached(
            mapping_df.selectExpr("level", "double(number) AS number")
        ) as mapping_df:
            size = mapping_df.count()
            if size <= MAX_INLINE_LEVELS:
                return cls(size, entries=dict(sorted(mapping_df.collect())))
            location = workspace.new_folder_path(spark, "levels")
            mapping_df.write.parquet(location)
            return cls(size, location=location)

    @classmethod
    def of_entries(cls, spark: SparkSession, entries: dict[str, float]) -> LevelMap:
        if len(entries) <= MAX_INLINE_LEVELS:
            return cls(len(entries), entries)
        return cls.of(
            from_rows(spark, list(entries.items()), "level string, number double")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("level string, number double").parquet(self.location)


def map_levels(
    df: DataFrame, level_maps: Mapping[str, LevelMap], suffix: str
) -> DataFrame:
    """Add a ``<name><suffix>`` column with each column's mapped values; unmapped levels give null."""
    mapped_df, inline_exprs = df, {}
    for name, level_map in level_maps.items():
        level_sql = f"string({quoted(name)})"
        if level_map.location is None:
            map_sql = f"CAST({literal(level_map.entries)} AS map<string, double>)"
            inline_exprs[name + suffix] = f"try_element_at({map_sql}, {level_sql})"
        else:
            mapped_df = lookup(
                mapped_df.withColumn("_level", F.expr(level_sql)),
                level_map.table(df.sparkSession).toDF("_level", name + suffix),
                "_level",
                keys_from=df.selectExpr(f"{level_sql} AS _level"),
            ).drop("_level")
    return with_expressions(mapped_df, inline_exprs)


def level_differences(
    train_df: DataFrame, holdout_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each level's train and holdout row counts, and which of the two sets it appears in."""
    melted_df = melt_text(train_df, columns, keep=["true AS in_train"]).unionByName(
        melt_text(holdout_df, columns, keep=["false AS in_train"])
    )
    counts_df = (
        melted_df.filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            F.expr("count_if(in_train) AS n_train"),
            F.expr("count_if(NOT in_train) AS n_holdout"),
        )
    )
    presence = (
        F.when(F.col("n_holdout") == 0, "train_only")
        .when(F.col("n_train") == 0, "holdout_only")
        .otherwise("both")
    )
    return counts_df.select(
        lookup_by_column_no(columns, "string").alias("column_name"),
        F.col("value").alias("level"),
        "n_train",
        "n_holdout",
        presence.alias("presence"),
    )


_NUMERIC_SUFFIX_PATTERN = literal(r"^(.*)\.([1-9][0-9]{0,17})\z")


def sanitize_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level a ``safe_name`` that is unique within its column.

    When sanitized names collide, the level left unchanged by sanitizing keeps the name, or else the
    first in sort order. The j-th remaining level gets the j-th numeric suffix that does not collide
    with another level's name.
    """
    sanitized_df = (
        melt_text(df, columns)
        .filter("value IS NOT NULL")
        .distinct()
        .selectExpr("column_no", "value AS level", f"{safe_name('value')} AS stem")
    )
    stem_window = Window.partitionBy("column_no", "stem")
    priority_window = stem_window.orderBy(F.col("level") != F.col("stem"), "level")
    ranked_df = sanitized_df.withColumn(
        "turn", F.row_number().over(priority_window) - 1
    )
    # A name with a numeric suffix emits an extra row that reserves that suffix under its base name.
    entries_df = ranked_df.selectExpr(
        "column_no",
        f"""stack(2, stem, level, bigint(turn), bigint(NULL),
            regexp_extract(stem, {_NUMERIC_SUFFIX_PATTERN}, 1), NULL, NULL,
            IF(turn = 0, try_cast(regexp_extract(stem, {_NUMERIC_SUFFIX_PATTERN}, 2) AS bigint), NULL)
        ) AS (stem, level, turn, suffix)""",
    ).filter("level IS NOT NULL OR suffix IS NOT NULL")
    # The i-th reserved suffix t has t - i free suffixes below it, so ranks above t - i shift up by one.
    first_shifted_rank = (
        F.col("suffix") - F.count("suffix").over(stem_window.orderBy("suffix")) + 1
    )
    suffix_offset = F.count("suffix").over(stem_window.orderBy("turn"))
    return (
        entries_df.withColumn("turn", F.coalesce("turn", first_shifted_rank))
        .withColumn("number", F.col("turn") + suffix_offset)
        .filter("level IS NOT NULL")
        .select(
            lookup_by_column_no(columns, "string").alias("column_name"),
            "level",
            F.expr("IF(number = 0, stem, concat(stem, '.', number)) AS safe_name"),
        )
    )
