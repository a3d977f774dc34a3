"""Encoders that are fitted on training data only and can transform any batch or streaming DataFrame.

Each is a frozen dataclass of plain values, so a fitted encoder can be serialized as JSON.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions.missing import finite
from stopwise.functions.sql import literal, literal_list, quoted
from stopwise.operators.cleaning import fill_missing
from stopwise.operators.columns import with_expressions
from stopwise.operators.distribution import moments
from stopwise.operators.levels import LevelMap, Levels, count_levels, map_levels
from stopwise.operators.ranking import assign_range_slices, add_group_positions
from stopwise.session import run_concurrently

ONE_HOT_LAYOUTS = ("all", "drop_first", "first_full")
POOLED_LEVEL = "other"


@dataclass(frozen=True)
class Fill:
    """Fills each column's missing values with a fitted value."""

    values: dict[str, float | str | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return fill_missing(df, self.values)


@dataclass(frozen=True)
class Scale:
    """Standardizes numeric columns. Constant columns are only centred, and missing values stay null."""

    moments: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Scale:
        stats = moments(train_df, columns)
        return cls({name: stats.get(name, (None, None)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({finite(quoted(name))} - {literal(mean)}) / {literal(sd or 1.0)}"
            for name, (mean, sd) in self.moments.items()
        }
        return with_expressions(df, scaled_exprs)


@dataclass(frozen=True)
class Pool:
    """Replaces levels that were rare or unseen in training with ``POOLED_LEVEL``."""

    kept: dict[str, list[str]]

    @classmethod
    def fit(cls, levels: Mapping[str, Levels], min_share: float = 0.01) -> Pool:
        frequent_levels = {}
        for name, stats in levels.items():
            frequent_levels[name] = [
                v for v, n in stats.counts.items() if n / stats.n_values >= min_share
            ]
            if len(frequent_levels[name]) == len(stats.counts) and not stats.complete:
                raise ValueError(
                    f"count more levels of {name} to pool at a share of {min_share}"
                )
        return cls(frequent_levels)

    def levels_after(self, name: str, unpooled: Levels) -> Levels:
        """Return a column's training level counts after pooling, without another scan."""
        counts = {level: unpooled.counts[level] for level in self.kept[name]}
        if n_pooled := unpooled.n_values - sum(counts.values()):
            counts[POOLED_LEVEL] = counts.get(POOLED_LEVEL, 0) + n_pooled
        return Levels(counts, unpooled.n_rows, unpooled.n_missing)

    def transform(self, df: DataFrame) -> DataFrame:
        pooled_exprs = {
            name: f"IF({quoted(name)} NOT IN ({literal_list([*frequent_levels, POOLED_LEVEL])}), "
            f"{literal(POOLED_LEVEL)}, {quoted(name)})"
            for name, frequent_levels in self.kept.items()
        }
        return with_expressions(df, pooled_exprs)


@dataclass(frozen=True)
class TargetEncode:
    """Adds ``NAME_te``: the mean class index of each level, falling back to the global mean."""

    maps: dict[str, LevelMap]
    overall: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], class_index_sql: str
    ) -> TargetEncode:
        """Fit the per-level means of ``class_index_sql``, a SQL expression over ``train_df``."""
        mean = F.expr(f"avg({class_index_sql}) AS number")

        def compute_level_means(name: str) -> LevelMap:
            by_level = train_df.groupBy(
                F.col(quoted(name)).cast("string").alias("level")
            )
            return LevelMap.of(by_level.agg(mean).dropna())

        jobs = [
            lambda: train_df.agg(mean).first()[0],
            *(partial(compute_level_means, name) for name in columns),
        ]
        global_mean, *level_maps = run_concurrently(train_df.sparkSession, jobs)
        return cls(dict(zip(columns, level_maps)), global_mean)

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_te" for name in self.maps]

    def transform(self, df: DataFrame) -> DataFrame:
        return fill_missing(
            map_levels(df, self.maps, "_te"), dict.fromkeys(self.outputs, self.overall)
        )


@dataclass(frozen=True)
class OneHot:
    """One-hot encodes the training levels, ordered by column and then by code point.

    The layout keeps ``all`` levels, drops each column's first level (``drop_first``), or drops it in
    all but the first column (``first_full``). Null, unseen and dropped levels set no indicator, so
    the output always aligns with the training features.
    """

    maps: dict[str, LevelMap]
    layout: str = "all"

    def __post_init__(self) -> None:
        if self.layout not in ONE_HOT_LAYOUTS:
            raise ValueError(f"the layout must be one of {', '.join(ONE_HOT_LAYOUTS)}")

    @classmethod
    def fit(
        cls, train_df: DataFrame, levels: Mapping[str, Levels], layout: str = "all"
    ) -> OneHot:
        def rank_levels(name: str) -> LevelMap:
            if levels[name].complete:
                ranks = {
                    level: i for i, level in enumerate(sorted(levels[name].counts))
                }
                # Spark scans a map literal linearly, so keep the most frequent levels first.
                return LevelMap(
                    len(ranks), {level: ranks[level] for level in levels[name].counts}
                )
            levels_df = (
                train_df.selectExpr(f"string({quoted(name)}) AS level")
                .dropna()
                .distinct()
            )
            ranked_df = add_group_positions(
                assign_range_slices(levels_df, "level"), [], ["level"]
            )
            return LevelMap.of(ranked_df.withColumnRenamed("position", "number"))

        return cls({name: rank_levels(name) for name in levels}, layout)

    @property
    def _omitted(self) -> list[int]:
        first, rest = {"all": (0, 0), "drop_first": (1, 1), "first_full": (0, 1)}[
            self.layout
        ]
        return [rest if i else first for i in range(len(self.maps))]

    @property
    def widths(self) -> list[int]:
        """Number of indicators per column."""
        return [
            max(0, level_map.size - n)
            for level_map, n in zip(self.maps.values(), self._omitted)
        ]

    @property
    def width(self) -> int:
        return sum(self.widths)

    def with_ranks(self, df: DataFrame) -> DataFrame:
        """Add the layout-independent ``NAME_rank`` columns used by the SQL expressions below."""
        return map_levels(df, self.maps, "_rank")

    @property
    def indexes_sql(self) -> list[str]:
        """SQL expressions for the index of the active indicator within each column; null if none."""
        ranks = (quoted(f"{name}_rank") for name in self.maps)
        return [
            f"IF({rank} > 0, {rank} - 1, NULL)" if n else rank
            for rank, n in zip(ranks, self._omitted)
        ]

    @property
    def positions_sql(self) -> str:
        """SQL array of each column's active indicator position in the feature vector, or -1 if none."""
        offsets = accumulate(self.widths, initial=0)
        positions = [
            f"coalesce({i} + {offset}, -1)"
            for i, offset in zip(self.indexes_sql, offsets)
        ]
        return f"CAST(array({', '.join(positions)}) AS array<int>)"

    def transform(self, df: DataFrame) -> DataFrame:
        ranked_df = self.with_ranks(df).withColumn(
            "positions", F.expr(self.positions_sql)
        )
        return ranked_df.drop(*(f"{name}_rank" for name in self.maps))

    def positions(self, spark: SparkSession) -> dict[str, dict[str, int]]:
        """Return each training level's position, or -1 if dropped. The caller must bound the width."""
        positions = {}
        offsets = accumulate(self.widths, initial=0)
        for (name, level_map), n_omitted, offset in zip(
            self.maps.items(), self._omitted, offsets
        ):
            ranks = (
                level_map.entries
                if level_map.location is None
                else dict(level_map.table(spark).collect())
            )
            positions[name] = {
                level: offset + int(rank) - n_omitted if rank >= n_omitted else -1
                for level, rank in ranks.items()
            }
        return positions

    def levels(self, spark: SparkSession) -> list[tuple[str, str]]:
        """Return the (column, level) pair for each indicator. The caller must bound the width."""
        return [
            (name, level)
            for name, positions in self.positions(spark).items()
            for level in sorted(positions, key=positions.get)
            if positions[level] >= 0
        ]

    def names(self, spark: SparkSession) -> list[str]:
        """Return the feature name ``NAME=level`` for each indicator."""
        return [f"{name}={level}" for name, level in self.levels(spark)]


def with_class_index(df: DataFrame, train_df: DataFrame, target: str) -> DataFrame:
    """Add ``class_number``: the label's index among the training classes, or null if not found.

    There is no limit on the number of classes.
    """
    ranked_df = OneHot.fit(train_df, count_levels(train_df, [target])).with_ranks(df)
    rank_col = f"{target}_rank"
    return ranked_df.withColumn(
        "class_number", F.col(quoted(rank_col)).cast("int")
    ).drop(rank_col)
