"""Per-model preprocessing pipelines, fitted on training data and saved with the model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions.missing import finite
from stopwise.functions.sql import literal, quoted
from stopwise.operators.columns import match_names, numeric_columns
from stopwise.operators.distribution import Distribution
from stopwise.operators.encoding import Fill, OneHot, Pool, Scale, TargetEncode
from stopwise.operators.levels import LevelMap, Levels, count_levels
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

log = logging.getLogger(__name__)

RecipeStep = Fill | Pool | Scale | TargetEncode | OneHot
_STEP_TYPES = {step_type.__name__: step_type for step_type in RecipeStep.__args__}
_SHIFT_POSITION_SQL = "(position, shift) -> IF(position < 0, -1, position + shift)"


@dataclass(frozen=True)
class Recipe:
    """Fitted preprocessing steps and the feature layout: ``numbers``, then one-hot indicators."""

    steps: list[RecipeStep]
    numbers: list[str]
    one_hot: OneHot
    dropped: dict[str, str] = field(default_factory=dict)
    indicator_moments: list[Sequence[float]] = field(default_factory=list)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the preprocessing steps, keeping each feature in a separate column."""
        for step in self.steps:
            df = step.transform(df)
        return df

    def encode(self, df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Select ``passthrough``, a ``numbers`` array (nulls as NaN) and one-hot ``positions``."""
        numeric_sql = ", ".join(
            f"nvl({quoted(name)}, double('nan'))" for name in self.numbers
        )
        return self.one_hot.transform(self.prepare(df)).selectExpr(
            *passthrough,
            f"CAST(array({numeric_sql}) AS array<double>) AS numbers",
            "positions",
        )

    def assemble(self, df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Select ``passthrough`` and an MLlib ``features`` vector of numerics and indicators."""
        numeric_exprs = {
            f"_number{i}": finite(quoted(name)) for i, name in enumerate(self.numbers)
        }
        # Values with no indicator map to an extra last category, which OneHotEncoder drops.
        index_specs = {
            f"_level{i}": (
                f"coalesce({index}, {width})",
                {"type": "nominal", "num_vals": width + 1},
            )
            for i, (index, width) in enumerate(
                zip(self.one_hot.indexes_sql, self.one_hot.widths)
            )
            if width
        }
        numeric_exprs = (
            numeric_exprs if numeric_exprs or index_specs else {"_number0": "0D"}
        )
        encoded_df = self.one_hot.with_ranks(self.prepare(df)).select(
            *map(
                F.expr,
                [
                    *passthrough,
                    *(f"{sql} AS {name}" for name, sql in numeric_exprs.items()),
                ],
            ),
            *(
                F.expr(sql).alias(name, metadata={"ml_attr": ml_attr})
                for name, (sql, ml_attr) in index_specs.items()
            ),
        )
        vector_cols = [f"{name}_vector" for name in index_specs]
        if index_specs:
            encoder = OneHotEncoder(inputCols=list(index_specs), outputCols=vector_cols)
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [*numeric_exprs, *vector_cols]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return (
            assembler.transform(encoded_df)
            .drop(*input_cols, *index_specs)
            .withMetadata("features", {})
        )

    @property
    def width(self) -> int:
        return len(self.numbers) + self.one_hot.width

    def feature_names(self, spark: SparkSession) -> list[str]:
        return self.numbers + self.one_hot.names(spark)

    @property
    def sources(self) -> list[str]:
        """The source column of each numeric feature, followed by that of each one-hot group."""
        encoders = [step for step in self.steps if isinstance(step, TargetEncode)]
        source_by_output = {
            new: old for step in encoders for new, old in zip(step.outputs, step.maps)
        }
        return [source_by_output.get(name, name) for name in self.numbers] + list(
            self.one_hot.maps
        )

    def sparse_matrix(self, df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        """Return ``feature`` and ``value`` per row and ``slot``, omitting zero indicators."""
        n_numeric = len(self.numbers)
        names_sql = literal([*self.numbers, *self.one_hot.maps])
        levels_sql = ", ".join(f"string({quoted(name)})" for name in self.one_hot.maps)
        return (
            self.encode(df, [*passthrough, f"array({levels_sql}) AS levels"])
            .selectExpr(
                *passthrough,
                "levels",
                "posexplode(concat(numbers, positions)) AS (i, x)",
            )
            .filter(f"i < {n_numeric} OR x >= 0")
            .selectExpr(
                *passthrough,
                f"IF(i < {n_numeric}, i, int(x) + {n_numeric}) AS slot",
                f"concat_ws('=', {names_sql}[i], get(levels, i - {n_numeric})) AS feature",
                f"IF(i < {n_numeric}, {finite('x')}, 1D) AS value",
            )
        )

    def indicator_table(self, train: DataFrame) -> DataFrame:
        """Return each indicator's ``position``, ``feature`` name, training ``mean`` and ``sd``."""
        names_sql = f"CAST({literal(list(self.one_hot.maps))} AS array<string>)"
        levels_sql = ", ".join(f"string({quoted(name)})" for name in self.one_hot.maps)
        mean_sql = f"count / {(n_rows := train.count())}"
        return (
            self.encode(
                train, [f"CAST(array({levels_sql}) AS array<string>) AS levels"]
            )
            .selectExpr("levels", "posexplode(positions) AS (text_no, position)")
            .filter("position >= 0")
            .groupBy("text_no", "position", F.expr("levels[text_no] AS level"))
            .count()
            .selectExpr(
                *(
                    "text_no",
                    "position",
                    f"concat({names_sql}[text_no], '=', level) AS feature",
                ),
                f"{mean_sql} AS mean",
                f"sqrt({mean_sql} * (1 - {mean_sql}) * {n_rows} / {max(1, n_rows - 1)}) AS sd",
            )
        )

    def with_indicator_moments(self, train: DataFrame) -> Recipe:
        """Return a copy with each indicator's mean and sd, for models that standardise them.

        The statistics are collected to the driver, so the caller must limit the indicator count.
        """
        moments_df = self.indicator_table(train).select("position", "mean", "sd")
        return replace(
            self, indicator_moments=[row[1:] for row in sorted(moments_df.collect())]
        )

    def dense_matrix(
        self,
        df: DataFrame,
        passthrough: Sequence[str],
        column_order: Sequence[str],
        train: DataFrame,
    ) -> DataFrame:
        """Return ``feature`` and ``value`` per row and ``slot``, with slots in ``column_order``.

        Indicators are standardised with training statistics. Their names and moments are joined by
        slot rather than collected to the driver, so this scales to any number of indicators.
        """
        widths = dict.fromkeys(self.numbers, 1) | dict(
            zip(self.one_hot.maps, self.one_hot.widths)
        )
        ordered_cols = sorted(widths, key=list(column_order).index)
        slot_offsets = dict(
            zip(ordered_cols, accumulate(map(widths.get, ordered_cols), initial=0))
        )
        one_hot_offsets = accumulate(self.one_hot.widths, initial=0)
        shifts = [
            slot_offsets[name] - offset
            for name, offset in zip(self.one_hot.maps, one_hot_offsets)
        ]
        shifts = f"CAST({literal(shifts)} AS array<int>)"

        schema = "slot int, feature string, number_no int, mean double, sd double"
        numeric_rows = [
            (slot_offsets[name], name, i, 0.0, 1.0)
            for i, name in enumerate(self.numbers)
        ]
        indicators_df = self.indicator_table(train).selectExpr(
            f"position + {shifts}[text_no]", "feature", "int(NULL)", "mean", "sd"
        )
        unscaled_sql = "IF(number_no IS NULL, double(array_contains(ones, slot)), numbers[number_no])"
        return (
            self.encode(df, passthrough)
            .selectExpr(
                *passthrough,
                "numbers",
                f"zip_with(positions, {shifts}, {_SHIFT_POSITION_SQL}) AS ones",
            )
            .selectExpr("*", f"explode(sequence(0, {self.width - 1})) AS slot")
            .join(
                from_rows(df.sparkSession, numeric_rows, schema).union(indicators_df),
                "slot",
            )
            .selectExpr(
                *passthrough,
                "slot",
                "feature",
                f"({unscaled_sql} - mean) / sd AS value",
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        document = asdict(self)
        document["kinds"] = [type(step).__name__ for step in self.steps]
        for i, step in enumerate([*document["steps"], document["one_hot"]]):
            for j, level_map in enumerate(step.get("maps", {}).values()):
                if level_map["location"]:
                    LevelMap(**level_map).table(spark).write.parquet(
                        f"{folder}/levels-{i}-{j}"
                    )
                    level_map["location"] = f"levels-{i}-{j}"
        workspace.write_json(spark, f"{folder}/recipe.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Recipe:
        def deserialize_step(type_name: str, fields: dict) -> RecipeStep:
            for name, level_map in fields.get("maps", {}).items():
                location = level_map["location"] and f"{folder}/{level_map['location']}"
                fields["maps"][name] = LevelMap(
                    level_map["size"], level_map["entries"], location
                )
            return _STEP_TYPES[type_name](**fields)

        document = workspace.read_json(spark, f"{folder}/recipe.json")
        steps = [
            deserialize_step(*step)
            for step in zip(document.pop("kinds"), document.pop("steps"))
        ]
        return cls(
            steps=steps,
            one_hot=deserialize_step("OneHot", document.pop("one_hot")),
            **document,
        )


def _split_features_by_type(
    train: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    numeric_cols = set(numeric_columns(train))
    return [f for f in features if f in numeric_cols], [
        f for f in features if f not in numeric_cols
    ]


@dataclass(frozen=True)
class _Summary:
    """Statistics used to fit recipes. Numeric and categorical columns are scanned concurrently."""

    medians: dict[str, float]
    filled_moments: dict[str, tuple[float, float]]
    levels: dict[str, Levels]

    @classmethod
    def of(cls, train: DataFrame, features: Sequence[str]) -> _Summary:
        numeric_cols, categorical_cols = _split_features_by_type(train, features)
        numeric_stats, levels = run_concurrently(
            train.sparkSession,
            [
                lambda: Distribution.of(train, numeric_cols).median_filled(),
                lambda: count_levels(train, categorical_cols),
            ],
        )
        cols_with_stats = [name for name in numeric_cols if name in numeric_stats]
        return cls(
            {name: numeric_stats[name]["median"] for name in cols_with_stats},
            {
                name: (numeric_stats[name]["mean"], numeric_stats[name]["sd"])
                for name in cols_with_stats
            },
            levels,
        )

    @property
    def typical_values(self) -> dict[str, float | str]:
        modes = {
            name: freqs.commonest for name, freqs in self.levels.items() if freqs.counts
        }
        return self.medians | modes

    @property
    def varying_numbers(self) -> list[str]:
        return [name for name, (_, sd) in self.filled_moments.items() if sd > 0]


def _drop_constant_features(levels: dict[str, Levels]) -> dict[str, Levels]:
    return {name: freqs for name, freqs in levels.items() if len(freqs.counts) > 1}


def forest_recipe(train: DataFrame, features: Sequence[str]) -> Recipe:
    """Impute missing values with the median or mode, and drop constant features."""
    stats = _Summary.of(train, features)
    numeric_cols = stats.varying_numbers
    levels = _drop_constant_features(stats.levels)
    selected_cols = [*numeric_cols, *levels]
    imputer = Fill({name: stats.typical_values[name] for name in selected_cols})
    dropped = {name: "constant" for name in features if name not in selected_cols}
    return Recipe([imputer], numeric_cols, OneHot.fit(train, levels), dropped)


def elastic_net_recipe(
    train: DataFrame,
    features: Sequence[str],
    id_patterns: Sequence[str] = (),
    min_frequency: float = 0.01,
) -> Recipe:
    """Drop ID-like and constant features, pool rare levels, impute, standardise and encode."""
    dropped = dict.fromkeys(match_names(features, id_patterns), "id-like")
    features = [name for name in features if name not in dropped]
    categorical_imputer = Fill(
        dict.fromkeys(_split_features_by_type(train, features)[1], "unknown")
    )
    stats = _Summary.of(categorical_imputer.transform(train), features)
    pooler = Pool.fit(stats.levels, min_frequency)
    levels = _drop_constant_features(
        {name: pooler.levels_after(name, v) for name, v in stats.levels.items()}
    )
    numeric_cols = stats.varying_numbers
    dropped |= {
        name: "constant" for name in features if name not in [*numeric_cols, *levels]
    }
    log.info("Columns left out of the regression: %s", dropped)
    steps = [
        Fill(
            categorical_imputer.values
            | {name: stats.medians[name] for name in numeric_cols}
        ),
        pooler,
        Scale({name: stats.filled_moments[name] for name in numeric_cols}),
    ]
    return Recipe(steps, numeric_cols, OneHot.fit(train, levels), dropped)


def fit_svm_recipe(train: DataFrame, features: Sequence[str]) -> Recipe:
    """Impute, standardise numerics, and one-hot encode categoricals, dropping the first level."""
    stats = _Summary.of(train, features)
    levels = {name: freqs for name, freqs in stats.levels.items() if freqs.counts}
    steps = [Fill(stats.typical_values), Scale(stats.filled_moments)]
    return Recipe(steps, list(stats.medians), OneHot.fit(train, levels, "drop_first"))


def tree_recipe(train: DataFrame, features: Sequence[str]) -> Recipe:
    """Impute numeric features with the median, and one-hot encode every categorical level."""
    stats = _Summary.of(train, features)
    return Recipe(
        [Fill(stats.medians)], list(stats.medians), OneHot.fit(train, stats.levels)
    )


def boosting_recipe(
    train: DataFrame,
    features: Sequence[str],
    class_number: str,
    max_levels: int | None = 50,
) -> Recipe:
    """Target-encode high-cardinality categoricals and one-hot encode the rest.

    Numeric features pass through without imputation.
    """
    numeric_cols, categorical_cols = _split_features_by_type(train, features)
    levels = count_levels(train, categorical_cols)
    high_cardinality_cols = [
        name
        for name, freqs in levels.items()
        if max_levels is not None
        and (len(freqs.counts) > max_levels or not freqs.complete)
    ]
    encoder = TargetEncode.fit(train, high_cardinality_cols, class_number)
    one_hot_levels = {
        name: freqs
        for name, freqs in levels.items()
        if name not in high_cardinality_cols
    }
    return Recipe(
        [encoder],
        numeric_cols + encoder.outputs,
        OneHot.fit(train, one_hot_levels, "first_full"),
    )
