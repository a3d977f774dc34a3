"""A single copy of the rows shared by all folds, with each fold's recipe applied as a view.

Each fold fits its own imputation values, scaling, levels and encodings. These are all small, so rows
are stored raw, with categorical columns dictionary-encoded, and tasks apply a fold's recipe on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from stopwise.functions.sql import literal, quoted
from stopwise.models.base import Fold, Learner
from stopwise.models.blocks import Block
from stopwise.operators.columns import with_expressions
from stopwise.operators.encoding import POOLED_LEVEL, Fill, Pool, Scale, TargetEncode
from stopwise.operators.levels import LevelMap, map_levels
from stopwise.operators.recipes import Recipe

# Each categorical column reserves its first two codes for nulls and for levels unseen by any recipe.
_GAP, _UNKNOWN = None, ()


@dataclass(frozen=True, eq=False)
class EncodedView:
    """Encodes a block of stored rows, producing the same values as ``Recipe.encode``.

    ``sources`` holds each input's stored column index, with numeric columns before categorical ones.
    ``by_code`` maps each level's code to its encoded value or one-hot position.
    """

    sources: np.ndarray
    fills: np.ndarray
    means: np.ndarray
    sds: np.ndarray
    by_code: np.ndarray

    def __call__(self, block: Block) -> Block:
        stored = np.hstack([block["numbers"], self.by_code.take(block["positions"])])
        numbers, positions = np.hsplit(
            stored.take(self.sources, axis=1), [len(self.fills)]
        )
        numbers = (
            np.where(np.isfinite(numbers), numbers, self.fills) - self.means
        ) / self.sds
        return {"numbers": numbers, "positions": positions.astype(np.int32)}


@dataclass(frozen=True)
class SharedRows:
    """One copy of each row, with its ``fold``, ``label`` and random ``draw``, plus a view per fold.

    ``numbers`` holds raw values and ``positions`` holds dictionary codes; ``n_codes`` is the dictionary
    size of each categorical column. Only target encodings that are too large to send to the tasks are
    materialized per fold, as numeric columns.
    """

    table: DataFrame
    n_numbers: int
    n_codes: list[int]
    views: dict[int, EncodedView]

    @classmethod
    def of(
        cls, learner: Learner, folds: Sequence[Fold], recipes: Sequence[Recipe]
    ) -> SharedRows:
        df, spark = folds[0].rows, folds[0].rows.sparkSession
        transforms_by_fold = [
            _inputs(df, learner.checked(recipe)) for recipe in recipes
        ]
        numeric_cols: dict[str, None] = {}
        levels: dict[str, dict] = {}
        for transform in (t for transforms in transforms_by_fold for t in transforms):
            if transform.by_level is not None:
                levels.setdefault(transform.column, {_GAP: 0, _UNKNOWN: 0}).update(
                    transform.by_level
                )
                continue
            if transform.long_map is not None:
                level_col = f"_level{len(numeric_cols)}"
                df = with_expressions(df, {level_col: transform.level_sql})
                df, transform.column = (
                    map_levels(df, {level_col: transform.long_map}, "_te"),
                    f"{level_col}_te",
                )
            numeric_cols[transform.column] = None

        n_codes = [len(column_levels) for column_levels in levels.values()]
        offsets = dict(zip(levels, accumulate(n_codes, initial=0)))
        code_maps = {
            name: LevelMap.of_entries(
                spark, {v: i for i, v in enumerate(column_levels) if i >= 2}
            )
            for name, column_levels in levels.items()
        }
        numeric_sql = ", ".join(
            f"nvl({quoted(name)}, double('nan'))" for name in numeric_cols
        )
        codes_sql = ", ".join(
            f"{offset} + coalesce({quoted(name + '_code')}, int({quoted(name)} IS NOT NULL))"
            for name, offset in offsets.items()
        )
        shared_df = map_levels(df, code_maps, "_code").selectExpr(
            "fold",
            f"{folds[0].classes.number_sql} AS label",
            f"{learner.draw_sql} AS draw",
            f"CAST(array({numeric_sql}) AS array<double>) AS numbers",
            f"CAST(array({codes_sql}) AS array<int>) AS positions",
        )

        def build_view(
            transforms: list[_ColumnTransform], n_numeric: int
        ) -> EncodedView:
            stored_cols = [*numeric_cols, *levels]
            by_code = np.zeros(sum(n_codes))
            for transform in (t for t in transforms if t.by_level is not None):
                values = [
                    transform.by_level.get(v, transform.by_level[_UNKNOWN])
                    for v in levels[transform.column]
                ]
                by_code[offsets[transform.column] :][: len(values)] = values
            sources = np.array([stored_cols.index(t.column) for t in transforms], int)
            stats = [(t.fill, t.mean, t.sd) for t in transforms[:n_numeric]]
            return EncodedView(
                sources, *np.array(stats, float).reshape(-1, 3).T, by_code
            )

        views = {
            f.number: build_view(t, len(r.numbers))
            for f, t, r in zip(folds, transforms_by_fold, recipes)
        }
        return cls(shared_df, len(numeric_cols), n_codes, views)


@dataclass
class _ColumnTransform:
    """The combined effect of a recipe's steps on one column."""

    column: str
    fill: float | None = None
    mean: float | None = 0.0
    sd: float = 1.0
    by_level: dict | None = None
    long_map: LevelMap | None = None
    level_sql: str | None = None


def _inputs(rows: DataFrame, recipe: Recipe) -> list[_ColumnTransform]:
    """Build a transform per input, assuming the step order all recipes use: impute, pool, encode, scale."""
    steps = {type(step): step for step in recipe.steps}
    fill_values = steps.get(Fill, Fill({})).values
    frequent_levels = steps.get(Pool, Pool({})).kept
    moments = steps.get(Scale, Scale({})).moments
    encoder = steps.get(TargetEncode, TargetEncode({}, None))

    def build_lookup(name: str, mapping: dict[str, float], default: float) -> dict:
        unseen_value = (
            mapping.get(POOLED_LEVEL, default) if name in frequent_levels else default
        )
        null_value = (
            default
            if fill_values.get(name) is None
            else mapping.get(fill_values[name], unseen_value)
        )
        return {_GAP: null_value, _UNKNOWN: unseen_value} | mapping

    def build_numeric_transform(name: str, source: str) -> _ColumnTransform:
        mean, sd = moments.get(name, (0.0, 1.0))
        scaling = {"mean": mean, "sd": sd or 1.0}
        target_means = encoder.maps.get(source)
        if target_means is None:
            return _ColumnTransform(source, fill_values.get(source), **scaling)
        if target_means.location is None:
            return _ColumnTransform(
                source,
                by_level=build_lookup(source, target_means.entries, encoder.overall),
                **scaling,
            )
        level_sql = (
            f"coalesce(string({quoted(source)}), {literal(fill_values.get(source))})"
        )
        return _ColumnTransform(
            source,
            encoder.overall,
            long_map=target_means,
            level_sql=level_sql,
            **scaling,
        )

    positions = recipe.one_hot.positions(rows.sparkSession)
    one_hot_transforms = [
        _ColumnTransform(name, by_level=build_lookup(name, mapping, -1))
        for name, mapping in positions.items()
    ]
    return [
        *map(build_numeric_transform, recipe.numbers, recipe.sources),
        *one_hot_transforms,
    ]
