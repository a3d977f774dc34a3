"""Cleaning steps. Each computes a few per-column statistics in one scan and applies them as literals.

Unless stated otherwise, missing values are left unfilled if a column has no data to fit on.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.missing import (
    answered,
    as_stored,
    finite,
    not_nan,
    nullify_codes,
)
from stopwise.functions.sql import literal, literal_list, quoted
from stopwise.functions.text import first_number
from stopwise.operators.columns import (
    ColumnRule,
    categorical_columns,
    collect_per_column,
    aggregate_columns,
    map_columns,
    melt_numeric,
    melt_text,
    numeric_columns,
    text_columns,
    with_expressions,
)
from stopwise.operators.distribution import Distribution, compute_modes, moments
from stopwise.operators.levels import count_levels
from stopwise.operators.profile import missing_counts

log = logging.getLogger(__name__)

# Maximum number of null tokens, across all columns, to inline as literals in a query plan.
MAX_SPELLINGS = 5_000


def normalize_null_tokens(
    df: DataFrame, rule: ColumnRule = answered, learn: bool = False
) -> DataFrame:
    """Replace null placeholder strings with nulls.

    With ``learn``, one scan collects each column's null tokens, and the result compares against only
    those. This is worthwhile if the result is read often. Above ``MAX_SPELLINGS`` tokens, it falls
    back to applying the rule directly.
    """
    columns = text_columns(df)
    if learn:
        tokens_df = melt_text(df, columns).filter(
            f"value IS NOT NULL AND {rule('value')} IS NULL"
        )
        rows = tokens_df.distinct().limit(MAX_SPELLINGS + 1).collect()
        null_tokens = defaultdict(list)
        for column_no, token in sorted(rows):
            null_tokens[quoted(columns[column_no])].append(token)
        if len(rows) <= MAX_SPELLINGS:
            affected_columns = [name for name in columns if quoted(name) in null_tokens]
            return map_columns(
                df, affected_columns, lambda col: nullify_codes(col, null_tokens[col])
            )
    return map_columns(df, columns, rule)


def replace_non_finite_with_zero(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with 0, preserving nulls."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return map_columns(
        df, float_columns, lambda x: f"IF(abs({x}) >= double('inf'), 0, {x})"
    )


def _drop_columns(df: DataFrame, columns: Sequence[str], reason: str) -> DataFrame:
    log.info("Dropped %d %s columns: %s", len(columns), reason, ", ".join(columns))
    return df.drop(*columns)


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop columns whose fraction of null or NaN values is at least ``threshold``."""
    sparse_df = missing_counts(df).filter(
        F.try_divide("n_missing", "n_rows") >= threshold
    )
    return _drop_columns(df, [row.column_name for row in sparse_df.collect()], "sparse")


def drop_near_constant(
    df: DataFrame, share: float = 0.94, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop columns in which a single value accounts for at least ``share`` of the rows."""
    columns = [name for name in df.columns if name not in keep]
    levels = count_levels(
        df, _find_near_constant_candidates(df, columns, share), at_most=1
    )
    near_constant_columns = [
        name
        for name, level_counts in levels.items()
        if any(n / level_counts.n_rows >= share for n in level_counts.counts.values())
    ]
    return _drop_columns(df, near_constant_columns, "nearly constant")


def _find_near_constant_candidates(
    df: DataFrame, columns: Sequence[str], share: float
) -> list[str]:
    """Prefilter potentially near-constant columns by hash parity, without computing value counts.

    Equal values have equal hashes, so in such a column at least ``share`` of the hashes have the
    same parity.
    """
    if not columns:
        return []
    no_cast_columns = {*numeric_columns(df), *text_columns(df)}
    exprs = [
        quoted(name) if name in no_cast_columns else f"string({quoted(name)})"
        for name in columns
    ]
    odd_counts = aggregate_columns(
        df, [f"sum(hash({expr}) & 1)" for expr in exprs], ["count(*) AS n_rows"]
    )
    skewed_df = odd_counts.filter(
        F.expr("try_divide(greatest(total, n_rows - total), n_rows)") >= share
    )
    candidates = collect_per_column(skewed_df, columns)
    return [name for name in columns if name in candidates]


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop columns with fewer than two distinct non-missing values."""
    numeric = numeric_columns(df)
    categorical = categorical_columns(df)
    non_constant = {}
    for long_df, columns in (
        (melt_numeric(df, numeric), numeric),
        (melt_text(df, categorical), categorical),
    ):
        ranges = long_df.groupBy("column_no").agg(
            F.expr("min(value) < max(value) AS varies")
        )
        non_constant |= collect_per_column(ranges.filter("varies"), columns)
    return _drop_columns(
        df, [name for name in df.columns if name not in non_constant], "constant"
    )


def fill_missing(
    df: DataFrame, values: Mapping[str, object], numeric_rule: ColumnRule = finite
) -> DataFrame:
    """Fill missing values with per-column constants. Numeric columns become doubles, others strings."""
    numeric = set(numeric_columns(df))
    fill_exprs = {}
    for name, value in values.items():
        source_sql = (
            numeric_rule(quoted(name)) if name in numeric else f"string({quoted(name)})"
        )
        fill_exprs[name] = f"coalesce({source_sql}, {literal(value)})"
    return with_expressions(df, fill_exprs)


def impute_median(
    df: DataFrame, columns: Sequence[str], rule: ColumnRule = finite
) -> DataFrame:
    """Impute missing numeric values with the exact interpolated median."""
    medians = Distribution.of(df, columns, rule).medians()
    return fill_missing(df, {name: medians.get(name) for name in columns}, rule)


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing numeric values with the mean."""
    means = {name: mean for name, (mean, _) in moments(df, columns).items()}
    return fill_missing(df, {name: means.get(name) for name in columns})


def compute_text_modes(
    df: DataFrame, columns: Sequence[str], sparse_threshold: float = 0.5
) -> dict[str, str]:
    """Return the mode of each string column with a nonzero missing rate below ``sparse_threshold``."""
    return {
        name: level_counts.commonest
        for name, level_counts in count_levels(df, columns, at_most=1).items()
        if level_counts.n_missing
        and level_counts.n_missing / level_counts.n_rows < sparse_threshold
    }


def impute_mode(
    df: DataFrame, columns: Sequence[str], sparse_threshold: float = 0.5
) -> DataFrame:
    """Impute null strings with the mode, skipping columns that are too sparse."""
    return fill_missing(df, compute_text_modes(df, columns, sparse_threshold))


def impute_missing_level(
    df: DataFrame, columns: Sequence[str], level: str = "Missing"
) -> DataFrame:
    """Replace null strings with a dedicated categorical level."""
    return fill_missing(df, dict.fromkeys(columns, level))


def add_imputation_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``NAME_imputed`` flags, set to 1 where a value is null or NaN. Call before imputing."""
    flags = {
        f"{name}_imputed": f"int({not_nan(quoted(name))} IS NULL)" for name in columns
    }
    return with_expressions(df, flags)


def impute_positive_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute null and NaN with the median of the positive finite values, or 0 if there are none."""
    medians = Distribution.of(
        df, columns, lambda x: f"IF({x} > 0, {finite(x)}, NULL)"
    ).medians()
    return fill_missing(df, {name: medians.get(name, 0.0) for name in columns}, not_nan)


def fill_structural(
    df: DataFrame, columns: Sequence[str], text: str, number: float = 0.0
) -> DataFrame:
    """Fill structurally missing ("not applicable") values with a constant string or number."""
    numeric = numeric_columns(df)
    return fill_missing(
        df, {name: number if name in numeric else text for name in columns}, not_nan
    )


def _impute_from_formulas(
    df: DataFrame, formulas: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Impute each column from a formula over other columns, if all of those columns exist."""
    fill_exprs = {}
    for name, (formula, inputs) in formulas.items():
        if inputs and {name, *inputs} <= set(df.columns):
            formula_sql = formula.format(*(finite(quoted(column)) for column in inputs))
            fill_exprs[name] = f"coalesce({finite(quoted(name))}, {formula_sql})"
    return with_expressions(df, fill_exprs)


def impute_duration(
    df: DataFrame, components: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Impute each duration as the sum of its components, then fill the rest with the resulting median."""
    sums = {
        name: (" + ".join("{}" for _ in terms), terms)
        for name, terms in components.items()
    }
    return impute_median(
        _impute_from_formulas(df, sums),
        [name for name in components if name in df.columns],
    )


def impute_departure(
    df: DataFrame, sources: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Impute each departure time as arrival - duration, given (arrival, duration, minutes per unit).

    Remaining missing values get the mode of the rounded times. Times do not wrap at midnight.
    """
    differences = {
        name: (f"{{}} - {{}} / {minutes_per_unit}", (arrival, duration))
        for name, (arrival, duration, minutes_per_unit) in sources.items()
    }
    imputed_df = _impute_from_formulas(df, differences)
    columns = [name for name in sources if name in df.columns]
    modes = compute_modes(
        melt_numeric(imputed_df, columns, lambda x: f"rint({finite(x)})"), columns
    )
    return fill_missing(imputed_df, {name: modes.get(name) for name in columns})


def drop_rows_near_complete(
    df: DataFrame, max_missing_rate: float = 0.001
) -> DataFrame:
    """Drop rows with null or NaN in any column whose missing rate is at most ``max_missing_rate``."""
    counts = missing_counts(df).filter("n_missing > 0")
    near_complete = counts.filter(
        F.try_divide("n_missing", "n_rows") <= max_missing_rate
    ).collect()
    numeric = numeric_columns(df)
    names = sorted(row.column_name for row in near_complete)
    exprs = [
        (not_nan if name in numeric else as_stored)(quoted(name)) for name in names
    ]
    has_missing = " OR ".join(f"{expr} IS NULL" for expr in exprs) or "false"
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Dropped %d rows with gaps in: %s",
            df.filter(has_missing).count(),
            ", ".join(names),
        )
    return df.filter(f"NOT ({has_missing})")


def nullify_numeric_sentinels(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[int]
) -> DataFrame:
    """Replace negative sentinel values with nulls, only in columns with no other negative values."""
    sentinel_only_df = (
        melt_numeric(df, columns, as_stored)
        .filter("value < 0")
        .groupBy("column_no")
        .agg(F.expr(f"bool_and(value IN ({literal_list(sentinels)})) AS only_codes"))
        .filter("only_codes")
    )
    sentinel_columns = collect_per_column(sentinel_only_df, columns)
    return map_columns(df, sentinel_columns, lambda col: nullify_codes(col, sentinels))


def nullify_string_sentinels(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Replace sentinel values with nulls in every string column."""
    return map_columns(df, text_columns(df), lambda col: nullify_codes(col, sentinels))


def coerce_numeric_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with the first number it contains."""
    return map_columns(df, columns, first_number)


def cap_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Clamp values to ``[Q1 - k * IQR, Q3 + k * IQR]``. NaN becomes null.

    Columns with an IQR of zero are not clamped.
    """
    quartiles = Distribution.of(df, columns).quantiles(q1=0.25, q3=0.75)
    capped_exprs = {name: not_nan(quoted(name)) for name in columns}
    for name, row in collect_per_column(quartiles, columns).items():
        margin = k * (row["q3"] - row["q1"])
        if 0 < margin < math.inf:
            x = quoted(name)
            low = literal(row["q1"] - margin)
            high = literal(row["q3"] + margin)
            capped_exprs[name] = (
                f"IF({x} <= double('inf'), least(greatest({x}, {low}), {high}), NULL)"
            )
    return with_expressions(df, capped_exprs)
