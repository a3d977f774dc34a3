"""Shared test helpers."""

import inspect
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from stopwise.sources.tables import from_rows

NAN, INF = math.nan, math.inf


def table(spark, schema, *rows):
    return from_rows(spark, rows, schema)


def column(spark, schema, values):
    return from_rows(spark, [(value,) for value in values], schema)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def index_by_key(df, *keys):
    """Collect the rows into a dict by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _order(value):
    if isinstance(value, (list, tuple)):
        return (3, [_order(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value + 1:.6g}")) if isinstance(value, float) else (1, value)


def _close(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (a != a and b != b) or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


def assert_rows_equal(df, expected):
    """Assert that `df` has the expected rows, ignoring order and floating-point rounding error."""
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def normalize(row):
        assert len(row) == len(double_mask)
        return tuple(
            float(v) if is_double and v is not None else v
            for v, is_double in zip(row, double_mask)
        )

    actual_rows, expected_rows = (
        sorted(map(normalize, rows), key=_order) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _close(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"


def reference_sql_path(job):
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def assert_matches_sql(spark, job, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(reference_sql_path(job).read_text())
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def accuracy_and_macro_f1(pairs):
    """Compute accuracy and macro F1 from (truth, predicted) pairs, averaging F1 over the true classes."""
    true_counts = Counter(t for t, _ in pairs)
    predicted_counts = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    f1 = [
        2 * true_positives[label] / (true_counts[label] + predicted_counts[label])
        for label in true_counts
    ]
    return true_positives.total() / len(pairs), sum(f1) / len(f1)


def assert_beats_majority_baseline(rows):
    pairs = [(row.truth, row.predicted) for row in rows if row.truth is not None]
    [(majority, _)] = Counter(truth for truth, _ in pairs).most_common(1)
    baseline = accuracy_and_macro_f1([(truth, majority) for truth, _ in pairs])
    assert all(
        score > baseline_score
        for score, baseline_score in zip(accuracy_and_macro_f1(pairs), baseline)
    )
