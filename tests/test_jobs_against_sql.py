"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stopwise.jobs import JOBS
from tests.support import INF, NAN, assert_matches_sql, reference_sql_path

JOBS_WITH_REFERENCE_SQL = [
    name for name, job in JOBS.items() if reference_sql_path(job).exists()
]

# Synthetic edge-case values injected to deliberately corrupt the tables.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "\u00a0n/a\t",
    "MISSING",
    "other",
    "unknown",
    "it's ${x}\\",
    "😀",
    "￮",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, 0.0, -1.0, 0.5]

# Table name -> (columns to leave uncorrupted, whether to add duplicates making up a third of its rows).
PROTECTED_COLUMNS = {
    "survey_stops": ({"stopid", "tripid", "persid", "hhid", "row_idx"}, True),
    "stop_csv_lines": ({"line_id", "file_name", "line"}, False),
    "model_stops": ({"stopid"}, False),
    "holdout_stops": ({"stopid"}, False),
    "stop_predictions": ({"stopid", "model", "role", "scored_at"}, True),
    "stop_truths": ({"stopid"}, False),
    "stop_scores": ({"stopid", "model"}, True),
    "saved_models": ({"model", "class_labels"}, False),
    "tuning_trials": (
        {"trial_id", "search_id", "trial_no", "model", "objective", "started_at"},
        False,
    ),
    "fold_metrics": ({"trial_id", "fold", "role", "metric", "logged_at"}, True),
    "training_log": ({"fit_id", "iter"}, True),
}


def corrupt_table(table, protected_cols, rng):
    edge_cases_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_NUMBERS,
        pa.int32(): [None, 0, -1],
    }
    rows = table.to_pylist()
    # Corrupt each distinct row once so that duplicate rows stay identical.
    corrupted_rows = {repr(row): dict(row) for row in rows}
    for row in corrupted_rows.values():
        for field in table.schema:
            if field.name not in protected_cols and rng.random() < 0.08:
                choices = edge_cases_by_type.get(field.type, [None])
                row[field.name] = choices[rng.integers(len(choices))]
    return [corrupted_rows[repr(row)] for row in rows]


@pytest.fixture(scope="module")
def corrupted_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corrupted")
    rng = np.random.default_rng(1)
    for name, (protected_cols, add_duplicates) in PROTECTED_COLUMNS.items():
        table = pq.read_table(Path(tiny_dir) / f"{name}.parquet")
        rows = corrupt_table(table, protected_cols, rng)
        rows += [rows[1]] * (len(rows) // 2 if add_duplicates else 0)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_original_tables(spark, small_dir, name):
    assert_matches_sql(spark, JOBS[name], small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_corrupted_tables(spark, corrupted_dir, name):
    assert_matches_sql(spark, JOBS[name], corrupted_dir)
