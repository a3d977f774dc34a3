"""Tests that run jobs on small synthetic datasets and compare against hand-computed results."""

import math

import pytest

from stopwise.jobs import JOBS
from stopwise.operators import classes
from tests.support import NAN, assert_rows_equal, table

LN2 = math.log(2)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        for table_name, (schema, *rows) in tables.items():
            table(spark, schema, *rows).write.parquet(
                f"{tmp_path}/{name}/{table_name}.parquet"
            )
        return JOBS[name](spark, f"{tmp_path}/{name}")

    return run_job


KEYED_STOPS = (
    "stopid string, row_idx long, persid string, stop_mainmode string, stop_travtime double",
    ("s1", 1, "p", "Bus", 5.0),
    ("s1", 2, "p", "Bus", 5.0),
    ("s1", 3, "p", "Bus", 6.0),
    ("s2", 4, "p", "Bus", 5.0),
    ("s3", 5, "q", "Car", None),
    ("s4", 6, "q", " NA", None),
)


def test_reports_duplicate_keys_and_class_distribution(run):
    assert_rows_equal(
        run("key_audit", survey_stops=KEYED_STOPS), [(6, 4, False, 3, 1, 2)]
    )
    assert_rows_equal(
        run("duplicate_key_rows", survey_stops=KEYED_STOPS),
        [(*r, 3, 2) for r in KEYED_STOPS[1:4]],
    )
    assert_rows_equal(
        run("class_pareto", survey_stops=KEYED_STOPS),
        [("Bus", 4, 0.8, 1, 0.8, False), ("Car", 1, 0.2, 2, 1.0, False)],
    )


def test_feature_screening_flags_problem_columns(run):
    schema = "stop_mainmode string, gaps double, zeros int, leak int, fine string, serial string"
    rows = [
        (
            "ab"[n % 2],
            None if n < 10 else float(n),
            int(n == 0),
            n % 2,
            "xy"[n < 10],
            f"n{n}",
        )
        for n in range(20)
    ]
    assert_rows_equal(
        run("screen_features", survey_stops=(schema, *rows)),
        [
            ("gaps", 0.5, 0.05, "sparse"),
            ("zeros", 0, 0.95, "near_constant"),
            ("leak", 0, 0.5, "leak"),
            ("fine", 0, 0.5, "keep"),
            ("serial", 0, 0.05, "keep"),
        ],
    )
    zero_inflation_df = run("zero_inflation", survey_stops=(schema, *rows))
    assert_rows_equal(zero_inflation_df["column_name", "zero_pct"], [("zeros", 95)])
    high_cardinality_df = run("high_cardinality", survey_stops=(schema, *rows))
    assert_rows_equal(
        high_cardinality_df["column_name", "n_distinct"], [("serial", 20)]
    )


STOPS_SCHEMA = "stopid string, stop_mainmode string, x double, flat int, t string"
SURVEY_WAVE_TABLES = {
    "model_stops": (
        STOPS_SCHEMA,
        ("a", "Bus", 1.0, 7, "u"),
        ("b", "Car", 3.0, 7, "v"),
        ("c", "Car", NAN, 7, "v"),
        ("unlabelled", None, 99.0, 8, "w"),
    ),
    "holdout_stops": (STOPS_SCHEMA, ("d", "Tram", 4.0, 9, None)),
}


def test_encoders_are_fitted_on_labelled_training_rows_only(run):
    sqrt_half = math.sqrt(0.5)
    assert_rows_equal(
        run("standardize_numerics", **SURVEY_WAVE_TABLES).drop("source"),
        [
            ("a", -sqrt_half, 0),
            ("b", sqrt_half, 0),
            ("c", None, 0),
            ("d", 2 * sqrt_half, 2),
        ],
    )
    assert_rows_equal(
        run("forest_recipe", **SURVEY_WAVE_TABLES).drop("source"),
        [
            ("a", 1, None, "u"),
            ("b", 3, None, "v"),
            ("c", 2, None, "v"),
            ("d", 4, None, "v"),
        ],
    )
    assert_rows_equal(
        run("elastic_net_recipe", **SURVEY_WAVE_TABLES).drop("source", "flat"),
        [("a", -1, ["t=u"]), ("b", 1, ["t=v"]), ("c", 0, ["t=v"]), ("d", 2, [])],
    )
    assert_rows_equal(
        run("mixed_encode", **SURVEY_WAVE_TABLES).filter("stopid > 'b'").drop("source"),
        [("c", 0, "x", None), ("c", 1, "flat", 7), ("c", 3, "t=v", 1)]
        + [("d", 0, "x", 4), ("d", 1, "flat", 9)],
    )
    assert_rows_equal(
        run("level_differences", **SURVEY_WAVE_TABLES).drop("column_name"),
        [
            ("Bus", 1, 0, "train_only"),
            ("Car", 2, 0, "train_only"),
            ("Tram", 0, 1, "holdout_only"),
        ]
        + [("u", 1, 0, "train_only"), ("v", 2, 0, "train_only")],
    )


def test_design_matrix_scales_numeric_and_one_hot_features(run):
    schema = """stopid string, stop_mainmode string, stop_starthr double, stop_travtime double,
        stop_origpurp1 string, pers_agegroup string, pers_carlicence string, hh_totalvehs int,
        hh_hhinc string"""
    train_rows = [
        (f"s{n}", "Bus", 7.0, 10.0, "Home", "a", "b", 1, "c") for n in range(3)
    ]
    train_rows.append(("s3", "Car", 11.0, None, "Work", "a", "b", 1, "c"))
    holdout_row = ("new", None, 12.0, 15.0, "Work", "z", None, None, "c")
    matrix_df = run(
        "svm_design_matrix",
        model_stops=(schema, *train_rows),
        holdout_stops=(schema, holdout_row),
    )
    assert_rows_equal(
        matrix_df.filter("stopid = 'new'")["slot", "feature", "value"],
        [
            (0, "stop_starthr", 2),
            (1, "stop_travtime", 5),
            (2, "stop_origpurp1=Work", 1.5),
        ]
        + [(3, "hh_totalvehs", 0)],
    )


def test_non_training_jobs_are_not_limited_by_max_classes(run):
    n_classes = classes.MAX_CLASSES + 5
    stops = (
        STOPS_SCHEMA,
        *((f"s{i}", f"mode{i:05d}", 1.0, 1, "u") for i in range(n_classes)),
    )
    indexed_df = run(
        "index_labels",
        model_stops=stops,
        holdout_stops=SURVEY_WAVE_TABLES["holdout_stops"],
    )
    assert (
        indexed_df.filter("label_index = try_cast(substr(label, 5) AS int)").count()
        == n_classes
    )
    assert_rows_equal(
        run("class_weights", model_stops=stops).drop("stopid", "label").distinct(),
        [(1,) * 3],
    )


def make_predictions(role):
    predictions = [
        ("m", 1, "a", "a"),
        ("m", 1, "a", "a"),
        ("m", 1, "b", "a"),
        ("m", 2, "a", "b"),
    ]
    predictions += [("m", 2, "b", "b"), ("m", 2, None, "b"), ("n", 1, "a", "a")]
    schema = "role string, model string, fold int, truth string, predicted string"
    return schema, *((role, *prediction) for prediction in predictions)


def test_overfit_gap_and_scoreboard_summarize_trial_metrics(run):
    metric_rows = [
        (1, fold, "validation", "macro_f1", 0.4 + fold / 10) for fold in range(1, 6)
    ]
    metric_rows += [
        (1, fold, "train", "macro_f1", 0.9) for fold in range(1, 6)
    ] + metric_rows[:1]
    tables = {
        "fold_metrics": (
            "trial_id long, fold int, role string, metric string, value double",
            *metric_rows,
        ),
        "tuning_trials": (
            "trial_id long, search_id long, trial_no int, model string",
            (1, 7, 1, "tree"),
            (2, 7, 2, "tree"),
        ),
    }
    assert_rows_equal(run("overfit_gap", **tables), [(1, "macro_f1", 0.9, 0.7, 20)])
    assert_rows_equal(
        run("trial_scoreboard", **tables)["trial_id", "accuracy", "macro_f1", "failed"],
        [(1, None, 0.7, False), (2, None, None, True)],
    )
