import csv
import json
import math

import numpy as np
import pytest

from stopwise.models.base import confusion_matrix, fold_scores
from stopwise.operators import metrics
from stopwise.plans import tuning_records
from tests.support import assert_rows_equal, index_by_key, table

TRUTH, ANSWERS = "aaaabbc", "aaabbaa"


def make_confusion_counts(spark, y_true, y_pred):
    return metrics.confusion_counts(
        table(spark, "truth string, predicted string", *zip(y_true, y_pred))
    )


def test_macro_metrics_differ_by_rare_class_convention(spark):
    actual = index_by_key(
        metrics.macro_metrics(make_confusion_counts(spark, TRUTH, ANSWERS)),
        "convention",
    )
    assert actual["truth_zero"][1:] == pytest.approx(
        (3, 0.366667, 0.416667, 0.388889), abs=1e-6
    )
    assert actual["skip"][1:] == pytest.approx((3, 0.55, 0.416667, 0.583333), abs=1e-6)


def test_fold_scores_match_summary_metrics(spark):
    class_counts_df = metrics.per_class_counts(
        make_confusion_counts(spark, TRUTH, ANSWERS)
    )
    report = metrics.summary_metrics(class_counts_df).first()
    y_true, y_pred = (
        np.array(["abc".index(label) for label in labels])
        for labels in (TRUTH, ANSWERS)
    )
    scores = fold_scores(confusion_matrix(y_true, y_pred, 3))
    assert report.weighted_f1 == pytest.approx(0.523810, abs=1e-6)
    for name in (
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
        "weighted_f1",
    ):
        assert scores[name] == pytest.approx(report[name])


def test_overall_agreement(spark):
    row = metrics.overall_agreement(
        make_confusion_counts(spark, [*TRUTH, None], [*ANSWERS, "a"])
    ).first()
    p_value = sum(
        math.comb(7, k) * (4 / 7) ** k * (3 / 7) ** (7 - k) for k in range(4, 8)
    )
    expected = (
        7,
        4 / 7,
        0.16,
        4 / 7,
        0.184052,
        0.901012,
        math.log10(p_value),
        2,
        1,
        math.exp(-0.5),
    )
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_agreement_is_undefined_for_single_class(spark):
    assert_rows_equal(
        metrics.overall_agreement(make_confusion_counts(spark, "aa", "aa")),
        [(2, 1, None, 1, 0.025**0.5, 1, 0, 0, None, None)],
    )


def test_majority_baseline_scores_are_null_without_labels(spark):
    labelled_df = table(spark, "y string", ("a",), ("b",))
    unlabelled_df = table(spark, "y string", (None,))
    assert_rows_equal(
        metrics.majority_baseline(unlabelled_df, labelled_df, "y"),
        [(None, 2, 2, *[None] * 4)],
    )
    assert_rows_equal(
        metrics.majority_baseline(labelled_df, unlabelled_df, "y"),
        [("a", 0, 1, *[None] * 4)],
    )


def reference_early_stopping(rounds, patience):
    best = None
    for iteration, train_loss, val_loss in rounds:
        if best is None or val_loss < best[1]:
            best = (iteration, val_loss, train_loss)
        if iteration - best[0] >= patience:
            return True, iteration, *best
    return False, iteration, *best


def test_best_trials_are_published_with_hyperparameters(spark, tiny_dir, tmp_path):
    best_trials = index_by_key(
        tuning_records.select_best_trial(spark, tiny_dir, str(tmp_path)), "trial_id"
    )
    lines = [
        line
        for path in tmp_path.glob("best_trials/*/*.json")
        for line in path.read_text().splitlines()
    ]
    documents = [json.loads(line) for line in lines]
    assert {d["trial_id"]: d["score"] for d in documents} == {
        trial_id: row.score for trial_id, row in best_trials.items()
    }
    assert all(d["settings"] for d in documents)
