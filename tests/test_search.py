import math
import subprocess
import sys
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import pytest
from stopwise.plans import catalogue


class FakeObjective:
    """Cross-validation stub with a smooth, unimodal score. Records the trials it evaluates."""

    def __init__(self):
        self.asked = []

    def __call__(self, trials):
        self.asked += trials
        return [
            [{"macro_f1": self.score(**settings) + offset} for offset in (-0.01, 0.01)]
            for settings in trials
        ]

    @staticmethod
    def score(penalty, mixture):
        return 1 - ((math.log10(penalty) + 4) / 3) ** 2 - (mixture - 0.3) ** 2


def test_search_grids_have_expected_sizes():
    proposals = catalogue.BOOSTING_RANDOM_SEARCH.propose([])
    assert len({tuple(settings.values()) for settings in proposals}) == 20
    assert (
        len(replace(catalogue.BOOSTING_RANDOM_SEARCH, n_drawn=None).propose([])) == 144
    )
    assert len(catalogue.build_svm_search(30).propose([])) == 12
    assert len(catalogue.build_forest_search(31).propose([])) == 12
    assert catalogue.build_forest_search(31).values["mtry"] == [5, 11]
    assert len(catalogue.build_forest_search(1).propose([])) == 6


def test_minbucket_is_capped_by_minsplit():
    proposals = replace(catalogue.TREE_SEARCH, n_initial=50).propose([])
    assert all(
        3 <= settings["minbucket"] <= settings["minsplit"] // 3
        for settings in proposals
    )


def test_guided_search_proposes_trials_after_fork():
    script = """
import subprocess
from stopwise.plans.catalogue import BOOSTING_SEARCH as search
from stopwise.tuning.search import Trial
trials = [Trial(n, 1, own, [{"macro_f1": n / 9}]) for n, own in enumerate(search.propose([]))]
subprocess.run(["true"], preexec_fn=int)
assert search.propose(trials)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        timeout=120,
        check=True,
    )
