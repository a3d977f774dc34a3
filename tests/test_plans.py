"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from stopwise.jobs import JOBS


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def get_final_plan(name):
        result = JOBS[name](spark, tiny_dir)
        result.collect()
        capsys.readouterr()
        result.explain("formatted")
        tree, details = capsys.readouterr().out.split("\n\n", 1)
        final_tree = tree.split("== Initial Plan ==")[0]
        nodes = [node.strip() for node in details.split("\n\n")]
        return [node for node in nodes if node and node.split()[0] in final_tree]

    return get_final_plan


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", "\n".join(plan))
    return [name for schema in schemas for name in re.findall(r"(\w+):", schema)]


def test_class_pareto_prunes_scan_to_one_column(plan_of):
    assert scanned_columns(plan_of("class_pareto")) == ["stop_mainmode"]


def test_role_filter_is_pushed_down_to_scan(plan_of):
    assert any(
        "EqualTo(role,validation)" in node for node in plan_of("trial_scoreboard")
    )


def test_categorical_profile_scans_columns_once_and_uses_window_group_limit(plan_of):
    plan = plan_of("categorical_profile")
    assert len(scanned_columns(plan)) == len(set(scanned_columns(plan))) == 99
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan)


def test_key_audit_shuffles_hashes_instead_of_rows(plan_of):
    plan = plan_of("key_audit")
    assert len(scanned_columns(plan)) == 178
    assert not any("Exchange" in node and "persid" in node for node in plan)


@pytest.mark.parametrize(
    "name",
    [
        "early_stopping",
        "sanitize_levels",
    ],
)
def test_reports_with_several_branches_scan_at_most_once(plan_of, name):
    plan = plan_of(name)
    assert sum("Scan parquet" in node for node in plan) <= 1
    assert not any(
        "CartesianProduct" in node or "NestedLoopJoin" in node for node in plan
    )
