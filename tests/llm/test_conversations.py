"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re

import pytest

from stopwise.llm import conversations, queries
from stopwise.llm.repair_tables import EditCosts
from stopwise.sources.tables import from_rows, read_table
from tests.llm.support import sorted_rows, with_conflicting_columns
from tests.support import settings

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_min_cost_edits(turns, costs):
    """Find the minimum-cost edit script by trying every edit and keeping the best script per final role."""

    def with_insertions(scripts):
        for roles in (
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ):
            for cost, edit_ops, repaired in scripts:
                inserted = [(role, "") for role in roles]
                yield cost + costs.insert * len(roles), edit_ops + "I" * len(
                    roles
                ), repaired + inserted

    def encode_roles(repaired):
        return "".join(role[:1] or "?" for role, _ in repaired)

    scripts = [(0, "", [])]
    for role, text, fault in turns:
        best, penalty = {}, costs.truncated * (fault == "truncated")
        edits = [(costs.delete, "D", [])]
        if fault in (None, "truncated"):
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (penalty + costs.rerole, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        for prefix, edit in itertools.product(with_insertions(scripts), edits):
            script = tuple(a + b for a, b in zip(prefix, edit))
            if re.fullmatch("s?(ua)*u?", role_sequence := encode_roles(script[2])):
                best[role_sequence[-1:]] = min(
                    script, best.get(role_sequence[-1:], script)
                )
        scripts = list(best.values())
    return min(
        s
        for s in with_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", encode_roles(s[2]))
    )


def reference_report(conv_id, rows, costs=EditCosts()):
    rows = sorted(
        (t is not None, t or 0, role or "", text or "") for _, t, role, text in rows
    )
    turn_numbers = {turn for is_numbered, turn, _, _ in rows if is_numbered}
    turns = []
    for *_, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        seen = [turn[:2] for turn in turns]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
    cost, edit_ops, repaired = reference_min_cost_edits(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            [turn[2] for turn in turns].count(name)
            for name in ("blank", "duplicate", "truncated")
        ),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        ),
        cost,
        edit_ops,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def reference_reports(rows, costs=EditCosts()):
    rows_by_id = {}
    for row in rows:
        rows_by_id.setdefault(row[0], []).append(row)
    return [
        reference_report(conv_id, conv_rows, costs)
        for conv_id, conv_rows in rows_by_id.items()
    ]


def assert_repairs_match_reference(turns, rows, costs=EditCosts()):
    actual = conversations.report(
        conversations.compute_edit_script(turns, costs)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(reference_reports(rows, costs))


def random_turns(conv_id, n_turns):
    rng = random.Random(str(conv_id))
    for turn in rng.choices([None, *range(2 * n_turns)], k=n_turns):
        role = rng.choice(["user", "assistant"] * 3 + ["system", "agent", "Tool", None])
        text = f"w{rng.randrange(3 * n_turns)}" + rng.choice(
            [".", "?", "! \n", "", ". "]
        )
        yield conv_id, turn, role, rng.choice([text] * 12 + [" \t", None])


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=1)]
)
def test_short_conversations_get_lexicographically_first_min_cost_script(spark, costs):
    turn_types = [
        *itertools.product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    cases = [
        case for n in (1, 2, 3) for case in itertools.product(turn_types, repeat=n)
    ]
    rows = [
        (i, t, r, text.format(t))
        for i, case in enumerate(cases)
        for t, (r, text) in enumerate(case)
    ]
    rows += [row for n in range(1, 300) for row in random_turns(-n, 4 + n % 23)]
    assert_repairs_match_reference(from_rows(spark, rows, SCHEMA), rows, costs)


def test_segmenting_long_conversations_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_WEIGHT", 1900)
    rows = [
        row
        for i, n in ((1, 250), (None, 60), (3, 9), (4, 3))
        for row in random_turns(i, n)
    ]
    rows += [(5, 1, "user", "Again.")] * 90
    turns = from_rows(spark, rows, SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        script = conversations.compute_edit_script(turns).checkpoint()
    assert sorted_rows(conversations.report(script).collect()) == sorted_rows(
        reference_reports(rows)
    )
    segment_sizes = (
        script.filter("edit != 'I'").groupBy("conv_id", "segment").count().collect()
    )
    assert max(row["count"] for row in segment_sizes) <= 8


def test_repaired_turns_alternate_roles(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("bot", "Yes."),
        ("user", "Bye!"),
    ]
    turns = from_rows(
        spark, [(1, 2 * i, *turn) for i, turn in enumerate(messages)], SCHEMA
    )
    repaired = conversations.get_repaired_turns(
        conversations.compute_edit_script(turns)
    ).collect()
    expected = [*messages[:2], ("assistant", "Yes."), messages[4], ("assistant", "")]
    assert [(row.role, row.text) for row in sorted(repaired)] == expected


EDGE_CASE_TURNS = [
    (1, None, None, None),
    (2, None, "user", "First?"),
    (2, None, "assistant", "x" * 300_000),
    (3, -(2**40), "", "😀."),
    (3, 2**40, "ünknown", "nul\x00!"),
    *[(None, 0, "user", "Twice.")] * 2,
]


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []])
def test_handles_edge_case_and_empty_input(spark, rows):
    turns = with_conflicting_columns(from_rows(spark, rows, SCHEMA))
    assert_repairs_match_reference(
        turns.selectExpr("*", "1 AS segment", "2 AS fault", "3 AS symbol"), rows
    )


def test_job_matches_reference_on_sample_data(spark, small_dir):
    rows = read_table(spark, small_dir, "conversations").collect()
    actual = queries.conversation_repairs(spark, small_dir).collect()
    assert sorted_rows(actual) == sorted_rows(reference_reports(rows))
