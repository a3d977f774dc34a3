"""Tests that wide-table cleaning optimizations skip redundant work without changing results."""

import pytest

from stopwise.operators import cleaning
from tests.support import NAN, assert_rows_equal, table


@pytest.mark.parametrize("max_spellings", [1, 100])
def test_learned_null_tokens_match_rule_based_normalization(
    spark, monkeypatch, max_spellings
):
    monkeypatch.setattr(cleaning, "MAX_SPELLINGS", max_spellings)
    df = table(
        spark,
        "a string, b string",
        (" N/A\t", "NAB"),
        ("", " x "),
        ("Miss", None),
        ("NA", "y"),
    )
    expected = [(None, "NAB"), (None, " x "), ("Miss", None), (None, "y")]
    assert_rows_equal(cleaning.normalize_null_tokens(df, learn=True), expected)


def test_drop_near_constant_counts_levels_only_for_candidate_columns(
    spark, monkeypatch
):
    rows = [
        (i, NAN if i < 94 else float(i), "x" if i < 93 else str(i), None)
        for i in range(100)
    ]
    counted_columns = []
    original_count_levels = cleaning.count_levels

    def count_levels_spy(df, columns, **kwargs):
        counted_columns.extend(columns)
        return original_count_levels(df, columns, **kwargs)

    monkeypatch.setattr(cleaning, "count_levels", count_levels_spy)
    result_df = cleaning.drop_near_constant(
        table(spark, "id int, flat double, nearly string, gaps int", *rows)
    )
    assert result_df.columns == ["id", "nearly", "gaps"] and "id" not in counted_columns
