import math
from fractions import Fraction

import pytest

from stopwise.functions import derived, missing, tails, text
from stopwise.functions.sql import literal, quoted
from tests.support import INF, NAN, column, table


def evaluate_expression(spark, dtype, expr_fn, values):
    return [
        row[0]
        for row in column(spark, f"x {dtype}", values)
        .selectExpr(expr_fn("x"))
        .collect()
    ]


def check(spark, dtype, expr_fn, expected):
    assert evaluate_expression(spark, dtype, expr_fn, list(expected)) == list(
        expected.values()
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b",
        "${spark.master}",
        "\n\0😀",
        "\\u0041",
        -1.5e-300,
        -INF,
        2**62,
        True,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a.`b` c')}").columns == [
        "a.`b` c"
    ]


def test_null_tokens_are_nullified_regardless_of_surrounding_whitespace(spark):
    null_cases = dict.fromkeys(["", " \t", " NA\u3000", "n/a\n", "\x85Missing", None])
    unchanged_cases = {
        value: value for value in ["MISSING", "na", " Work ", "NA NA", "\u200bNA"]
    }
    check(spark, "string", missing.answered, null_cases | unchanged_cases)


def test_finite_and_not_nan(spark):
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate_expression(spark, "double", missing.finite, values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, "double", missing.not_nan, values) == [
        1.5,
        None,
        INF,
        -INF,
        None,
    ]


def test_first_number(spark):
    expected = {
        "yr 2011": 2011,
        "2,400 cc": 2400,
        "2-3 km": 2,
        ".5": 0.5,
        "-99": -99,
        "1e5": 1,
    }
    check(
        spark,
        "string",
        text.first_number,
        expected | {"a-.5": -0.5, "not sure": None, "٣": None},
    )


def test_safe_name(spark):
    expected = {
        "18-24": "X18.24",
        ".5": "X.5",
        ".a": ".a",
        "": "X",
        "Élv a": "Élv.a",
        "a😀": "a.",
    }
    check(spark, "string", text.safe_name, expected)


def test_time_category(spark):
    boundary_cases = {
        6.0: "Morning_Peak",
        9.0: "Midday",
        16.0: "Evening_Peak",
        19.0: "Off_Peak",
    }
    check(
        spark,
        "double",
        derived.time_category,
        boundary_cases | {-1.0: "Off_Peak", NAN: "Unknown"},
    )


def test_is_weekend_requires_valid_iso_date(spark):
    invalid_cases = dict.fromkeys(
        ["2024-02-30", "2024-3-2", "2024-03-02 ", "2024-03-02\n", None]
    )
    check(
        spark,
        "string",
        derived.is_weekend,
        {"2024-03-02": True, "2024-03-04": False} | invalid_cases,
    )


def test_safe_ratio(spark):
    rows = [(1.0, 2.0), (None, 0.0), (1.0, -1.0), (None, 2.0), (1.0, None), (1.0, -INF)]
    ratios_df = table(spark, "a double, b double", *rows).selectExpr(
        derived.safe_ratio("a", "b")
    )
    assert [row[0] for row in ratios_df.collect()] == [0.5, 0, 0, None, None, None]


def exact_binomial_tail(successes, trials, rate):
    rate = Fraction(rate)
    success_counts = range(successes, trials + 1)
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in success_counts
    )


@pytest.mark.parametrize(
    "case", [(0, 5, 0.3), (4, 7, 0.5), (1, 9, 0.9), (9, 9, 1), (1900, 2000, 0.25)]
)
def test_binomial_tail_matches_exact_sum_without_underflow(case):
    exact = exact_binomial_tail(*case)
    expected = math.log10(exact.numerator) - math.log10(exact.denominator)
    assert tails.binomial_log10_tail(*case) == pytest.approx(
        expected, rel=1e-10, abs=1e-12
    )


def test_clopper_pearson_bounds_have_expected_tail_probabilities():
    low, high = tails.clopper_pearson(40, 57)
    assert float(exact_binomial_tail(40, 57, low)) == pytest.approx(0.025)
    assert float(exact_binomial_tail(41, 57, high)) == pytest.approx(0.975)
    assert tails.clopper_pearson(0, 10) == pytest.approx((0, 1 - 0.025**0.1))
    assert tails.clopper_pearson(10, 10) == pytest.approx((0.025**0.1, 1))


def test_clopper_pearson_approaches_normal_interval_for_large_counts():
    low, high = tails.clopper_pearson(9 * 10**10, 10**11)
    assert high - low == pytest.approx(
        2 * 1.959964 * math.sqrt(0.09 / 10**11), rel=1e-3
    )


@pytest.mark.parametrize("x", [0, 0.3, 3.9, 4.0, 25, 90])
def test_chi_square_tail_matches_closed_forms(x):
    assert tails.chi_square_tail(x, 1) == pytest.approx(
        math.erfc(math.sqrt(x / 2)), rel=1e-10
    )
    poisson_cdf = sum(
        math.exp(-x / 2) * (x / 2) ** k / math.factorial(k) for k in range(6)
    )
    assert tails.chi_square_tail(x, 12) == pytest.approx(poisson_cdf, rel=1e-10)
