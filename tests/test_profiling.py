from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stopwise.operators import association, correlation, profile
from stopwise.operators.columns import resolve_target, select_columns
from stopwise.operators.distribution import Distribution
from stopwise.plans import profiling, screening
from stopwise.sources.tables import read_published
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    index_by_key,
    column,
    settings,
    table,
)


@pytest.fixture(scope="module")
def survey(small_dir):
    return pq.read_table(f"{small_dir}/survey_stops.parquet").to_pandas()


@pytest.fixture(scope="module")
def numbers(survey):
    return survey.select_dtypes("number").astype(float).replace([INF, -INF], NAN)


def test_quantiles_are_exact_across_partitions_with_skewed_data(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=2000), np.full(1000, 0.1)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        distribution = Distribution.of(
            column(spark, "x double", [*values, None, NAN, INF]), ["x"]
        )
    assert distribution.counts.select("slice").distinct().count() == 8
    probabilities = {
        f"q{i}": p for i, p in enumerate([0, 0.01, 0.25, 1 / 3, 0.5, 0.9, 1])
    }
    row = distribution.quantiles(**probabilities).first()
    assert [row[name] for name in probabilities] == pytest.approx(
        np.quantile(values, [*probabilities.values()])
    )


def test_numeric_profile_handles_edge_case_columns(spark):
    rows = [
        (1, None, 0.1),
        (2, NAN, 0.1),
        (3, INF, 0.1),
        (4, None, None),
        (None, None, None),
    ]
    actual = index_by_key(
        profile.numeric_profile(
            table(spark, "`a.b` int, none double, same double", *rows)
        ),
        "column_name",
    )
    assert actual["a.b"][3:] == pytest.approx(
        (20, 4, 0, 0, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4)
    )
    assert actual["none"][1:] == (0, 5, 100, 0, 0, 0, *[None] * 7)
    assert (actual["same"].mean, actual["same"].sd) == (0.1, 0)


@pytest.mark.parametrize(
    "report",
    [profile.numeric_profile, profile.categorical_profile, profile.mad_outliers],
)
def test_empty_table_returns_one_row_per_column(spark, report):
    assert [
        row.n_values for row in report(table(spark, "x int, t string")).collect()
    ] == [0]


def test_mad_outliers(spark):
    rows = [(float(x), 1.0, x if x < 30 else None) for x in [*range(1, 30), 1000]]
    assert_rows_equal(
        profile.mad_outliers(table(spark, "x double, flat double, few int", *rows)),
        [
            ("x", 30, 15.5, 7.5, 1, 100 / 30, True),
            ("flat", 30, 1, 0, None, None, False),
            ("few", 29, None, None, None, None, False),
        ],
    )


def test_top_values_breaks_ties_by_code_point_and_skips_missing_values(spark):
    df = column(spark, "t string", ["b", "B", "a", "a", None, "", "NA", None])
    assert_rows_equal(
        profile.top_values(df, ["t"], 2), [("t", 1, "a", 2), ("t", 2, "B", 1)]
    )


def test_correlation_uses_pairwise_complete_rows_without_losing_precision(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    is_tail = np.arange(400) >= 300
    columns = {
        "x": x,
        "code": np.where(is_tail, 1e11 + np.round(50 * x), -1.0),
        "sparse": np.where(is_tail, x + rng.normal(size=400), NAN),
        "flat_when_late": np.where(is_tail, 0.1, x),
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = index_by_key(
            correlation.find_correlated_pairs(df.repartition(3), min_abs=0),
            "var1",
            "var2",
        )
    assert set(actual) == set(combinations(columns, 2)) - {("sparse", "flat_when_late")}
    for (a, b), row in actual.items():
        both_finite = np.isfinite(columns[a] + columns[b])
        assert row.n_rows == both_finite.sum()
        assert row.r == pytest.approx(
            np.corrcoef(columns[a][both_finite], columns[b][both_finite])[0, 1],
            abs=1e-7,
        )


def test_average_linkage_merges_at_mean_distance():
    similarity = np.array([[1, 0.9, 0.6], [0.9, 1, 0.85], [0.6, 0.85, 1]])
    merges = correlation.average_linkage("abc", 1 - similarity)
    assert [(m.first, m.second, round(m.height, 9)) for m in merges] == [
        ("a", "b", 0.1),
        ("a", "c", 0.275),
    ]


def test_collinearity_matches_brute_force_clustering(spark, small_dir, numbers):
    non_constant = numbers.drop(columns="row_idx").loc[:, lambda df: df.nunique() > 1]
    abs_corr = non_constant.fillna(non_constant.mean()).corr().abs().to_dict()
    clusters = {
        a: [a]
        for a in sorted(abs_corr)
        if any(r >= 0.2 for b, r in abs_corr[a].items() if b != a)
    }

    def distance(pair):
        return np.mean(
            [1 - abs_corr[a][b] for a in clusters[pair[0]] for b in clusters[pair[1]]]
        )

    merges, flat_clusters = [], None
    while len(clusters) > 1:
        a, b = min(
            combinations(clusters, 2), key=lambda pair: (round(distance(pair), 9), pair)
        )
        if flat_clusters is None and distance((a, b)) > 0.2:
            flat_clusters = dict(clusters)
        merges.append(
            (len(merges) + 1, a, b, len(clusters[a] + clusters[b]), distance((a, b)))
        )
        clusters[a] = clusters[a] + clusters.pop(b)
    assert_rows_equal(screening.collinearity_merge_tree(spark, small_dir), merges)

    null_counts = non_constant.isna().sum()
    assert_rows_equal(
        screening.collinearity_clusters(spark, small_dir),
        [
            (
                name,
                cluster_id,
                len(names),
                null_counts[name],
                name == min(names, key=lambda n: (null_counts[n], n)),
            )
            for cluster_id, names in flat_clusters.items()
            for name in names
        ],
    )


def within_rank_error(estimate, values, share):
    values = np.sort(values)
    low = np.floor((share - 0.001) * len(values))
    high = np.ceil((share + 0.001) * len(values)) + 1
    low, high = np.clip([low, high], 1, len(values)).astype(int) - 1
    return values[low] <= estimate <= values[high]


def test_approximate_profile_is_within_error_bounds(spark, small_dir, numbers):
    actual = index_by_key(
        profiling.approx_numeric_profile(spark, small_dir), "column_name"
    )
    assert set(actual) == set(numbers)
    for name, row in actual.items():
        values = numbers[name].dropna()
        assert row[1:5] == pytest.approx(
            (len(values), values.min(), values.max(), values.mean())
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, probability in zip(row[-3:], (0.25, 0.5, 0.75)):
            assert within_rank_error(estimate, values, probability)


def test_approximate_cardinality_is_within_error_bound(spark, small_dir, survey):
    actual = index_by_key(
        profiling.approx_high_cardinality(spark, small_dir), "column_name"
    )
    assert set(actual) == set(survey.select_dtypes("object"))
    for name, row in actual.items():
        assert row.n_distinct == pytest.approx(
            len(set(survey[name]) - {None, "", "NA"}), rel=0.05, abs=2
        )
        assert row.n_distinct <= row.n_rows == len(survey)
        assert row.high_cardinality == (
            row.n_distinct > 100 or round(row.distinct_pct, 2) > 50
        )


def test_outlier_counts_are_exact_given_approximate_median_and_mad(
    spark, small_dir, numbers
):
    for name, row in index_by_key(
        profiling.approx_mad_outliers(spark, small_dir), "column_name"
    ).items():
        values = numbers[name].dropna()
        assert row.n_values == len(values)
        if len(values) < 30:
            assert row[2:] == (None,) * 4
            continue
        deviations = abs(values - row.median)
        assert within_rank_error(row.median, values, 0.5) and within_rank_error(
            row.mad, deviations, 0.5
        )
        assert row.n_outliers == ((deviations / row.mad > 7).sum() if row.mad else None)


def test_sketches_are_within_error_bounds_when_input_exceeds_capacity(spark, tmp_path):
    synthetic_df = spark.range(0, 250_000, numPartitions=25).selectExpr(
        "exp(3 * randn(1)) AS long_tailed",
        "IF(id % 3 = 0, 0, id) AS hot",
        "string(id % 9999) AS t",
    )
    synthetic_df.write.parquet(f"{tmp_path}/survey_stops.parquet")
    pandas_df = pq.read_table(f"{tmp_path}/survey_stops.parquet").to_pandas()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        numeric_stats = index_by_key(
            profiling.approx_numeric_profile(spark, str(tmp_path)), "column_name"
        )
        outlier_stats = index_by_key(
            profiling.approx_mad_outliers(spark, str(tmp_path)), "column_name"
        )
        [cardinality] = profiling.approx_high_cardinality(
            spark, str(tmp_path)
        ).collect()
    assert cardinality.n_distinct == pytest.approx(9999, rel=0.05)
    for name in ("long_tailed", "hot"):
        values, row = pandas_df[name], numeric_stats[name]
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05)
        assert all(map(within_rank_error, row[-3:], [values] * 3, (0.25, 0.5, 0.75)))
        assert within_rank_error(
            outlier_stats[name].mad, abs(values - outlier_stats[name].median), 0.5
        )


def test_eta_squared_is_invariant_to_shift_and_scale(spark):
    rows = [(label, x, 1e11 + 3 * x, 0.1) for label, x in zip("aaabbb", range(1, 7))]
    df = table(
        spark,
        "y string, x int, moved double, flat double",
        *rows,
        (" NA", 99, 0.0, 0.1),
    )
    scores = {
        row.feature: row.eta_sq for row in association.eta_squared(df, "y").collect()
    }
    assert scores == {
        "x": pytest.approx(27 / 35),
        "moved": pytest.approx(27 / 35),
        "flat": None,
    }


def test_cramers_v_is_undefined_for_ids_and_constants(spark):
    pairs = (
        [("p", "a")] * 30 + [("p", "b")] * 10 + [("q", "a")] * 10 + [("q", "b")] * 30
    )
    df = table(
        spark,
        "t string, y string, id string, flat boolean",
        *[(*p, str(i), True) for i, p in enumerate(pairs)],
    )
    actual = index_by_key(association.cramers_v(df, "y"), "feature")
    assert actual["t"][1:] == pytest.approx((80, 2, 2, 20, 0.490290), abs=1e-6)
    assert actual["id"][4:] == (pytest.approx(80), None)
    assert actual["flat"][4:] == (None, None)


def test_resolve_target_matches_case_insensitively_or_by_keywords(spark):
    keywords = ("stop", "main", "mode")
    df = table(spark, "Main_Stop_Mode string, STOP_MAINMODE string")
    assert resolve_target(df, "stop_mainmode", keywords) == "STOP_MAINMODE"
    assert (
        resolve_target(df.drop("STOP_MAINMODE"), "stop_mainmode", keywords)
        == "Main_Stop_Mode"
    )
    with pytest.raises(ValueError, match="no target column"):
        resolve_target(table(spark, "mode string"), "stop_mainmode", keywords)


def test_select_columns(spark):
    df = table(spark, "HH_size int, hh_type string, flag boolean")
    assert select_columns(df, kind="categorical").columns == ["hh_type", "flag"]
    assert select_columns(df, kind="numeric", patterns=["^hh_"]).columns == ["HH_size"]
    with pytest.raises(ValueError, match="absent"):
        select_columns(df, names=["absent"])


def test_profile_survey_publishes_report_tables(spark, tiny_dir, tmp_path):
    findings = profiling.profile_survey(spark, tiny_dir, str(tmp_path))
    assert read_published(spark, f"{tmp_path}/numeric_profile").count() == 80
    assert read_published(spark, f"{tmp_path}/categorical_profile").count() == 99
    assert_rows_equal(read_published(spark, f"{tmp_path}/findings"), findings.collect())
