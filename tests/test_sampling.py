from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopwise.operators import sampling
from stopwise.plans import splitting
from tests.support import assert_rows_equal, table

CLASS_SIZES = {"big": 2003, "ten": 10, "eight": 8, "one": 1}


@pytest.fixture(scope="module")
def stops(spark):
    rows = [
        (f"{label}-{i:04}", label) for label, n in CLASS_SIZES.items() for i in range(n)
    ]
    return table(spark, "id string, y string", *rows)


def test_random_positions_match_row_number_per_class(stops):
    class_window = Window.partitionBy("y").orderBy(sampling.draw("id", "test"))
    expected_position = F.row_number().over(class_window) - 1
    ranked_df = sampling.with_random_positions(stops, "id", "test", ["y"])
    assert_rows_equal(
        ranked_df["id", "position"], stops.select("id", expected_position).collect()
    )


@pytest.mark.parametrize(
    ("rounding", "expected"), [("ceil", [1603, 8, 7, 1]), ("floor", [1602, 8, 6, 0])]
)
def test_split_sizes_are_exact(stops, rounding, expected):
    split = sampling.stratified_split(stops, "y", "id", rounding=rounding).collect()
    train_counts = Counter(row.y for row in split if row.split == "train")
    assert [train_counts[label] for label in CLASS_SIZES] == expected and len(
        split
    ) == sum(CLASS_SIZES.values())


def test_fold_sizes_are_exact(stops):
    sizes = Counter(
        row[1:] for row in sampling.stratified_folds(stops, "y", "id").collect()
    )
    for label, n in CLASS_SIZES.items():
        assert sorted(sizes[label, fold] for fold in range(1, 6)) == [
            (n + i) // 5 for i in range(5)
        ]
    sizes = Counter(row.fold for row in sampling.random_folds(stops, "id").collect())
    assert sizes == {1: 405, 2: 405, 3: 404, 4: 404, 5: 404}


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, **kwargs: sampling.stratified_split(df, "y", "id", **kwargs),
        lambda df, **kwargs: sampling.stratified_folds(df, "y", "id", **kwargs),
        lambda df, **kwargs: sampling.random_folds(df, "id", **kwargs),
        lambda df, **kwargs: sampling.sample_rows(df, "id", 100, **kwargs),
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(stops, choose):
    baseline = set(choose(stops).collect())
    assert baseline == set(choose(stops.orderBy(F.desc("id")).repartition(5)).collect())
    assert baseline != set(choose(stops, seed=1).collect())


def test_split_is_uncorrelated_with_id_order_and_folds(stops):
    assigned_df = sampling.stratified_folds(
        sampling.stratified_split(stops, "y", "id"), "y", "id"
    )
    rows = sorted(assigned_df.filter("y = 'big'").collect())
    is_test = [row.split == "test" for row in rows]
    assert abs(np.corrcoef(is_test, range(len(rows)))[0, 1]) < 0.08
    assert abs(np.corrcoef(is_test, [row.fold for row in rows])[0, 1]) < 0.08


def test_split_with_many_duplicates_is_independent_of_partitioning(spark):
    df = spark.range(900).selectExpr("IF(id < 300, NULL, id div 2) AS x", "'a' AS y")

    def assign_splits(input_df, **kwargs):
        keyed_df = sampling.with_row_key(input_df, "key", **kwargs)
        split_rows = sampling.stratified_split(keyed_df, "y", "key").collect()
        return {row.key: (row.x, row.split) for row in split_rows}

    assignments = assign_splits(df)
    assert (
        len(assignments) == 900
        and [split for _, split in assignments.values()].count("train") == 720
    )
    assert assignments == assign_splits(
        df.orderBy(F.desc("x")).repartition(7), rows_per_task=70
    )


def test_splitting_jobs_cover_every_labelled_stop(spark, small_dir, tiny_dir):
    stops = spark.read.parquet(f"{small_dir}/model_stops.parquet").dropna(
        subset="stop_mainmode"
    )
    for job in (
        splitting.stratified_split,
        splitting.stratified_folds,
        splitting.random_folds,
    ):
        assert_rows_equal(
            job(spark, small_dir)["stopid", "label"],
            stops["stopid", "stop_mainmode"].collect(),
        )
    sample = splitting.sample_stops(spark, small_dir)
    assert (
        sample.distinct().count() == 1000
        and sample.exceptAll(stops[sample.columns]).isEmpty()
    )
    n_labelled = splitting.random_folds(spark, tiny_dir).count()
    assert splitting.sample_stops(spark, tiny_dir).count() == n_labelled


def test_split_preserves_row_order_and_matches_rank_based_split(spark):
    df = spark.range(0, 500, 1, 3).selectExpr(
        "nullif(id, 7) AS id", "string(id % 3) AS y"
    )
    ranked_df = sampling.with_random_positions(df, "id", "split", ["y"])
    split_df = sampling.stratified_split(df, "y", "id")
    assert_rows_equal(
        split_df, ranked_df.select("id", "y", sampling.assign_split()).collect()
    )
    assert [row.id for row in split_df.collect()] == [row.id for row in df.collect()]


def test_split_sizes_are_exact_with_duplicate_keys(spark):
    df = table(spark, "id string, y string", *[("same", "a")] * 10)
    split_counts = Counter(
        row.split for row in sampling.stratified_split(df, "y", "id").collect()
    )
    assert split_counts == {"train": 8, "test": 2}
