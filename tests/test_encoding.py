from collections import defaultdict
from itertools import count

import pytest
from pyspark.sql import functions as F

from stopwise.functions.text import safe_name
from stopwise.operators import levels, recipes
from stopwise.operators.classes import ClassIndex
from stopwise.operators.encoding import OneHot, Pool, TargetEncode
from stopwise.operators.joins import find_hot_keys, lookup
from tests.support import assert_rows_equal, column, settings, table

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_class_weights():
    classes = ClassIndex("y", ["a", "b", "c", "absent"], [6, 3, 1, 0])
    assert classes.median_weights == [0.5, 1, 3, 0]
    assert classes.balanced_weights == pytest.approx([10 / 18, 10 / 9, 10 / 3, 0])


def test_class_index_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many for a class column"):
        ClassIndex.fit(spark.range(20_000), "id")


def test_target_encoding_uses_global_mean_for_unseen_and_null_levels(spark):
    train_df = table(spark, "t string, y string", ("a", "k"), ("a", "l"), ("b", "m"))
    encoder = TargetEncode.fit(
        train_df, ["t"], ClassIndex.fit(train_df, "y").number_sql
    )
    encoded_df = encoder.transform(column(spark, "t string", ["a", "b", "z", None]))
    assert_rows_equal(encoded_df, [("a", 0.5), ("b", 2), ("z", 1), (None, 1)])


def test_rare_level_pooler_keeps_level_at_exactly_one_percent(spark):
    train_df = column(spark, "t string", ["a"] * 197 + ["b"] * 2 + ["c"] + [None] * 50)
    pooled_df = Pool.fit(levels.count_levels(train_df, ["t"])).transform(
        train_df.distinct()
    )
    assert_rows_equal(pooled_df, [("a",), ("b",), ("other",), (None,)])


def test_high_cardinality_encodings_use_joins_and_survive_save_and_load(
    spark, tmp_path
):
    n = levels.MAX_INLINE_LEVELS + 100
    train_df = spark.range(n).selectExpr(
        "id", "format_string('v%04d', id) AS t", "string(id % 3) AS y"
    )
    input_df = train_df.unionByName(
        table(spark, "id long, t string, y string", (-1, "new", None), (-2, None, None))
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        one_hot = OneHot.fit(
            train_df, levels.count_levels(train_df, ["t"]), "drop_first"
        )
    assert one_hot.maps["t"].entries is None and one_hot.width == n - 1
    assert_rows_equal(
        one_hot.transform(input_df)["id", "positions"],
        [(i, [max(i - 1, -1)]) for i in range(-2, n)],
    )

    recipes.boosting_recipe(
        train_df, ["t"], ClassIndex.fit(train_df, "y").number_sql
    ).save(spark, str(tmp_path))
    encoded_df = recipes.Recipe.load(spark, str(tmp_path)).encode(input_df, ["id"])
    assert_rows_equal(
        encoded_df, [(i, [float(i % 3 if i >= 0 else 1)], []) for i in range(-2, n)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS k"
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr(key_expr, "id")
    lookup_df = spark.range(1000).selectExpr("int(id) AS k", "-id AS v")
    assert len(find_hot_keys(skewed_df, F.xxhash64("k"), rows_per_task=100)) == 2
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert_rows_equal(
            lookup(skewed_df, lookup_df, "k", how, rows_per_task=100),
            skewed_df.join(lookup_df, "k", how).collect(),
        )


def test_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr("IF(id % 3 = 0, 7, id) AS k")
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup(
            skewed_df,
            spark.range(3000).selectExpr("id AS k", "-id AS v"),
            "k",
            rows_per_task=100,
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.k == 7}) >= 4


def reference_unique_names(base_names):
    """Assign a unique name to each level sequentially, resolving collisions with numeric suffixes."""
    levels_by_base_name = defaultdict(list)
    for level, base_name in sorted(
        base_names.items(), key=lambda pair: (pair[0] != pair[1], pair[0])
    ):
        levels_by_base_name[base_name].append(level)
    names = {
        colliding_levels[0]: base_name
        for base_name, colliding_levels in levels_by_base_name.items()
    }
    for level in sorted(base_names.keys() - names.keys()):
        candidates = (f"{base_names[level]}.{i}" for i in count(1))
        names[level] = next(name for name in candidates if name not in names.values())
    return names


def test_sanitize_levels_skips_suffixes_used_by_other_levels(spark):
    colliding_levels = [
        "a b",
        "a-b",
        "a.b",
        "a+b",
        "a/b",
        "a*b",
        "a.b.1",
        "a b 3",
        "a.b.3",
        "a.b.4",
        "a.b.02",
        "A b",
    ]
    df = column(
        spark,
        "t string",
        [*colliding_levels, "a b", "", "X", "1", "X1", "a.b.3.1", None],
    )
    base_names = dict(df.dropna().selectExpr("t", safe_name("t")).collect())
    assert_rows_equal(
        levels.sanitize_levels(df, ["t"]),
        [("t", *pair) for pair in reference_unique_names(base_names).items()],
    )


def test_design_matrix_supports_sixty_thousand_indicators(spark):
    n_rows = 60_003
    feature_cols = ["few", "x", "many"]
    train_df = spark.range(n_rows).selectExpr(
        "id",
        "string(id % 2) AS few",
        "double(id) AS x",
        "lpad(least(id, 60000), 5, '0') AS many",
    )
    recipe = recipes.fit_svm_recipe(train_df, feature_cols)
    matrix = recipe.dense_matrix(
        train_df.where("id IN (0, 7, 60002)"), ["id"], feature_cols, train_df
    ).toPandas()
    values = matrix.pivot(index="slot", columns="id", values="value")
    names = matrix.groupby("slot").feature.max()
    assert values.shape == (60_002, 3)
    assert list(names[[0, 1, 2, 60_001]]) == ["few=1", "x", "many=00001", "many=60000"]
    assert [list(values.index[2:][values[i][2:] > 0]) for i in values] == [
        [],
        [8],
        [60_001],
    ]
    mean = 3 / n_rows
    stddev = (mean * (1 - mean) * n_rows / (n_rows - 1)) ** 0.5
    assert list(values.loc[60_001]) == pytest.approx(
        [-mean / stddev, -mean / stddev, (1 - mean) / stddev]
    )
