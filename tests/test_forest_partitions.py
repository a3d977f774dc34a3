from stopwise.models.forest import RandomForest


def test_uses_no_more_partitions_than_tree_batches_require(spark):
    df = spark.range(50_000).selectExpr(
        "id", "string(id % 3) AS y", "double(id % 7) AS x"
    )
    learner = RandomForest("y", "id", ["x"])
    with learner._prepared([learner.whole(df)]) as (_, binned):
        assert (
            binned.blocks.rdd.getNumPartitions() == 2 and binned.n_trained(0) == 50_000
        )
