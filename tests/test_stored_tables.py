from stopwise.sources import workspace


def test_scratch_table_splits_single_partition_into_one_file_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    n_rows = 12_000 * cores
    with workspace.scratch_table(
        spark.range(0, n_rows, 1, 1), "test", n_rows
    ) as scratch_df:
        assert (
            len(scratch_df.inputFiles()) == cores
            and scratch_df.distinct().count() == n_rows
        )
