import pytest
from pyspark.errors import StreamingQueryException

from stopwise.plans.prediction import tree_predict
from stopwise.streaming import survey, upserts
from stopwise.streaming.files import read_file_stream, run_available_now
from stopwise.streaming.monitoring import LeaderboardJob, stream_confusion_counts
from stopwise.streaming.upserts import UpsertTable
from tests.support import NAN, assert_rows_equal, table


def write_batch_and_run(df, job):
    """Append one file to the job's input directory and run the job from its checkpoint."""
    df.coalesce(1).write.mode("append").parquet(f"{job.folder}/inbox")
    stream = read_file_stream(df.sparkSession, f"{job.folder}/inbox", df.schema, 1)
    run_available_now(job.writer(stream), f"{job.folder}/checkpoint")


def test_leaderboard_replaces_leader_when_later_folds_lower_its_score(spark, tmp_path):
    trials = [(1, 7, 1, "macro_f1"), (2, 7, 2, "macro_f1"), (3, 8, 1, "mlogloss")]
    schema = "trial_id long, search_id long, trial_no int, objective string"
    job = LeaderboardJob(str(tmp_path), table(spark, schema, *trials))

    def process_batch(*rows):
        metrics_df = table(
            spark, "trial_id long, fold int, metric string, value double", *rows
        )
        write_batch_and_run(metrics_df.selectExpr("*", "'validation' AS role"), job)

    process_batch(
        (1, 1, "macro_f1", 0.9), (2, 1, "macro_f1", 0.6), (3, 1, "mlogloss", 0.4)
    )
    assert_rows_equal(
        job.read(spark), [(7, "macro_f1", 1, 0.9, 1), (8, "mlogloss", 3, 0.4, 1)]
    )
    process_batch((99, 1, "macro_f1", 1.0))
    process_batch(
        (1, 2, "macro_f1", 0.2), (1, 1, "macro_f1", 0.9), (2, 2, "macro_f1", NAN)
    )
    assert_rows_equal(
        job.read(spark), [(7, "macro_f1", 2, 0.6, 1), (8, "mlogloss", 3, 0.4, 1)]
    )
    assert spark.read.parquet(f"{tmp_path}/leaders").count() == 3


def test_batch_that_fails_before_commit_is_not_double_counted(
    spark, tmp_path, monkeypatch
):
    job = survey.QualityMonitorJob(str(tmp_path))
    original_upsert = UpsertTable.upsert
    write_batch_and_run(table(spark, "x double, t string", (0.0, "a")), job)

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        write_batch_and_run(table(spark, "x double, t string", (4.0, "NA")), job)
    write_batch_and_run(
        table(spark, "x double, t string", (NAN, "b"), (2.0, None)), job
    )
    assert_rows_equal(
        job.read(spark), [("x", 4, 1, 25, 1, 0, 4, 2), ("t", 4, 2, 50, *[None] * 4)]
    )


def test_stops_redelivered_after_backfill_are_deduplicated(spark, tiny_dir, tmp_path):
    expected = survey.stream_prepare_stops(spark, tiny_dir, str(tmp_path)).collect()
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 3
    redelivered_df = spark.read.parquet(f"{tiny_dir}/survey_stops.parquet")
    job = survey.PrepareStopsJob(str(tmp_path))
    write_batch_and_run(
        redelivered_df.withColumn("row_idx", -redelivered_df.row_idx), job
    )
    assert_rows_equal(job.read(spark), expected)


def test_streaming_predictions_match_batch_predictions(spark, small_dir):
    streamed_df = survey.stream_score_stops(spark, small_dir)
    assert_rows_equal(
        streamed_df, tree_predict(spark, small_dir)[streamed_df.columns].collect()
    )


def batch_confusion_counts(spark, path):
    predictions = spark.read.parquet(path).filter(
        "truth IS NOT NULL AND predicted IS NOT NULL"
    )
    day = predictions.scored_at.cast("date")
    return (
        predictions.groupBy(day, "model", "role", "truth", "predicted")
        .count()
        .collect()
    )


@pytest.mark.parametrize("partition_by", [[], ["role"]])
def test_source_directory_is_read_incrementally_in_place(
    spark, tiny_dir, tmp_path, partition_by
):
    predictions = spark.read.parquet(f"{tiny_dir}/stop_predictions.parquet")
    source_dir = f"{tmp_path}/stop_predictions.parquet"
    output_dir = f"{tmp_path}/out"
    for batch_df, n_files in zip(predictions.randomSplit([1.0] * 3, seed=0), (1, 1, 2)):
        batch_df.repartition(n_files).write.mode("append").partitionBy(
            *partition_by
        ).parquet(source_dir)
        counts = stream_confusion_counts(spark, str(tmp_path), output_dir)
        assert_rows_equal(
            counts.drop("truth_share"), batch_confusion_counts(spark, source_dir)
        )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "checkpoint",
        "counts",
    }


def test_replaced_single_file_source_is_rejected(spark, tiny_dir, small_dir, tmp_path):
    stream_confusion_counts(spark, tiny_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was replaced"):
        stream_confusion_counts(spark, small_dir, str(tmp_path))


def test_upsert_table_reads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    upsert_table = UpsertTable(str(tmp_path), "k string, v int", ["k"])
    for batch_id, key in [(0, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "c"), (4, "b")]:
        upsert_table.upsert(table(spark, "k string, v int", (key, batch_id)), batch_id)
    assert_rows_equal(upsert_table.read(spark), [("a", 2), ("b", 4), ("c", 3)])
    assert not any(
        "era=0" in file or "era=1" in file
        for file in upsert_table.read(spark).inputFiles()
    )


def test_backfill_is_idempotent(spark, tiny_dir, tmp_path):
    expected = stream_confusion_counts(spark, tiny_dir, str(tmp_path)).collect()
    assert_rows_equal(stream_confusion_counts(spark, tiny_dir, str(tmp_path)), expected)
