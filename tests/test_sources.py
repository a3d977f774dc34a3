import logging
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType
from stopwise.sources import csv, workspace
from stopwise.sources.tables import publish, read_published, read_table
from tests.support import INF, NAN, assert_rows_equal, column, table

# Synthetic CSV lines; those in MALFORMED_LINES are intentionally invalid.
VALID_LINES = {
    "a,1.5,2": ("a", 1.5, 2),
    '"x, ""y""",-.5e1,"+3"': ('x, "y"', -5.0, 3),
    ' b\\ ,NA,""': (" b\\ ", None, None),
    'in"side,5.,N/A': ('in"side', 5.0, None),
    '"NA",,': (None, None, None),
    '"back\\",1,1': ("back\\", 1.0, 1),
    "na,0,-2147483648": ("na", 0.0, -(2**31)),
    '"' + '長""' * 20_000 + '",1,1': ('長"' * 20_000, 1.0, 1),
}
MALFORMED_LINES = {
    '"open,1,2': "broken quoting",
    '"a"b,1,2': "broken quoting",
    'a,1,2,"': "broken quoting",
    "a,1": "wrong number of fields",
    "a,1,2,": "wrong number of fields",
    " ": "wrong number of fields",
    "a, 1,2": "bad x",
    "a,NaN,2": "bad x",
    "a,1e999,2": "bad x",
    "a,1d,2": "bad x",
    "a,1,2.0": "bad n",
    "a,1,2147483648": "bad n",
}


def test_ingest_skips_quarantines_or_accepts_every_line(spark, tmp_path, caplog):
    schema = StructType.fromDDL("t string, x double, n int")
    output_dir = str(tmp_path / "out")
    csv_path = tmp_path / "stops.csv"
    csv_path.write_bytes(
        "\r\n".join(["t,x,n", *VALID_LINES, "", *MALFORMED_LINES, "t,x,n"]).encode()
    )
    for _ in range(2):
        with caplog.at_level(logging.INFO, "stopwise"):
            assert_rows_equal(
                csv.ingest_delivery(spark, str(csv_path), schema, output_dir),
                VALID_LINES.values(),
            )
    published_df = read_published(spark, f"{output_dir}/delivery")
    assert_rows_equal(
        published_df.filter("status = 'accepted'").select("record.*"),
        VALID_LINES.values(),
    )
    assert_rows_equal(
        published_df.filter("status = 'quarantine'")["file_name", "line", "problem"],
        [("stops.csv", *pair) for pair in MALFORMED_LINES.items()],
    )
    assert "Of 23 lines, 3 were skipped, 12 rejected and 8 accepted" in caplog.text


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="CSV delivery not found"):
        csv.read_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="table survey_stops not found"):
        read_table(spark, str(tmp_path), "survey_stops")


def test_types_are_inferred_from_well_formed_records(spark):
    lines = column(
        spark, "line string", ["a,b,c,d", "1,1,1,NA", '"-2",1e3, 1,', "words,only"]
    )
    assert_rows_equal(
        csv.infer_types(lines, "abcd"),
        [
            ("a", 1, 0, 2, 0, 0, "integer"),
            ("b", 2, 0, 1, 1, 0, "double"),
            ("c", 3, 0, 1, 0, 1, "string"),
            ("d", 4, 2, 0, 0, 0, "empty"),
        ],
    )


@pytest.mark.parametrize("declared", [True, False])
def test_csv_export_round_trips(spark, tmp_path, declared):
    texts = [" padded ", 'say "hi", \\', "two\nlines", "two\r\nlines", "#1 😀", None]
    rows = list(
        zip(texts, [0.1, NAN, -INF, 1e-300, None, 1.0], [1, None, -5, 2**60, 0, 0])
    )
    df = table(spark, "`a.b` string, x double, n long", *rows)
    loaded_df = csv.read_csv(
        spark, csv.publish_csv(df, str(tmp_path)), df.schema if declared else None
    )
    assert loaded_df.dtypes == df.dtypes
    assert_rows_equal(loaded_df, rows)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), workspace.new_version(
        spark, str(tmp_path)
    ) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert read_published(spark, str(tmp_path)).count() == 3
    publish(spark.range(7), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 7


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with workspace.scratch_folder(spark, "test") as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert workspace.exists(spark, folder)
    assert not workspace.exists(spark, folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_csv_splits_single_partition_into_size_limited_files(spark, tmp_path):
    df = spark.range(0, 25, 1, 1).selectExpr("id", "'two\\nlines' AS note")
    csv.write_csv(df, f"{tmp_path}/out", fields_per_file=20)
    loaded_df = csv.read_export(spark, f"{tmp_path}/out")
    assert len(loaded_df.inputFiles()) == 3
    assert_rows_equal(loaded_df, df.collect())
