from stopwise.sources import csv
from tests.support import INF, NAN, table


def test_read_export_applies_schema_without_casts(spark, tmp_path):
    strings = ["", "NA", None, ' a "b",\nc ', "N/A", " "]
    doubles = [NAN, INF, -INF, -0.0, None, 1e-300]
    other_fields = [(None, None, None), (-7, 2**63 - 1, True), (0, -1, False)] * 2
    schema = "text string, x double, small int, large long, flag boolean"
    df = table(
        spark,
        schema,
        *((text, x, *rest) for text, x, rest in zip(strings, doubles, other_fields))
    )
    export_dir = csv.publish_csv(df, str(tmp_path))
    actual_df = csv.read_export(spark, export_dir, df.schema)
    cast_df = csv._apply_schema(
        csv._read_raw_fields(spark, export_dir, df.schema, True),
        df.schema,
        csv.EXPORT_NULL_TOKENS,
    )
    assert actual_df.schema == cast_df.schema and sorted(
        map(str, actual_df.collect())
    ) == sorted(map(str, cast_df.collect()))
    assert "cast(" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
