from stopwise.operators import profile
from tests.support import assert_rows_equal


def test_missing_counts_aggregates_before_unpivoting(spark):
    missing_exprs = ["double('nan')", "string(NULL)", "NULL"]
    column_exprs = [
        f"IF(id < {i}, {missing_exprs[i % 3]}, {'string(id)' if i % 3 == 1 else 'id'}) c{i}"
        for i in range(25)
    ]
    counts_df = profile.missing_counts(
        spark.range(30).selectExpr(*column_exprs), counted="c0 < 20"
    )
    assert_rows_equal(counts_df, [(f"c{i}", 10, 20, min(i, 20)) for i in range(25)])
    plan = counts_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
