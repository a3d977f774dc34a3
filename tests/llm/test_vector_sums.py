import numpy as np
import pytest

from stopwise.llm import vector_sums

VECTOR_LENGTH = 3 * vector_sums.PART_LENGTH + 5


def make_count_fn(length):
    def count(batches):
        counts = np.zeros(length, np.float32)
        for batch in batches:
            np.add.at(counts, batch["place"].to_numpy(), 1)
        return counts

    return count


@pytest.mark.parametrize(
    "places", [[], [0, 0, 7, VECTOR_LENGTH - 1] * 30, list(range(0, VECTOR_LENGTH, 11))]
)
def test_total_sums_across_all_partitions(spark, places):
    df = spark.createDataFrame(
        [(index,) for index in places], "place long"
    ).repartition(5)
    result = vector_sums.total(
        df, make_count_fn(VECTOR_LENGTH), VECTOR_LENGTH, np.float32
    )
    assert np.array_equal(
        result, np.bincount(np.array(places, int), minlength=VECTOR_LENGTH)
    )


def test_finalizer_runs_on_fully_aggregated_parts(spark):
    df = spark.range(0, 900, 1, 6).selectExpr("id % 3 AS place")
    result = vector_sums.total(
        df,
        make_count_fn(VECTOR_LENGTH),
        VECTOR_LENGTH,
        np.float32,
        lambda counts: counts == 300,
    )
    assert result.dtype == bool and np.flatnonzero(result).tolist() == [0, 1, 2]
