import numpy as np
import pytest

from stopwise.models import passes


# Above 200 partitions Spark sorts each task's shuffle output instead of writing one file per partition.
@pytest.mark.parametrize("n_owners", [3, 201])
def test_shuffle_sends_each_key_to_one_partition_without_kryo(spark, n_owners):
    sums = spark.sparkContext.parallelize(
        [(n % 7, np.full(3, n)) for n in range(70)], 4
    )
    shuffled = passes.shuffle_by_key(sums, n_owners)
    shuffle_dependency = (
        shuffled._jrdd.rdd().dependencies().head().rdd().dependencies().head()
    )
    assert (
        shuffle_dependency.serializer().getClass().getSimpleName() == "JavaSerializer"
    )

    partitions = enumerate(shuffled.glom().collect())
    actual = [
        (values.tolist(), key, partition_id)
        for partition_id, pairs in partitions
        for key, values in pairs
    ]
    assert sorted(actual) == [([n] * 3, n % 7, n % 7 % n_owners) for n in range(70)]
