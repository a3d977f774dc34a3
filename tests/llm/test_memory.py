import pyarrow as pa

from stopwise.llm import frames, memory
from tests.support import settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_scratch_tables_limit_arrow_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"n": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    texts = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 50000) AS text"
    )
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        with frames.scratch_tables(spark, "test") as materialise:
            batch_sizes = [
                row.n
                for row in materialise(
                    texts.mapInArrow(measure_batches, "n long")
                ).collect()
            ]
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64m"
    assert (
        sum(batch_sizes) == 10_000_000
        and max(batch_sizes) <= memory.BATCH_BYTES + 50_000
    )


def test_preserves_existing_lower_batch_size_limit(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1k"}):
        memory.limit_arrow_batch_size(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1k"
