import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stopwise.llm import queries, sharding
from stopwise.sources.tables import read_published
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

DUPLICATE_TEXT = "copy " * 20


def make_corpus(n_rows):
    """Build a skewed corpus in which a third of the rows have the same text."""
    rng = random.Random(3)
    return [
        (i - 50, DUPLICATE_TEXT if i % 3 == 0 else f"é{i}" * rng.randint(0, 30))
        for i in range(n_rows)
    ]


def assert_contiguous_slots(rows):
    for _, shard_rows in itertools.groupby(
        sorted(rows, key=lambda r: r.shard), lambda r: r.shard
    ):
        slots = sorted(row.slot for row in shard_rows)
        assert slots == list(range(len(slots)))


def assert_balanced(rows, n_shards, tolerance=0.002):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    target_size = shard_sizes.total() / n_shards
    max_deviation = max(tolerance * target_size, *(row.size for row in rows))
    assert all(
        abs(shard_sizes[shard] - target_size) <= max_deviation
        for shard in range(n_shards)
    )


@pytest.mark.parametrize("bytes_per_task", [1 << 30, 5000])
def test_shards_are_balanced_despite_skew(spark, bytes_per_task):
    sharded = sharding.assign_shards(
        documents(spark, make_corpus(3000)), 7, None, 0.002, bytes_per_task
    )
    rows = sharded.collect()
    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
        make_corpus(3000)
    )
    assert_contiguous_slots(rows)
    assert_balanced(rows, 7)
    assert len({row.shard for row in rows if row.text == DUPLICATE_TEXT}) > 1


def test_zero_tolerance_gives_optimal_shard_boundaries(spark):
    rows = make_corpus(400)
    result = sharding.assign_shards(
        documents(spark, rows), 5, F.col("doc_id"), tolerance=0
    )
    result = result.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]

    offsets = list(itertools.accumulate(len(text.encode()) + 16 for _, text in rows))
    for shard in range(1, 5):
        target, boundary = offsets[-1] * shard / 5, sum(
            r.size for r in result if r.shard < shard
        )
        assert abs(boundary - target) == pytest.approx(
            min(abs(offset - target) for offset in offsets)
        )


def test_written_shards_preserve_string_key_order(spark, tmp_path):
    sharded = sharding.assign_shards(
        documents(spark, make_corpus(200), 5), 4, F.col("text")
    )
    sharding.write_shards(sharded, str(tmp_path))
    stored = read_published(spark, str(tmp_path)).orderBy("shard", "slot").collect()
    assert [(r.text, r.doc_id) for r in stored] == sorted(
        (t, i) for i, t in make_corpus(200)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, "tie")] * 9, []])
def test_assigns_slots_to_all_edge_case_rows(spark, rows):
    result = sharding.assign_shards(
        with_conflicting_columns(documents(spark, rows)), 4
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.size, r.key, r["a.b"]) for r in result
    ) == sorted_rows(
        (doc_id, len((text or "").encode()) + 16, "extra", "extra")
        for doc_id, text in rows
    )
    assert_contiguous_slots(result)


def test_job_uses_single_shuffle_and_no_python_udfs(spark, small_dir):
    sharded = queries.balanced_shards(spark, small_dir)
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_no_python_udfs(sharded)
    rows = sharded.collect()
    assert_contiguous_slots(rows)
    assert_balanced(rows, 40)
