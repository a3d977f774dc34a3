import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.llm import exact_dedup, queries
from stopwise.llm.exact_dedup import Directory
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

ROWS = [
    (n, "a third of all rows" if n % 3 == 0 else f"text {n % 700}") for n in range(3000)
]


def reference_dedup(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(keep_id), digest


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory().split(np.array([9, 9, 1, 1, 2, 2, 2, 2]), capacity=10)
    assert directory.depths == (3, 3, 2, 1)
    assert directory.slots().tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


@pytest.mark.parametrize("key_bits", [64, 7, 1])
def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, key_bits):
    index = exact_dedup.insert(documents(spark, ROWS), str(tmp_path), key_bits=key_bits)
    assert sorted_rows(index.documents().collect()) == sorted_rows(
        reference_dedup(ROWS)
    )
    assert (index.entries.agg(F.max("link")).first()[0] > 0) == (key_bits < 64)


def test_buckets_are_key_ranges_and_hot_key_is_spread_across_partitions(
    spark, tmp_path
):
    index = exact_dedup.insert(documents(spark, ROWS), str(tmp_path), bucket_bytes=6000)
    slots = index.directory.slots()
    rows_per_owner = Counter()
    for entry in index.entries.collect():
        rows_per_owner[entry.owner] += entry.group_size
        if entry.owner < len(index.directory.depths):
            assert (
                slots[entry.key % 2**64 >> (64 - index.directory.depth)] == entry.owner
            )
    assert max(rows_per_owner.values()) < len(ROWS) / 8


def test_incremental_insert_grows_index(spark, tmp_path):
    initial_index = exact_dedup.insert(
        documents(spark, ROWS[:300]), str(tmp_path), bucket_bytes=4000
    )
    updated_index = exact_dedup.insert(
        documents(spark, ROWS[300:]), str(tmp_path), bucket_bytes=4000
    )
    assert len(updated_index.directory.depths) > len(initial_index.directory.depths)
    assert sorted_rows(updated_index.documents().collect()) == sorted_rows(
        reference_dedup(ROWS)
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (8, "One"), (9, "one "), (10, "one\x00")], []]
)
def test_handles_edge_case_rows(spark, rows):
    result = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert sorted_rows(result.collect()) == sorted_rows(reference_dedup(rows))


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, queries.exact_copies, small_dir)
