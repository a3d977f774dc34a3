import random
import re

import pyarrow as pa
import pytest

from stopwise.llm import decontamination, queries, wu_manber
from stopwise.llm.words import ALPHANUMERIC, Words
from stopwise.sources.tables import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, settings

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(rows, items, window=13):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[words[start : start + width]] - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), 0 < len(words) <= 20 * len(hit_positions)


def search(spark, docs, items, **options):
    benchmark = from_rows(spark, items, "item_id long, text string")
    return decontamination.find_contamination(docs, benchmark, **options)


@pytest.mark.parametrize(
    "sizes",
    [
        {"block_bytes": 1 << 20},
        {"block_bytes": 400},
        {"block_bytes": 50, "memory_bytes": 4000},
        {"block_bytes": 400, "memory_bytes": 0},
    ],
)
def test_hits_match_brute_force_with_any_number_of_blocks(spark, monkeypatch, sizes):
    monkeypatch.setattr(decontamination, "_WINDOWS_PER_PART", 9)
    rng = random.Random(1)

    def random_text(n):
        return "".join(
            rng.choice("aBcdéÉ7") + rng.choice([" ", ", ", "_\n"]) for _ in range(n)
        )

    items = [(n, random_text(rng.choice([3, 4, 7, 12, 13, 14, 60]))) for n in range(40)]
    items += [(100, items[5][1]), (101, "solo"), (102, "two words")]
    rows = [
        (
            n,
            random_text(rng.randint(0, 200))
            + rng.choice(items)[1][rng.randint(0, 3) :]
            + random_text(n % 3),
        )
        for n in range(200)
    ]
    result = search(spark, documents(spark, rows), items, **sizes)
    assert sorted_rows(result.select(COLUMNS).collect()) == sorted_rows(
        reference_contamination(rows, items)
    )


def test_exact_comparison_rejects_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        wu_manber, "_hash", lambda hashes, starts, length, salt: 0 * starts
    )
    block = wu_manber.PatternBlock.build(
        pa.array([*"123"]), pa.array(["a b c d", "d c b a", "c c"]), 4
    )
    matcher = wu_manber.WuManber(lambda _: block, 1, 10, 1 << 20)
    hit_mask, matches = matcher.search(
        Words.split(pa.array(["a c b d", "d c b a"]), ALPHANUMERIC)
    )
    assert hit_mask.tolist() == [False] * 4 + [True] * 4
    assert matches.to_pylist() == [{"row": 1, "item": "2"}]


def make_unrelated_items(n_items):
    return [
        (n, " ".join(f"i{n}w{position}" for position in range(30)))
        for n in range(n_items)
    ]


@pytest.mark.parametrize(
    "memory_bytes, n_confirming", [(1 << 20, 0), (4 * 18 * 8 * 10, 1)]
)
def test_blocks_are_loaded_per_worker_not_per_document(
    spark, monkeypatch, memory_bytes, n_confirming
):
    n_loads = spark.sparkContext.accumulator(0)
    read_block = decontamination._read_block

    def counting_read_block(folder, name):
        n_loads.add(1)
        return read_block(folder, name)

    monkeypatch.setattr(decontamination, "_read_block", counting_read_block)
    monkeypatch.setattr(decontamination, "_CHUNK_BYTES", 1)
    items = make_unrelated_items(40)
    rows = [(n, f"clean text {n} " * 9) for n in range(100)] + [(100, items[7][1])]
    result = search(
        spark,
        documents(spark, rows, 1),
        items,
        block_bytes=2000,
        memory_bytes=memory_bytes,
    )
    assert [row.doc_id for row in result.collect() if row.contaminated] == [100]
    assert n_loads.value == 4 + n_confirming


def test_scan_steps_do_not_scale_with_block_count(monkeypatch):
    words = Words.split(
        pa.array([" ".join(f"t{n}" for n in range(50_000))]), ALPHANUMERIC
    )
    blocks = [
        wu_manber.PatternBlock.build(pa.array(["1"]), pa.array([t]), 13)
        for _, t in make_unrelated_items(20)
    ]
    matchers = [
        wu_manber.WuManber(blocks.__getitem__, n, 300 * n, 1 << 20) for n in (2, 20)
    ]
    n_steps, original_hash = [], wu_manber._hash

    def counting_hash(hashes, starts, length, salt):
        n_steps[-1] += len(starts)
        return original_hash(hashes, starts, length, salt)

    monkeypatch.setattr(wu_manber, "_hash", counting_hash)
    for matcher in matchers:
        n_steps.append(0)
        matcher.search(words)
    assert n_steps[1] < 1.1 * n_steps[0] < len(words) / 8


def test_spans_use_code_point_offsets_and_do_not_cross_documents(spark):
    rows = [
        (1, "😀é: The Quick, brown fox!"),
        (2, "ends with the quick"),
        (3, "brown fox begins"),
    ]
    docs = from_rows(spark, rows, "doc_id long, text string").coalesce(1)
    result = search(spark, docs, [(9, "the quick brown fox")]).collect()
    assert [[row.text[start:end] for start, end in row.spans] for row in result] == [
        ["The Quick, brown fox"],
        [],
        [],
    ]


def test_handles_partitions_without_blocks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            search(spark, documents(spark, [(1, "a leak")]), [(1, "leak")])
            .first()
            .n_hit
            == 1
        )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = [(n, "leak" + " filler" * n) for n in (19, 20)]
    result = search(spark, documents(spark, rows), [(1, "leak")])
    assert dict(result.select("doc_id", "contaminated").collect()) == {
        19: True,
        20: False,
    }


EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, "no id"),
    (3, "ONE"),
    (3, "one"),
    (10, "long text " * 9),
]


@pytest.mark.parametrize(
    "rows, items",
    [(EDGE_CASE_ROWS, EDGE_CASE_ITEMS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_ITEMS)],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, rows, items):
    result = search(spark, with_conflicting_columns(documents(spark, rows)), items)
    assert sorted_rows(result.select(COLUMNS).collect()) == sorted_rows(
        reference_contamination(rows, items)
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, queries.benchmark_overlap, small_dir)
