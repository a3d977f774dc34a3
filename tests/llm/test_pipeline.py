import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopwise.llm import bpe
from stopwise.sources.tables import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(500)}" for _ in range(n_words)]


def join_into_lines(words, per_line):
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, len(words), per_line)
    )


CLEAN_DOCS = [(n, join_into_lines(random_words(n, 60), 20)) for n in range(100, 220)]
# "grobnak" is a made-up word that stands in for a toxic term.
TOXIC_DOCS = [
    (n, " ".join([*random_words(n, 20), "grobnak", *random_words(-n - 9, 9)]))
    for n in range(300, 330)
]
BENCHMARK_ITEM = " ".join(random_words("item", 30))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    dirty_docs = [
        (400, CLEAN_DOCS[0][1]),
        (401, join_into_lines([*random_words(101, 60), "more"], 61)),
        (402, "A line of its own\n" + CLEAN_DOCS[2][1].split("\n")[0]),
        (403, f"Look: {BENCHMARK_ITEM}"),
        (404, "An unlabelled grobnak"),
    ]
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS]
    tables = {
        "documents": documents(spark, CLEAN_DOCS + TOXIC_DOCS + dirty_docs),
        "labels": from_rows(spark, labels, "doc_id long, toxic int"),
        "benchmark": from_rows(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    result = bpe.decode(corpus_pipeline.run(spark, data_dir)).collect()
    assert sorted((row.doc_id, row.decoded) for row in result) == [
        *CLEAN_DOCS,
        (402, "A line of its own"),
    ]
    assert all(row.decodes_to_text and row.n_tokens == len(row.ids) for row in result)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stages_preserve_edge_case_rows_and_schema(
    spark, data_dir, name, stage, rows
):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    filtered = stage(spark, docs, data_dir)
    assert filtered.dtypes == docs.dtypes
    assert sorted_rows(filtered.collect()) == sorted_rows(docs.collect())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_encodes_edge_case_rows(spark, data_dir, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    result = corpus_pipeline.encode_tokens(spark, docs, data_dir).collect()
    assert sorted_rows(
        (r.doc_id, r.n_tokens > 0, r.decodes_to_text) for r in result
    ) == sorted_rows((doc_id, bool(text), True) for doc_id, text in rows)


def test_line_dedup_updates_n_chars(spark, data_dir):
    docs = from_rows(
        spark, [(1, "é a\nb\né a", 9)], "doc_id long, text string, n_chars long"
    )
    assert corpus_pipeline.drop_repeated_lines(spark, docs, data_dir).first() == (
        1,
        "é a\nb",
        5,
    )
