"""Test each operator on a synthetic 20 MB text that exceeds all chunk sizes. The content to detect is at the end."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopwise.llm import (
    bpe,
    conversations,
    decontamination,
    exact_dedup,
    language_model,
    lexical_search,
    licences,
    ngram_join,
    pii,
    sharding,
    token_files,
)
from stopwise.sources.tables import from_rows
from tests.llm.support import documents

N_LINES, N_PER_LINE = 20_000, 80
TEXT_SUFFIX = "grobnak writes to ada@example.org\nLicensed under MIT"
N_WORDS = N_LINES * N_PER_LINE + len(TEXT_SUFFIX.split())


@pytest.fixture(scope="module")
def text():
    rng = np.random.default_rng(0)
    vocabulary = (
        rng.integers(97, 123, (5000, 12), np.uint8).view("S12").ravel().astype(str)
    )
    lines = rng.choice(vocabulary, (N_LINES, N_PER_LINE)).tolist()
    return "\n".join([*map(" ".join, lines), TEXT_SUFFIX])


@pytest.fixture(scope="module")
def docs(spark, text, tmp_path_factory):
    assert len(text) > 20_000_000
    path = f"{tmp_path_factory.mktemp('long')}/documents.parquet"
    documents(spark, [(1, text), (2, "a short text")], 1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def with_near_copy(docs):
    return docs.union(
        docs.filter("doc_id = 1").selectExpr("3", "concat(text, '\nmore')")
    )


def select_from_long_doc(df, *expressions):
    [row] = df.filter("doc_id = 1").selectExpr(*expressions).collect()
    return tuple(row)


def test_token_files_match_encoding_stage(spark, docs, tmp_path):
    token_files.write_tokens(docs, str(tmp_path), 2)
    stored = token_files.read_tokens(spark, str(tmp_path))
    stored = bpe.decode(
        stored.withColumn("ids", F.expr("slice(ids, 1, size(ids) - 1)"))
    )
    encoded = corpus_pipeline.encode_tokens(spark, docs, "")
    assert select_from_long_doc(
        encoded, "xxhash64(ids)", "decodes_to_text", f"'{TEXT_SUFFIX}'"
    ) == select_from_long_doc(
        stored, "xxhash64(ids)", "true", f"right(decoded, {len(TEXT_SUFFIX)})"
    )


def test_toxicity_stage(spark, docs, tmp_path):
    rows = [
        (n, f"w{n} w{n % 7} {'x' if n % 4 else 'grobnak'} w{n % 9} w{n + 1}")
        for n in range(200)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = from_rows(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).select(
        "doc_id"
    ).collect() == [(2,)]


def test_sharding(docs, text):
    assert select_from_long_doc(
        sharding.assign_shards(docs, 4), "size", "length(text)"
    ) == (len(text) + 16, len(text))


def test_decontamination_operator_and_stage(spark, docs, tmp_path):
    benchmark = from_rows(spark, [(7, TEXT_SUFFIX)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = decontamination.find_contamination(docs, benchmark)
    assert select_from_long_doc(result, "n_words", "n_hit", "item_ids") == (
        N_WORDS + 2,
        9,
        ["7"],
    )
    assert corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).count() == 2


def test_pii_masking(docs, text):
    result = pii.sanitise(docs, window=1)
    expected_suffix = "writes [REMOVED] [EMAIL]\n[REMOVED] under MIT"
    start, masked = select_from_long_doc(
        result, "spans[1].start", f"right(sanitised, {len(expected_suffix)})"
    )
    assert (start, masked) == (text.index("ada@"), expected_suffix)


def test_exact_dedup(with_near_copy, text):
    result = exact_dedup.find_exact_duplicates(
        with_near_copy.union(with_near_copy.selectExpr("doc_id + 10", "text"))
    )
    digest = hashlib.sha256(text.encode()).hexdigest()
    assert select_from_long_doc(result, "keep_id", "group_size", "text_sha256") == (
        11,
        2,
        digest,
    )


def test_line_dedup_stage(spark, with_near_copy, text):
    deduplicated = corpus_pipeline.drop_repeated_lines(spark, with_near_copy, "")
    assert dict(deduplicated.select("doc_id", F.length("text")).collect()) == {
        1: len(text),
        2: 12,
        3: 4,
    }


def test_licence_detection(docs):
    assert select_from_long_doc(
        licences.scan_licences(docs), "licence", "licences"
    ) == (None, ["MIT"])


def test_near_dedup_operator_and_stage(spark, with_near_copy):
    result = ngram_join.cluster_documents(with_near_copy).filter("doc_id = 3").collect()
    assert result == [(3, N_WORDS - 3, 1)]
    deduplicated = corpus_pipeline.drop_near_copies(spark, with_near_copy, "")
    assert sorted(deduplicated.select("doc_id").collect()) == [(1,), (2,)]


def test_language_model_scores(docs):
    scored = language_model.score(docs, language_model.fit(docs))
    n_tokens, n_known, base_score, score = select_from_long_doc(
        scored, "n_tokens", "n_known", "base_score", "score"
    )
    assert n_tokens == n_known == N_WORDS + 1
    assert (
        base_score / n_tokens == pytest.approx(-math.log10(5000), abs=0.01)
        and base_score < score < 0
    )


def test_ranked_search(spark, docs):
    query_df = from_rows(spark, [(1, "grobnak")], "item_id long, text string")
    result = lexical_search.search(lexical_search.build_index(docs), query_df)
    assert [row.doc_id for row in result.collect()] == [1]


def test_conversation_repair(docs, text):
    turns = docs.selectExpr(
        "0L AS conv_id", "doc_id AS turn", "'user' AS role", "text || '.' AS text"
    )
    [result] = conversations.report(conversations.compute_edit_script(turns)).collect()
    digest = hashlib.sha256(
        f"user:{text}.\nassistant:a short text.".encode()
    ).hexdigest()
    assert (result.audit, result.cost, result.repaired_sha256) == ("KR", 3, digest)
