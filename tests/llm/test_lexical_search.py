import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import lexical_search, queries
from stopwise.sources.tables import from_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sorted_rows,
    make_near_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(rows, items, k):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)

    def term_score(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 75 + 25 * tf.total() * len(docs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))

    for item_id, query_terms in ((item_id, terms(text)) for item_id, text in items):
        scored = [
            (doc_id, sum(term_score(term, tf) for term in query_terms if term in tf))
            for doc_id, tf in docs
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )


def assert_ranking_matches_reference(docs, rows, items, k):
    query_df = with_conflicting_columns(
        from_rows(docs.sparkSession, items, "item_id string, text string")
    )
    result = lexical_search.search(lexical_search.build_index(docs), query_df, k)
    assert sorted_rows(result.collect()) == sorted_rows(
        reference_search(rows, items, k)
    )


@pytest.mark.parametrize(
    ("k", "slab_bytes", "block_bytes"), [(1, 1 << 20, 1 << 20), (5, 1500, 3000)]
)
def test_rankings_match_brute_force_with_many_ties_slabs_and_blocks(
    spark, monkeypatch, k, slab_bytes, block_bytes
):
    monkeypatch.setattr(lexical_search, "SLAB_BYTES", slab_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", block_bytes)
    texts = make_near_duplicates(1, 60, (1, 25), (1, 40), most_edits=1)
    rows = [(i * 7919 % 10007, f"{text} everywhere") for i, text in enumerate(texts)]
    query_texts = [
        *texts[:40],
        *make_near_duplicates(2, 60, (1, 1), (1, 9)),
        "everywhere",
        "w1 W1, w1 w399 unknown",
    ]
    assert_ranking_matches_reference(
        documents(spark, rows),
        rows,
        [(str(i), text) for i, text in enumerate(query_texts)],
        k,
    )


def test_common_terms_create_no_accumulators_after_rare_terms_set_top_k_threshold():
    texts = ["rare common"] * 3 + ["common filler"] * 500 + ["other words"] * 500
    postings = lexical_search._PostingLists.of(pa.array(texts))
    formula = lexical_search._ScoringFormula(len(texts), 2 * len(texts), 1.2, 0.25)
    searcher = lexical_search._SlabSearcher(postings, formula)
    doc_freqs = np.diff(postings.offsets).tolist()
    term_indices, weights = np.array(
        [(doc_freqs.index(freq), formula.weight(freq)) for freq in (3, 503)]
    ).T
    rows, scores = searcher.top(term_indices, weights, 2, 0)
    assert (rows.tolist(), searcher.n_accumulators) == ([0, 1], 3)
    assert scores.tolist() == [weights.sum() * (10**9 // 2200)] * 2


EDGE_CASE_ITEMS = [
    ("a", None),
    ("b", "?!"),
    (None, "ID one"),
    *[("c", "Long text, straße 😀")] * 2,
]


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_ROWS, EDGE_CASE_ITEMS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_ITEMS)],
)
def test_handles_edge_case_documents_and_queries(spark, monkeypatch, rows, items):
    monkeypatch.setattr(lexical_search, "SLAB_BYTES", 2)
    assert_ranking_matches_reference(
        with_conflicting_columns(documents(spark, rows)), rows, items, 20
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, queries.ranked_documents, small_dir)
