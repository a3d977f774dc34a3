import math
import zlib
from collections import Counter

import numpy as np
import pytest

from stopwise.llm import language_model, log_bloom, queries
from stopwise.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    whitespace_tokenize,
    make_near_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]


class ReferenceLanguageModel:
    """Reference implementation of the n-gram model, backed by exact in-memory counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            gram
            for text in texts
            for token_grams in self.grams(text)
            for gram in token_grams
        )
        unigram_counts = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.n_tokens = sum(unigram_counts)
        self.n_outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    def grams(self, text):
        tokens = (None, *whitespace_tokenize(text), None)
        for stop in range(2, len(tokens) + 1):
            yield [tokens[stop - n : stop] for n in range(1, min(self.order, stop) + 1)]

    def rounded(self, gram):
        lower_bound = 2 ** self.counts[gram].bit_length() // 2
        return lower_bound and (3 * lower_bound - 1) / 2

    def scores(self, text):
        exact_counts, log_prob = [], 0.0
        for unigram, *higher_order_grams in self.grams(text):
            exact_counts.append(self.counts[unigram])
            p = min(1, (self.rounded(unigram) + 1) / self.n_outcomes)
            for gram in higher_order_grams:
                backoff_weight = 4 * max(self.rounded(gram[:-1]), 1) ** 0.75
                p = (self.rounded(gram) + backoff_weight * p) / (
                    self.rounded(gram[:-1]) + backoff_weight
                )
            log_prob += math.log10(p)
        base_score = sum(math.log10((n + 1) / self.n_outcomes) for n in exact_counts)
        return len(exact_counts), sum(n > 0 for n in exact_counts), base_score, log_prob


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    scale = log_bloom.LogScale(2)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    levels = scale.levels(rng.zipf(1.7, len(keys)))
    bits = log_bloom.build(keys, levels)
    bloom_filter = log_bloom.ShardedBloomFilter(bits, np.array([0, len(bits)]))
    assert (bloom_filter.levels(keys) >= levels).all()
    assert (
        max(
            (bloom_filter.levels(keys) > levels).mean(),
            (bloom_filter.levels(absent_keys) > 0).mean(),
        )
        < 0.007
    )
    assert scale.counts(scale.levels(np.arange(9))).tolist() == [0, 1, 2.5, 2.5] + [
        5.5
    ] * 4 + [11.5]


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(1, 1 << 20), (3, 2000), (2, 0)]
)
def test_scores_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 4000)
    monkeypatch.setattr(language_model, "PARCEL_BYTES", 1500)
    monkeypatch.setattr(language_model, "_MERGED_AT_ONCE", 50)
    rows = list(enumerate(make_near_duplicates(1, 200, (1, 9), (1, 12))))
    model = language_model.fit(
        documents(spark, rows[:300]), order, broadcast_bytes=broadcast_bytes
    )
    bits, _, has_rare = language_model._collect_common_filter(model)
    assert bits.nbytes <= max(
        broadcast_bytes, 8 * len(has_rare)
    ) and has_rare.any() == (order > 1)

    result = (
        language_model.score(documents(spark, rows), model)
        .toPandas()
        .sort_values("doc_id")
    )
    reference = ReferenceLanguageModel([text for _, text in rows[:300]], order)
    errors = abs(
        result[SCORE_COLUMNS].to_numpy() - [reference.scores(text) for _, text in rows]
    )
    assert errors[:, :3].max() < 1e-9
    assert (errors[:, 3] < 1e-9).mean() > 0.85 and errors[
        :, 3
    ].sum() < 0.005 * -result.score.sum()


@pytest.mark.parametrize(
    ("trained", "scored"),
    [(EDGE_CASE_ROWS, EDGE_CASE_ROWS), ([], EDGE_CASE_ROWS), (EDGE_CASE_ROWS, [])],
)
def test_handles_edge_case_rows_in_training_and_scoring(spark, trained, scored):
    model = language_model.fit(with_conflicting_columns(documents(spark, trained)))
    result = language_model.score(
        with_conflicting_columns(documents(spark, scored)), model
    )
    reference = ReferenceLanguageModel([text for _, text in trained], 2)
    columns = [
        "doc_id",
        "text",
        "row",
        "`a.b`",
        *SCORE_COLUMNS[:3],
        "score BETWEEN -1e9 AND 0",
    ]
    expected = [
        (*row, "extra", "extra", *reference.scores(row[1])[:3], True) for row in scored
    ]
    assert_rows_equal(result.selectExpr(*columns), expected)


def test_job_fits_on_train_split_and_beats_unigram_baseline_on_held_out_split(
    spark, small_dir
):
    texts = dict(read_table(spark, small_dir, "documents")["doc_id", "text"].collect())
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceLanguageModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 2
    )
    result = queries.text_likelihood(spark, small_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.n_tokens,
        )
        assert [row[name] for name in SCORE_COLUMNS[:3]] == pytest.approx(
            reference.scores(texts[row.doc_id])[:3]
        )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
