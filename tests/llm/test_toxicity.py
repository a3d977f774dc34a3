import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopwise.llm import crf, queries, toxicity
from stopwise.llm.words import Words
from stopwise.sources.tables import from_rows, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

# Made-up insults for the tests.
INSULTS = ["grobnak", "zurflé", "vexmot"]
SENTENCES = [
    ["a", "bb", "ccc", "a"],
    [],
    ["dddd"],
    ["bb", "longerthaneight", "a", "e", "ccc"],
]


def random_weights():
    return (
        np.random.default_rng(0).normal(0, 0.6, crf.N_WEIGHTS)
        + np.eye(1, crf.N_WEIGHTS)[0, ::-1]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        if doc_id % 6 == 0:
            words[rng.randrange(20)], words[rng.randrange(20, 40)] = rng.sample(
                INSULTS, 2
            )
        rows.append((doc_id + 100, " ".join(words + ["grove"] * (doc_id in (0, 1, 6)))))
        labels.append((doc_id + 100, int(doc_id % 6 == 0)))
    for doc_id in range(1000, 1040):
        rows.append((doc_id, f"w{doc_id} w1 w2 bystander w3 w4 w5 grobnak w6 w7"))
        labels.append((doc_id, 1))
    labels += [(None, 1), (1, 1), (2, 0), (4, 0), (4, 0), (5, None)]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return toxicity.fit(docs, from_rows(spark, labels, "doc_id long, toxic int"))


@pytest.mark.parametrize("lane", [1, 3, 64])
def test_forward_backward_matches_brute_force(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE_WORDS", lane)
    words = Words.from_lists(pa.array(SENTENCES))
    weights = random_weights()
    lattice = crf.Lattice(words, weights)

    tags = np.array(list(itertools.product([0, 1], repeat=len(words))))
    pairs = (tags[:, 1:] * tags[:, :-1])[:, lattice.follows[1:-1]]
    potentials = np.exp(
        tags @ lattice.scores + weights[crf.TRANSITION] * pairs.sum(axis=1)
    )
    assert lattice.log_partition() == pytest.approx(np.log(potentials.sum()))
    assert lattice.marginals() == pytest.approx(potentials @ tags / potentials.sum())
    assert lattice.pair_marginals() == pytest.approx(
        potentials @ pairs / potentials.sum()
    )


def test_scores_and_span_offsets_match_brute_force(spark):
    rng = random.Random(3)
    model = toxicity.Model(random_weights(), (-2.0, 1.5, 1.0, 0.5))
    words = ["a", "Bb", "ćĆc", "日本", "x9", "longerthaneight"]
    separators = [" ", ", ", " 😀", "—", "\n_"]
    texts = [
        "".join(rng.choice(separators) + rng.choice(words) for _ in range(n % 10 + 1))
        for n in range(60)
    ]
    result = toxicity.score(documents(spark, list(enumerate(texts))), model).collect()
    assert {row.predicted for row in result} == {0, 1}
    for row in result:
        matches = list(re.finditer(r"[^\W_]+", row.text))
        single_words = (
            Words.from_lists(pa.array([[match[0].lower()]])) for match in matches
        )
        scores = [
            model.weights[[*np.ravel(crf.features(word)), crf.BIAS]].sum()
            for word in single_words
        ]
        tags = np.array(list(itertools.product([0, 1], repeat=len(matches))))
        n_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        potentials = np.exp(tags @ scores + model.weights[crf.TRANSITION] * n_pairs)
        marginals = potentials @ tags / potentials.sum()

        log_odds = np.dot(
            model.combination, [1, *sorted(marginals, reverse=True), 0, 0][:4]
        )
        assert (row.score, row.predicted) == (
            pytest.approx(1 / (1 + np.exp(-log_odds))),
            log_odds >= 0,
        )
        runs = itertools.groupby(zip(matches, marginals), lambda pair: pair[1] >= 0.5)
        toxic_runs = [[match for match, _ in run] for is_toxic, run in runs if is_toxic]
        assert row.spans == [(run[0].start(), run[-1].end()) for run in toxic_runs]


def test_gradient_matches_finite_difference():
    words = Words.from_lists(pa.array(SENTENCES))
    weights = random_weights()
    tags = np.array([0, 1, 1, 1, 1, 0, 1, 0, 0, 1], bool)
    direction = np.random.default_rng(1).normal(size=crf.N_WEIGHTS)
    loss_plus, loss_minus = (
        crf.compute_derivatives(words, tags, weights + h * direction)[0]
        for h in (1e-6, -1e-6)
    )
    gradient = crf.compute_derivatives(words, tags, weights)[1 : 1 + crf.N_WEIGHTS]
    assert gradient @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-5
    )


def test_spans_locate_insults_at_any_position(spark, model):
    texts = [
        "😀 w1 “ZURFLÉ” w2 vexmot, grobnak.",
        "w1 w2 " * 40_000 + "grobnak",
        "w3 w4 " * 40_000,
    ]
    result = toxicity.score(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    assert [
        (r.predicted, [r.text[start:end] for start, end in r.spans])
        for r in result.collect()
    ] == [
        (1, ["ZURFLÉ", "vexmot, grobnak"]),
        (1, ["grobnak"]),
        (0, []),
    ]


@pytest.mark.parametrize("word", ["bystander", "grove"])
def test_near_duplicates_and_shared_prefixes_do_not_cause_false_positives(
    spark, model, word
):
    assert (
        toxicity.score(documents(spark, [(1, f"w2 {word} w3")]), model).first().score
        < 0.1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_scores_edge_case_rows(spark, model, rows):
    result = toxicity.score(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.predicted, r.spans, r.key) for r in result
    ) == sorted_rows((doc_id, 0, [], "extra") for doc_id, _ in rows)
    assert all(row.score == 0 for row in result if not (row.text or "").strip())


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "grobnak")])
    model = toxicity.fit(docs, from_rows(spark, [], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().predicted == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = read_table(spark, small_dir, "labels")
    flipped = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = (
        queries.toxic_spans(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(result.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
