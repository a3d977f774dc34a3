"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on token-level labels. When only document-level labels are available,
``label_tokens`` infers token labels from them (weak supervision).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm import crf, frames, ragged, words
from stopwise.llm.words import ALPHANUMERIC, Words
from stopwise.operators.joins import lookup
from stopwise.sources.workspace import checkpoint

# A document's log-odds are a bias plus a weighted sum of its top three marginals, so length alone
# cannot raise them. With the defaults, one high-confidence toxic word classifies it as toxic.
DEFAULT_SCORE_WEIGHTS = (-5.0, 10.0, 5.0, 5.0)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_MIN_DOCUMENTS = 3
_MAX_VOTES_PER_WORD = 3


class Model(NamedTuple):
    """CRF weights and the coefficients that combine its marginals into a document score."""

    weights: np.ndarray
    combination: tuple[float, ...] = DEFAULT_SCORE_WEIGHTS


def fit(docs: DataFrame, labels: DataFrame, max_per_class: int = 2000) -> Model:
    """Train a model on documents and their ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Uses the full texts of up to ``max_per_class`` labeled ids per class, sampled by a hash of the
    id. Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, and
    rows are deduplicated. A model trained without toxic examples predicts nothing as toxic.
    """
    labels_df = labels.select(
        frames.doc_id(), F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_df, clean_df = (
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    sample_df = docs.select(frames.doc_id(), "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    sample_df = checkpoint(sample_df.groupBy("text").agg(F.max("toxic").alias("toxic")))
    weights = crf.fit(label_tokens(sample_df))
    tagged_table = _tag_spans(sample_df, weights).select("score", "toxic").toArrow()
    top_marginals = tagged_table["score"].combine_chunks().flatten().to_numpy()
    return Model(
        weights, _fit_score_weights(top_marginals, tagged_table["toxic"].to_numpy())
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and toxic ``spans``.

    The score combines the top three forward-backward marginals of the full text. Spans are runs of
    words with a marginal of at least 0.5, as code point offsets. Null texts and texts without words
    score 0. Only the text is read, so null ids and duplicate rows are allowed. Existing columns with
    the output names are overwritten. A very long text is tagged in one pass, using about 50 times
    its byte size in memory.
    """
    (bias, *coefs), top_marginals = model.combination, F.col("score")
    log_odds = bias + sum(coef * top_marginals[i] for i, coef in enumerate(coefs))
    probability = F.when(top_marginals[0] > 0, 1 / (1 + F.exp(-log_odds))).otherwise(
        0.0
    )
    scored_df = _tag_spans(docs, model.weights).withColumn("score", probability)
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _tag_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``spans`` and an intermediate ``score`` column holding the top marginals."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(f"score array<double>, spans {words.SPANS_TYPE}")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(_split, words.text_chunks(batches)):
            marginals = crf.Lattice(tokens, broadcast_weights.value).marginals()
            fields = [
                _top_marginals(marginals, tokens.offsets),
                tokens.spans(marginals >= 0.5),
            ]
            yield pa.StructArray.from_arrays(fields, ["score", "spans"])

    return frames.with_fields(docs, tag("text"), ["score", "spans"])


def _fit_score_weights(
    top_marginals: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression that predicts document labels from their top marginals."""
    x = np.insert(
        top_marginals.reshape(-1, len(DEFAULT_SCORE_WEIGHTS) - 1), 0, 1.0, axis=1
    )

    def compute_loss_and_derivatives(
        coefs: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = x @ coefs
        probs = 1 / (1 + np.exp(-log_odds))
        loss = np.logaddexp(0, log_odds) - labels * log_odds
        return loss.sum(), (probs - labels) @ x, (probs * (1 - probs)) @ (x * x)

    bias, *coefs = crf.minimise(
        compute_loss_and_derivatives, np.array(DEFAULT_SCORE_WEIGHTS), 0.1, 200
    ).tolist()
    # Cap the bias so that a text with no likely toxic word is never toxic, whatever the class balance.
    return (min(bias, -1.0), *coefs)


def label_tokens(
    labeled_df: DataFrame, precision: float = 0.75, odds_ratio: float = 9
) -> DataFrame:
    """Convert rows of ``text`` and boolean ``toxic`` into rows of ``tokens`` and their ``tags``.

    A cue is a word or shared prefix that is significantly associated with toxic documents, occurs
    in them at least ``precision`` of the time, and has at least ``odds_ratio`` times the baseline
    odds. In toxic documents, words that match a cue are tagged, unless a longer prefix or the whole
    word fails the precision or odds threshold.
    """

    @F.arrow_udf("array<string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(_split, words.text_chunks(batches)):
            yield ragged.as_lists(tokens.offsets, tokens.strings().cast(pa.string()))

    with frames.scratch_tables(labeled_df.sparkSession, "token-labels") as materialize:
        row_hash = F.xxhash64("text", "toxic").alias("row")
        tokens_df = materialize(
            labeled_df.select(row_hash, "toxic", tokenize("text").alias("tokens"))
        )
        occurrences_df = tokens_df.select(
            "*", F.posexplode("tokens").alias("place", "word")
        )
        candidates_df = occurrences_df.filter("toxic").select("row", "word").distinct()
        lexicon_df = _find_offensive_words(
            materialize(_count_word_labels(occurrences_df)),
            precision,
            odds_ratio,
            materialize,
        )
        matches_df = (
            lookup(candidates_df, lexicon_df, "word", "semi")
            .groupBy("row")
            .agg(F.collect_list("word").alias("offending"))
        )
        tags = F.transform(
            "tokens",
            lambda word: F.coalesce(F.array_contains("offending", word), F.lit(False)),
        )
        return checkpoint(
            tokens_df.join(matches_df, "row", "left").select(
                "tokens", tags.alias("tags")
            )
        )


def _count_word_labels(occurrences_df: DataFrame) -> DataFrame:
    """Count each ``word`` in toxic (``hits``) and non-toxic (``misses``) documents."""
    # Near-duplicate documents would turn every rare word they contain into a cue, so deduplicate
    # occurrences first by the two preceding words and then by the two following words.
    left_context, right_context = (
        F.xxhash64(
            *(
                F.get("tokens", F.col("place") + direction * distance)
                for distance in (1, 2)
            )
        )
        for direction in (-1, 1)
    )
    return (
        occurrences_df.groupBy("word", "toxic", left_context.alias("before"))
        .agg(F.min(right_context).alias("after"), F.min("row").alias("row"))
        .groupBy("word", "toxic", "after")
        .agg(F.min("row").alias("row"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("hits"),
            F.count_if(~F.col("toxic")).alias("misses"),
            # Hash each toxic document to one bit; the popcount is a lower bound on the distinct count.
            F.expr("bit_or(if(toxic, shiftleft(1L, int(row & 63)), 0L))").alias(
                "documents"
            ),
        )
    )


def _find_offensive_words(
    word_counts_df: DataFrame,
    precision: float,
    odds_ratio: float,
    materialize: frames.Materializer,
) -> DataFrame:
    n_words, n_hits, n_misses = word_counts_df.agg(
        F.count("*"), F.sum("hits"), F.sum("misses")
    ).first()
    if not n_hits or not n_misses:
        return word_counts_df.select("word").limit(0)
    hits, misses = F.col("hits"), F.col("misses")
    total = hits + misses
    base_rate = n_hits / (n_hits + n_misses)

    # Cap each word's votes on its prefixes so that one frequent word cannot turn a prefix into a cue.
    whole_word = F.concat("word", F.lit(" "))
    prefixes = (F.substring("word", 1, length) for length in crf.PREFIX_BYTES)
    word_cues_df = word_counts_df.withColumn(
        "cue", F.explode(F.array_distinct(F.array(whole_word, *prefixes)))
    )
    votes = F.when(F.col("cue") == whole_word, total).otherwise(
        F.least(total, F.lit(_MAX_VOTES_PER_WORD))
    )
    cue_counts_df = word_cues_df.groupBy("cue").agg(
        F.sum(hits * votes / total).alias("hits"),
        F.sum(misses * votes / total).alias("misses"),
        F.bit_count(F.bit_or("documents")).alias("n_documents"),
    )

    # Likelihood-ratio test of each cue against the toxic base rate, corrected for multiple testing.
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (total * expected_rate)), F.lit(0.0))
        for count, expected_rate in ((hits, base_rate), (misses, 1 - base_rate))
    )
    is_precise = (hits >= precision * total) & (
        hits * n_misses >= odds_ratio * misses * n_hits
    )
    is_significant = (log_likelihood_ratio >= math.log(20 * n_words)) & (
        F.col("n_documents") >= _MIN_DOCUMENTS
    )
    cue_labels_df = materialize(
        cue_counts_df.filter((hits > 0) & (is_significant | ~is_precise)).select(
            "cue", is_precise.alias("sure")
        )
    )
    return (
        lookup(word_cues_df.filter(hits > 0), cue_labels_df, "cue", "inner")
        .groupBy("word")
        .agg(F.max_by("sure", F.length("cue")).alias("sure"))
        .filter("sure")
    )


def _split(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens. Normalization preserves code point offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return Words.split(normalized, ALPHANUMERIC)


def _top_marginals(marginals: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the largest marginals of each text in descending order, padded with zeros."""
    remaining = marginals.copy()
    text_idx = ragged.owners(np.diff(offsets))
    top_k = np.zeros((len(offsets) - 1, len(DEFAULT_SCORE_WEIGHTS) - 1))
    for column in top_k.T:
        column[:] = ragged.reduce_rows(np.maximum, remaining, offsets)
        max_idx = np.flatnonzero(remaining == column[text_idx])
        remaining[max_idx[ragged.is_run_start(text_idx[max_idx])]] = 0
    return ragged.as_lists(np.arange(len(offsets)) * top_k.shape[1], top_k.ravel())
