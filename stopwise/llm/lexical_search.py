"""Exact term-at-a-time BM25 search with accumulator pruning (after Moffat and Zobel 1996).

The corpus is indexed in size-bounded segments (slabs), so posting lists stay short and no text or
posting is shuffled. Within a slab, query terms are processed rarest first. New accumulators are
created only while the remaining terms could lift an unseen document to the k-th best partial score.
After that, existing candidates are updated exactly and pruned once they cannot reach the top k.

All scores are integers, so the ranking does not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm import frames, ragged, words
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

SLAB_BYTES = 8 << 20
# Target size of a block of queries that is broadcast and searched together.
QUERY_BLOCK_BYTES = 2 << 20
_BYTES_PER_HIT = 4
_HIT_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Index:
    """An inverted index stored in the shared folder, with one row per slab.

    ``n_documents`` counts the documents with at least one term, and ``n_terms`` all term occurrences.
    """

    slabs: DataFrame
    n_documents: int
    n_terms: int


@dataclass(frozen=True, eq=False)
class _PostingLists:
    """Posting lists. ``terms[t]`` occurs in the texts ``rows[offsets[t]:offsets[t + 1]]``, ascending."""

    terms: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _PostingLists:
        tokens = words.Words.split(texts, words.ALPHANUMERIC)
        encoded = pa.array(tokens.hashes()).dictionary_encode()
        lengths = np.diff(tokens.offsets)
        terms = encoded.dictionary.to_numpy()
        term_row_keys = terms.argsort().argsort()[
            encoded.indices.to_numpy()
        ] << 32 | ragged.owners(lengths)
        term_row_keys.sort()
        run_offsets = ragged.run_offsets(term_row_keys)
        term_row_keys = term_row_keys[run_offsets[:-1]]
        offsets = ragged.run_offsets(term_row_keys >> 32)
        rows = term_row_keys & 0xFFFFFFFF
        return cls(np.sort(terms), offsets, rows, np.diff(run_offsets), lengths)


_POSTING_FIELDS = [field.name for field in fields(_PostingLists)]


def build_index(docs: DataFrame) -> Index:
    """Build an inverted index over the full text of every document.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased, and are
    identified by a 64-bit hash. A null or empty text has no terms and never matches. Every row is a
    document, even if its id is null or duplicated; other columns are ignored. A text larger than a
    slab gets a slab of its own and needs about twenty times its size in memory.
    """

    def build_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab_slice in words.text_slices(batch["text"], SLAB_BYTES):
                slab = batch[slab_slice].sort_by("doc_id")
                postings, doc_ids = _PostingLists.of(slab["text"]), ragged.as_lists(
                    [0, len(slab)], slab["doc_id"]
                )
                totals = {
                    "n_documents": [(postings.lengths > 0).sum()],
                    "n_terms": [postings.lengths.sum()],
                }
                blobs = {
                    name: [ragged.to_bytes(getattr(postings, name))]
                    for name in _POSTING_FIELDS
                }
                yield pa.record_batch({"doc_ids": doc_ids} | totals | blobs)

    blob_schema = ", ".join(f"{name} binary" for name in _POSTING_FIELDS)
    schema = f"doc_ids array<long>, n_documents long, n_terms long, {blob_schema}"
    slabs = docs.select(frames.doc_id(), "text").mapInArrow(build_slabs, schema)
    slabs = frames.store_blobs(
        slabs, workspace.new_folder_path(docs.sparkSession, "search-index")
    )
    totals = slabs.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
    )
    return Index(slabs, *totals.first())


def search(
    index: Index, queries: DataFrame, k: int = 20, k1: float = 1.2, b: float = 0.25
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top k hits for each ``item_id`` and ``text`` row.

    ``k1`` is rounded to tenths and ``b`` to hundredths. With N documents, L terms in the corpus and
    n terms in a document:

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        norm   = 100 - 100b + 100b * n * N div L
        score  = sum, over the query's terms including repeats, of
                 weight * (1000000000 * tf div (1000 * tf + 10k1 * norm))

    Only positive scores are returned. Ties are broken by ascending id, nulls last. A query without
    terms has no hits, nor does any query against an empty index. Every row is a separate query, even
    if its id is null or duplicated. Queries are processed in blocks, so their number is not limited.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "search needs k of at least 1, k1 of at least 0, and b from 0 to 1"
        )
    spark = queries.sparkSession
    formula = _ScoringFormula(index.n_documents, index.n_terms, k1, b)
    output_path = workspace.new_folder_path(spark, "search")
    query_bytes = F.octet_length(frames.text_or_empty()) + k * _BYTES_PER_HIT
    keyed_queries = workspace.checkpoint(
        queries.select(
            F.monotonically_increasing_id().alias("query"), "item_id", "text"
        )
    )
    n_blocks = math.ceil(
        (keyed_queries.agg(F.sum(query_bytes)).first()[0] or 1) / QUERY_BLOCK_BYTES
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    for block in range(n_blocks):
        block_queries = keyed_queries.filter(
            F.pmod(F.hash("query"), n_blocks) == block
        ).select("query", "text")
        hits = _search_block(index, block_queries.toArrow(), formula, k)
        ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        ranked.write.mode("append").parquet(output_path)
    results = spark.read.schema(ranked.schema).parquet(output_path)
    return results.join(keyed_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


@dataclass(frozen=True)
class _ScoringFormula:
    n_documents: int
    n_terms: int
    k1: float
    b: float

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_documents + 2) / (2 * df + 1)))

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Compute length norms using Python integers, as the product can overflow int64 in a large corpus."""
        b_percent = round(100 * self.b)
        relative_lengths = (
            lengths.astype(object)
            * (b_percent * self.n_documents)
            // max(1, self.n_terms)
        )
        return round(10 * self.k1) * (
            100 - b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def saturation(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return counts * np.int64(10**9) // (counts * np.int64(1000) + norms)


def _find_term_indices(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` term in the sorted ``terms``, or -1 if it is absent."""
    indices = terms.searchsorted(wanted)
    return np.where(terms.searchsorted(wanted, "right") > indices, indices, -1)


def _document_frequencies(index: Index, terms: np.ndarray) -> np.ndarray:
    broadcast_terms = index.slabs.sparkSession.sparkContext.broadcast(terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(broadcast_terms.value), np.int64)
        for slab_terms, offsets in (
            slab for batch in batches for slab in zip(*batch.columns)
        ):
            list_sizes = np.append(
                np.diff(ragged.from_bytes(offsets)).astype(np.int64), 0
            )
            df += list_sizes[
                _find_term_indices(ragged.from_bytes(slab_terms), broadcast_terms.value)
            ]
        yield pa.record_batch({"term": np.flatnonzero(df), "df": df[df > 0]})

    partial_counts = index.slabs.select("terms", "offsets").mapInArrow(
        count_partition, "term long, df long"
    )
    term_ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum("df").toArrow()
    )
    df = np.zeros(len(terms), np.int64)
    df[term_ids] = totals
    return df


def _search_block(
    index: Index, block: pa.Table, formula: _ScoringFormula, k: int
) -> DataFrame:
    """Return candidate hits that are guaranteed to include each query's top k."""
    if not len(block):
        return from_rows(index.slabs.sparkSession, [], _HIT_SCHEMA)
    query_postings = _PostingLists.of(block["text"].combine_chunks())
    df = _document_frequencies(index, query_postings.terms)
    term_ids = ragged.owners(np.diff(query_postings.offsets))
    weights = (
        np.array([formula.weight(n) for n in df.tolist()], np.int64)[term_ids]
        * query_postings.counts
    )
    order = np.lexsort([df[term_ids], query_postings.rows])
    order = order[weights[order] > 0]
    query_offsets = query_postings.rows[order].searchsorted(np.arange(len(block) + 1))
    plans = (
        block["query"].to_numpy(),
        query_postings.terms,
        term_ids[order],
        weights[order],
        query_offsets,
    )
    broadcast_plans = index.slabs.sparkSession.sparkContext.broadcast(plans)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, terms, term_ids, weights, query_offsets = broadcast_plans.value
        # Each query's top k scores so far in this task; the lowest is the threshold for later slabs.
        top_scores = np.zeros((len(query_ids), k), np.int64)
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            postings = _PostingLists(
                *(ragged.from_bytes(batch[name][i]) for name in _POSTING_FIELDS)
            )
            searcher, indices, hits = (
                _SlabSearcher(postings, formula),
                _find_term_indices(postings.terms, terms)[term_ids],
                [],
            )
            for query, span in enumerate(map(slice, query_offsets, query_offsets[1:])):
                in_slab = indices[span] >= 0
                hits.append(
                    searcher.top(
                        indices[span][in_slab],
                        weights[span][in_slab],
                        k,
                        top_scores[query, 0],
                    )
                )
                top_scores[query] = np.sort(np.append(top_scores[query], hits[-1][1]))[
                    -k:
                ]
            rows, scores = map(np.concatenate, zip(*hits))
            query = query_ids.repeat([len(hit_rows) for hit_rows, _ in hits])
            doc_ids = batch["doc_ids"][i].values
            yield pa.record_batch(
                {"query": query, "doc_id": doc_ids.take(rows), "score": scores}
            )

    return index.slabs.mapInArrow(search_partition, _HIT_SCHEMA)


class _SlabSearcher:
    """Searches one slab. Each posting list is scored once and cached for all queries with that term."""

    def __init__(self, postings: _PostingLists, formula: _ScoringFormula) -> None:
        norms = formula.norms(postings.lengths)
        self._n_rows = len(postings.lengths)

        @cache
        def score_postings(term_index: int) -> tuple[np.ndarray, np.ndarray, int]:
            span = slice(*postings.offsets[term_index : term_index + 2])
            rows = postings.rows[span].astype(np.intp)
            impacts = formula.saturation(postings.counts[span], norms[rows])
            return rows, impacts, int(impacts.max())

        self._postings = score_postings
        self.n_accumulators = 0

    def top(
        self, term_indices: np.ndarray, weights: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Return the rows and scores of the top k hits that reach ``threshold``, given terms rarest first."""
        terms = [
            (*self._postings(term_index), w)
            for term_index, w in zip(term_indices.tolist(), weights.tolist())
        ]
        max_remaining = sum(max_impact * weight for *_, max_impact, weight in terms)
        pending_terms = iter(terms)
        scores = np.zeros(self._n_rows, np.int64)
        candidates = np.zeros(0, np.intp)
        # The comparison is inclusive: a document that ties with the k-th score may still win on id.
        while max_remaining >= max(threshold, 1):
            rows, impacts, max_impact, weight = next(pending_terms)
            candidates = np.append(
                candidates, rows[(scores[rows] == 0) & (impacts > 0)]
            )
            scores[rows] += weight * impacts
            max_remaining = max_remaining - max_impact * weight
            threshold = _kth_largest_score(scores[candidates], k, threshold)
        self.n_accumulators += len(candidates)

        scores = scores[candidates := np.sort(candidates)]
        for rows, impacts, max_impact, weight in pending_terms:
            is_competitive = scores + max_remaining >= threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if not len(candidates):
                break
            positions = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
            scores += weight * impacts[positions] * (rows[positions] == candidates)
            max_remaining = max_remaining - max_impact * weight
            threshold = _kth_largest_score(scores, k, threshold)
        order = np.argsort(-scores, kind="stable")[:k]
        order = order[scores[order] >= threshold]
        return candidates[order], scores[order]


def _kth_largest_score(scores: np.ndarray, k: int, lower_bound: int) -> int:
    higher_scores = scores[scores > lower_bound]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else lower_bound
    )
