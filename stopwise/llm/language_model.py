"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

Every n-gram in the training texts is counted, without pruning. The model is sharded by hash so
that it scales with the corpus. Up to ``broadcast_bytes`` of it is broadcast to the workers: all of
a small model, or the most frequent n-grams of a large one. Texts are scored in chunks (identified
by the ``parcel`` column), and n-grams missing from the broadcast are looked up in per-shard filters.

A token's probability interpolates each order with the next lower one, down to add-one unigrams:

    P(w | h) = (c(h w) + s(h) * P(w | shorter h)) / (c(h) + s(h))

This is Witten-Bell smoothing, where s(h), the number of distinct tokens that follow a context, is
estimated from the context's count using Heaps' law. All counts come from probing the filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopwise.functions.sql import quoted
from stopwise.llm import frames, log_bloom, ragged, words
from stopwise.llm.log_bloom import ShardedBloomFilter, LogScale
from stopwise.sources import workspace

# Bytes of text per chunk that a task processes, and per shard for a single n-gram order.
PARCEL_BYTES = 4 << 20
SHARD_BYTES = 24 << 20
_CHUNKS_PER_TASK = 8
_HEAPS_FACTOR, _HEAPS_POWER = 4.0, 0.75
_MERGED_AT_ONCE = 4_000_000
_END_TOKEN_HASH = np.uint64(0x6A09E667F3BCC908)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNT_SCHEMA = "shard long, keys binary, counts binary, are_tokens boolean"
_SHARD_SCHEMA = """shard long, common binary, rare binary, has_rare boolean, tokens binary, counts binary,
    n_tokens long, n_types long"""
_REQUEST_SCHEMA = "shard long, parcel long, tokens binary, keys binary"
_RESPONSE_SCHEMA = "shard long, parcel long, counts binary, levels binary"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Model:
    """A trained n-gram model. ``n_types`` is the number of distinct training tokens.

    ``shards`` is a table in the shared folder. Each row holds a shard's ``common`` n-gram filter,
    which is broadcast, its ``rare`` n-gram filter, and its exact token counts, which provide a
    baseline for evaluating the model. Empty shards count towards ``n_shards`` but have no row.
    """

    shards: DataFrame
    n_shards: int
    order: int
    base: float
    n_tokens: int
    n_types: int


def fit(
    docs: DataFrame, order: int = 2, base: float = 2.0, broadcast_bytes: int = 24 << 20
) -> Model:
    """Count all n-grams of up to ``order`` tokens, and quantise the counts to powers of ``base``.

    Texts are split on ASCII whitespace with A-Z lowercased. Each text gets one end token, which also
    serves as the context of its first word. Tokens are identified by a 64-bit hash. A null or empty
    text contributes only its end token, duplicate rows are counted again, and an empty DataFrame
    gives an empty model. The broadcast is limited to ``broadcast_bytes``, or to one 64-bit word per
    shard if that is larger.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    scale = LogScale(base)
    n_shards = math.ceil(order * _total_text_bytes(docs) / SHARD_BYTES)
    event_budget = broadcast_bytes // (8 * n_shards) * log_bloom.EVENTS_PER_WORD

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_chunks(
            (batch["text"] for batch in batches), PARCEL_BYTES
        ):
            yield from _counted(_Ngrams.of(texts, order), n_shards)

    def build_shard(
        key: tuple[pa.Scalar, ...], partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0].as_py(), partial_counts, scale, event_budget)

    counts_df = docs.select("text").mapInArrow(count_ngrams, _COUNT_SCHEMA)
    shards_df = _repartition_and_group(counts_df, n_shards, "shard").applyInArrow(
        build_shard, _SHARD_SCHEMA
    )
    with frames.releasing_shuffles(docs.sparkSession):
        shards_df = frames.store_blobs(
            shards_df, workspace.new_folder_path(docs.sparkSession, "language-model")
        )
    totals = shards_df.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_tokens", "n_types"))
    ).first()
    return Model(shards_df, n_shards, order, base, *totals)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, replacing columns of those names.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is the same
    under an add-one unigram baseline with exact counts. ``n_known`` counts in-vocabulary tokens.

    A null or empty text is scored as a single end token. Rows are scored independently, so null ids
    and duplicate rows are allowed, and empty input gives empty output. Texts larger than a chunk
    are not split, and need about fifty times their size in memory.
    """
    spark = docs.sparkSession
    order = model.order
    scale = LogScale(model.base)
    common_bc = spark.sparkContext.broadcast(_collect_common_filter(model))
    n_outcomes = model.n_tokens + model.n_types + 1
    struct_df = docs.select(F.struct("*").alias("row"))
    chunks_df = struct_df.mapInArrow(
        _serialize_chunks, "parcel long, n_bytes long, rows binary"
    )
    chunks_df = frames.store_blobs(
        chunks_df, workspace.new_folder_path(spark, "parcels")
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, rows in zip(batch["parcel"], batch["rows"]):
                yield _build_lookup_requests(
                    chunk_id,
                    _Ngrams.of(_deserialize_chunk(rows).field("text"), order),
                    *common_bc.value,
                )

    def score_chunk(parcel: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _deserialize_chunk(parcel["rows"][0])
        answers = answers.sort_by("shard")
        ngrams = _Ngrams.of(rows.field("text"), order)
        token_counts, levels = _merge_lookup_responses(
            ngrams, answers, *common_bc.value
        )
        per_token = {
            "n_tokens": np.ones(len(token_counts), np.int64),
            "n_known": (token_counts > 0).astype(np.int64),
            "base_score": np.log10((token_counts + 1) / n_outcomes),
            "score": np.log10(
                _compute_probabilities(levels, ngrams.exists, scale, n_outcomes)
            ),
        }
        sums = {
            name: np.add.reduceat(values, ngrams.offsets[:-1])
            for name, values in per_token.items()
        }
        return pa.table({"row": rows} | sums)

    # Replicate the shards if the model is small relative to the input, so no task gets all requests.
    n_bytes = chunks_df.agg(F.sum("n_bytes")).first()[0] or 1
    n_replicas = math.ceil(order * n_bytes / (2 * SHARD_BYTES * model.n_shards))
    requests_df = chunks_df.mapInArrow(build_requests, _REQUEST_SCHEMA).withColumn(
        "copy", F.pmod(F.hash("parcel"), n_replicas)
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias("copy")
    shards_df = model.shards.select("shard", "rare", "tokens", "counts", replica_id)
    grouped_requests, grouped_shards = (
        _repartition_and_group(df, model.n_shards * n_replicas, "shard", "copy")
        for df in (requests_df, shards_df)
    )
    # Materialize the small responses to free the much larger request shuffle before shuffling the texts.
    with frames.releasing_shuffles(spark):
        responses_df = grouped_requests.cogroup(grouped_shards).applyInArrow(
            _serve_lookup_requests, _RESPONSE_SCHEMA
        )
        responses_df = frames.store_blobs(
            responses_df, workspace.new_folder_path(spark, "n-gram-counts")
        )

    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    n_tasks = math.ceil(n_bytes / (_CHUNKS_PER_TASK * PARCEL_BYTES))
    scored = _repartition_and_group(chunks_df, n_tasks, "parcel").cogroup(
        _repartition_and_group(responses_df, n_tasks, "parcel")
    )
    scored = scored.applyInArrow(
        score_chunk, StructType(struct_df.schema.fields + score_schema.fields)
    )
    passthrough_cols = (
        f"row.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in score_schema.names
    )
    return scored.select(*passthrough_cols, *score_schema.names)


@dataclass(frozen=True, eq=False)
class _Ngrams:
    """N-gram hashes for a batch of texts, concatenated into one stream that starts with an end token.

    ``keys[k, i]`` is the hash of the k + 1 tokens ending at position i. It is valid only where
    ``exists[k, i]`` is true, as n-grams cannot extend back past the end token that precedes their
    text. Text t starts at the position after ``offsets[t]``.
    """

    keys: np.ndarray
    exists: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _Ngrams:
        tokens = words.Words.split(texts, words.NON_WHITESPACE)
        n_tokens = np.diff(tokens.offsets) + 1
        keys = np.tile(
            np.insert(tokens.hashes(), tokens.offsets, _END_TOKEN_HASH), (order, 1)
        )
        for k in range(1, order):
            keys[k, 1:] = ragged.mix64(
                keys[k - 1, :-1] * _HASH_MULTIPLIER + keys[0, 1:]
            )
        context_lengths = np.append(0, ragged.ranges(1, n_tokens))
        return cls(
            keys,
            context_lengths >= np.arange(order)[:, None],
            ragged.lengths_to_offsets(n_tokens),
        )


def _repartition_and_group(rows: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group by ``keys``, scaling partitions with data and cluster size instead of the session config."""
    n_tasks = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism * 2)
    return rows.repartition(n_tasks, *keys).groupBy(*keys)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(frames.text_or_empty()) + 1)).first()[0] or 1


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    bounds = ragged.run_offsets(keys := np.sort(keys))
    return keys[bounds[:-1]], np.diff(bounds)


def _split_to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return ragged.as_binary(bounds * values.itemsize, values.view(np.uint8))


def _concat_blobs(
    blobs: pa.Array | pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode blobs into one array of dtype ``kind`` and its offsets. Inverse of ``_split_to_blobs``."""
    bounds, data = ragged.from_binary(pa.chunked_array(blobs).combine_chunks())
    return data.copy().view(kind), bounds // np.dtype(kind).itemsize


def _counted(ngrams: _Ngrams, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per shard: one row for unigrams and one for higher-order n-grams."""
    for is_unigram, keys in (
        (True, ngrams.keys[0, 1:]),
        (False, ngrams.keys[1:][ngrams.exists[1:]]),
    ):
        keys, counts = _count_unique(keys)
        bounds = ragged.run_offsets(shard_ids := log_bloom.shard_of(keys, n_shards))
        blobs = {
            "keys": _split_to_blobs(keys, bounds),
            "counts": _split_to_blobs(counts.astype(np.uint32), bounds),
        }
        flags = {"are_tokens": np.full(len(bounds) - 1, is_unigram)}
        yield pa.record_batch({"shard": shard_ids[bounds[:-1]]} | blobs | flags)


class _Counter:
    """Sums counts by key, using memory that grows only with the number of distinct keys."""

    def __init__(self) -> None:
        self._parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

    def add(self, rows: pa.RecordBatch) -> None:
        self._parts.append(
            (
                _concat_blobs(rows["keys"], np.uint64)[0],
                _concat_blobs(rows["counts"], np.uint32)[0],
            )
        )
        if sum(len(keys) for keys, _ in self._parts[1:]) > _MERGED_AT_ONCE:
            self._parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        sort_indices = keys.argsort(kind="stable")
        bounds = ragged.run_offsets(keys := keys[sort_indices])
        return keys[bounds[:-1]], np.diff(
            ragged.lengths_to_offsets(counts[sort_indices])[bounds]
        )


def _build_shard(
    shard_id: int,
    partial_counts: Iterable[pa.RecordBatch],
    scale: LogScale,
    event_budget: int,
) -> pa.RecordBatch:
    """Build one shard. The most frequent n-grams, up to ``event_budget`` events, go in the broadcast filter."""
    token_counter = _Counter()
    ngram_counter = _Counter()
    for batch in partial_counts:
        is_unigram = batch["are_tokens"].to_numpy(zero_copy_only=False)
        token_counter.add(batch.filter(is_unigram))
        ngram_counter.add(batch.filter(~is_unigram))
    (tokens, token_counts), (ngram_keys, ngram_counts) = (
        token_counter.total(),
        ngram_counter.total(),
    )

    levels = scale.levels(np.append(token_counts, ngram_counts))
    sort_indices = (~levels).argsort(kind="stable")
    keys = np.append(tokens, ngram_keys)[sort_indices]
    levels = levels[sort_indices]
    n_common = np.cumsum(levels, dtype=np.int64).searchsorted(event_budget, "right")
    row = {
        "shard": shard_id,
        "common": log_bloom.build(keys[:n_common], levels[:n_common]).tobytes(),
        "rare": log_bloom.build(keys[n_common:], levels[n_common:]).tobytes(),
        "has_rare": bool(n_common < len(keys)),
        "tokens": tokens.tobytes(),
        "counts": token_counts.tobytes(),
        "n_tokens": int(token_counts.sum()),
        "n_types": len(tokens),
    }
    return pa.RecordBatch.from_pylist([row])


def _collect_common_filter(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the ``ShardedBloomFilter`` bits and offsets, and per-shard ``has_rare`` flags, to broadcast."""
    stored_shards = model.shards.select("shard", "common", "has_rare").toArrow()
    all_shards = stored_shards.take(
        pc.index_in(np.arange(model.n_shards), stored_shards["shard"])
    )
    filters = all_shards["common"].fill_null(bytes(8))
    has_rare = all_shards["has_rare"].fill_null(False)
    return *_concat_blobs(filters, np.uint64), has_rare.to_numpy()


def _serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into numbered, compressed chunks, so lookup and scoring see identical input."""
    chunk_id = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for row_slice in words.text_slices(batch["row"].field("text"), PARCEL_BYTES):
            sink = pa.BufferOutputStream()
            chunk_id = chunk_id + 1
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch[row_slice])
            metadata = {
                "parcel": [chunk_id],
                "n_bytes": [batch[row_slice]["row"].field("text").nbytes],
            }
            yield pa.record_batch(metadata | {"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_chunk(rows: pa.Scalar) -> pa.StructArray:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()["row"]


def _probe_common_filter(
    keys: np.ndarray, bits: np.ndarray, offsets: np.ndarray, has_rare: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's level in the broadcast filter, and a mask of keys that need a shard lookup."""
    levels = ShardedBloomFilter(bits, offsets).levels(keys)
    return levels, (levels == 0) & has_rare[log_bloom.shard_of(keys, len(has_rare))]


def _build_lookup_requests(
    parcel: pa.Scalar, ngrams: _Ngrams, *common: np.ndarray
) -> pa.RecordBatch:
    """Build per-shard requests for a chunk's distinct tokens and the n-grams missing from the broadcast."""
    (tokens, _), (keys, _) = _count_unique(ngrams.keys[0]), _count_unique(
        ngrams.keys[ngrams.exists]
    )
    requested = {"tokens": tokens, "keys": keys[_probe_common_filter(keys, *common)[1]]}
    shard_of = partial(log_bloom.shard_of, n_shards=len(common[2]))
    shard_ids, _ = _count_unique(
        np.concatenate([shard_of(hashes) for hashes in requested.values()])
    )
    blobs = {
        name: _split_to_blobs(
            hashes, np.append(shard_of(hashes).searchsorted(shard_ids), len(hashes))
        )
        for name, hashes in requested.items()
    }
    return pa.record_batch(
        {"shard": shard_ids, "parcel": pa.repeat(parcel, len(shard_ids))} | blobs
    )


def _serve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up exact token counts and n-gram levels in one shard, preserving request order."""
    requested_tokens, token_bounds = _concat_blobs(questions["tokens"], np.uint64)
    tokens = _concat_blobs(shard["tokens"], np.uint64)[0]
    counts = _concat_blobs(shard["counts"], np.int64)[0]
    prefix_sums = ragged.lengths_to_offsets(counts)
    token_counts = (
        prefix_sums[tokens.searchsorted(requested_tokens, "right")]
        - prefix_sums[tokens.searchsorted(requested_tokens)]
    )

    keys, key_bounds = _concat_blobs(questions["keys"], np.uint64)
    levels = ShardedBloomFilter(*_concat_blobs(shard["rare"], np.uint64)).levels(keys)
    blobs = {
        "counts": _split_to_blobs(token_counts, token_bounds),
        "levels": _split_to_blobs(levels, key_bounds),
    }
    return pa.table(
        {"shard": questions["shard"], "parcel": questions["parcel"]} | blobs
    )


def _merge_lookup_responses(
    ngrams: _Ngrams, answers: pa.Table, *common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact count of every token after the leading end token, and the level of every n-gram."""
    keys, inverse = np.unique(ngrams.keys[ngrams.exists], return_inverse=True)
    key_levels, was_requested = _probe_common_filter(keys, *common)
    key_levels[was_requested] = _concat_blobs(answers["levels"], np.uint8)[0]
    levels = np.zeros(ngrams.keys.shape, np.uint8)
    levels[ngrams.exists] = key_levels[inverse]

    token_indices = inverse[: levels.shape[1]]
    token_counts = np.zeros(len(keys), np.int64)
    token_counts[token_indices] = 1
    token_counts[token_counts > 0] = _concat_blobs(answers["counts"], np.int64)[0]
    return token_counts[token_indices[1:]], levels


def _compute_probabilities(
    levels: np.ndarray, exists: np.ndarray, scale: LogScale, n_outcomes: int
) -> np.ndarray:
    """Compute the interpolated probability of each token.

    An n-gram cannot be more frequent than its prefix or suffix, so its level is capped at theirs.
    This corrects most Bloom filter overestimates.
    """
    p = np.minimum((scale.counts(levels[0, 1:]) + 1) / n_outcomes, 1)
    for lower_order, current_order, has_context in zip(
        levels, levels[1:], exists[1:, 1:]
    ):
        np.minimum(
            current_order[1:],
            np.minimum(lower_order[:-1], lower_order[1:]),
            out=current_order[1:],
        )
        context_counts = scale.counts(lower_order[:-1] * has_context)
        n_continuations = _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_POWER
        p = (scale.counts(current_order[1:]) + n_continuations * p) / (
            context_counts + n_continuations
        )
    return p
