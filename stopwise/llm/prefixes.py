"""Prefix filtering for shingle sets, with shingles ordered by ascending frequency.

Two sets with Jaccard similarity of at least ``t`` share at least a fraction ``t`` of each set. So
under any global shingle order, their prefixes (the first ``size - ceil(t * size) + 1`` shingles)
intersect. Results are exact for any order; putting rare shingles first only reduces the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stopwise.llm import memory, ragged, vector_sums, words

# Shingles are counted in 2 ** RARITY_BITS hash buckets, and one byte per bucket is broadcast.
RARITY_BITS = 22
MAX_BITMAP_WORDS = 32
_SET_FIELDS = "size int, fingerprint struct<a: long, b: long>, prefix array<long>"
_LINE_FIELDS = "line_no int, bitmap binary"


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a small exact fraction, so pairs exactly at the threshold match."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return fraction


def compute_set_signatures(
    df: DataFrame, shingle_size: int, threshold: Fraction, by_line: bool
) -> DataFrame:
    """Replace ``text`` with the signature of its shingle set, for use in similarity joins.

    The signature is the set's ``size``, a 128-bit ``fingerprint`` shared by equal sets, and its
    ``prefix``. With ``by_line``, each line is a separate set and output row, which also has a
    ``line_no`` and a ``bitmap``: one hashed bit per shingle, in a power-of-two number of 64-bit words.
    """
    levels = df.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(df.select("text"), shingle_size)
    )
    passthrough_schema = df.drop("text").schema

    def compute_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts, passthrough = chunk["text"], chunk.drop_columns("text")
        if by_line:
            line_offsets, texts = ragged.from_lists(pc.split_pattern(texts, "\n"))
            passthrough = passthrough.take(ragged.owners(np.diff(line_offsets)))
        sizes, tokens = _sort_shingle_sets(texts, shingle_size, levels.value)
        offsets = ragged.lengths_to_offsets(sizes)
        hash_sums = [
            ragged.reduce_rows(np.add, values.view(np.int64), offsets)
            for values in (tokens, tokens * (tokens >> 32))
        ]
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = np.minimum(max_unmatched + 1, sizes)
        prefixes = tokens[ragged.ranges(offsets[:-1], prefix_lengths)].view(np.int64)
        columns = {name: passthrough[name] for name in passthrough_schema.names} | {
            "size": sizes.astype(np.int32),
            "fingerprint": pa.StructArray.from_arrays(hash_sums, ["a", "b"]),
            "prefix": ragged.as_lists(
                ragged.lengths_to_offsets(prefix_lengths), prefixes
            ),
        }
        if by_line:
            columns["line_no"] = ragged.ranges(0, np.diff(line_offsets)).astype(
                np.int32
            )
            columns["bitmap"] = _bitmaps(sizes, tokens)
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                compute_signatures(batch[row_slice])
                for row_slice in words.text_slices(batch["text"])
            )
        memory.release_unused()

    signature_schema = StructType.fromDDL(
        f"{_SET_FIELDS}, {_LINE_FIELDS}" if by_line else _SET_FIELDS
    )
    return df.mapInArrow(
        process_partition,
        StructType(passthrough_schema.fields + signature_schema.fields),
    )


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (64 - RARITY_BITS)).view(np.int64)


def _estimate_frequency_levels(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return each hash bucket's shingle count over all texts, log-scaled and quantised to one byte."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(1 << RARITY_BITS, np.float32)
        for chunk in words.text_chunks(batch["text"] for batch in batches):
            np.add.at(
                counts,
                _counter_index(words.hash_shingles(chunk, shingle_size)[1]),
                np.float32(1),
            )
        return counts

    def quantise_counts(counts: np.ndarray) -> np.ndarray:
        # In a large corpus many rare shingles collide in every bucket; the minimum estimates that noise.
        return np.minimum(8 * np.log2(1 + (counts - counts.min())), 255).astype(
            np.uint8
        )

    return vector_sums.total(
        texts, count_shingles, 1 << RARITY_BITS, np.float32, quantise_counts
    )


def _sort_shingle_sets(
    texts: pa.Array, shingle_size: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and the distinct shingles, sorted by row, frequency level and hash."""
    row_ids, tokens = words.hash_shingles(texts, shingle_size)
    order = np.argsort(tokens)
    row_ids = row_ids.astype(np.min_scalar_type(len(texts)))[order]
    tokens = tokens[order]
    for key in (levels[_counter_index(tokens)], None):
        order = np.argsort(row_ids if key is None else key, kind="stable")
        row_ids, tokens = row_ids[order], tokens[order]
    is_first = ragged.is_run_start(row_ids, tokens)
    return np.bincount(row_ids[is_first], minlength=len(texts)), tokens[is_first]


def bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap length in 64-bit words for each set size."""
    target_words = np.clip(1.5 * sizes / 64, 1, MAX_BITMAP_WORDS)
    return 1 << np.ceil(np.log2(target_words)).astype(np.int64)


def _bitmaps(sizes: np.ndarray, tokens: np.ndarray) -> pa.Array:
    n_bits = 64 * bitmap_word_counts(sizes)
    offsets = ragged.lengths_to_offsets(n_bits)
    bits = np.zeros(offsets[-1], bool)
    bit_indices = tokens.view(np.int64) & np.repeat(n_bits - 1, sizes)
    bits[np.repeat(offsets[:-1], sizes) + bit_indices] = True
    return ragged.as_binary(offsets // 8, np.packbits(bits))
