"""Split a batch of texts into words, represented as offsets into its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm import memory, ragged

CHUNK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Lookup tables marking the bytes that belong to a word. All non-ASCII bytes are word bytes.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``chunk_bytes`` each, to bound a task's working memory."""
    # Workers are reused, and Arrow would otherwise retain memory allocated for earlier batches.
    pa.default_memory_pool().release_unused()
    return ragged.bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        for text_slice in text_slices(texts, chunk_bytes):
            yield texts[text_slice]
    memory.release_unused()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has the words from ``offsets[t]`` up to,
    but not including, ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Split texts into maximal runs of word bytes, lowercasing A-Z. Null texts have no words."""
        space_prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        bounds, data = ragged.from_binary(space_prefixed)
        lowercased = data.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(lowercased.translate(word_bytes), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        offsets = np.searchsorted(starts, bounds)
        return cls(
            np.frombuffer(lowercased, np.uint8), starts, ends, offsets, bounds[:-1] + 1
        )

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> Words:
        """Build from pre-tokenized texts, given as lists of words."""
        offsets, strings = ragged.from_lists(word_lists)
        bounds, data = ragged.from_binary(strings)
        return cls(
            np.pad(data, (0, 8)), bounds[:-1], bounds[1:], offsets, bounds[offsets[:-1]]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def opens_text(self) -> np.ndarray:
        """Return a mask of the first word of each text, with a trailing True sentinel."""
        is_first_word = np.zeros(len(self) + 1, bool)
        is_first_word[self.offsets] = True
        return is_first_word

    def strings(self) -> pa.BinaryArray:
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return ragged.as_binary(bounds, self.data).take(np.arange(0, 2 * len(self), 2))

    def load(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[positions] & _LOW_BYTE_MASKS.take(n_bytes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        sums = self.load(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_tail_blocks)
        byte_offsets = ragged.ranges(1, n_tail_blocks) << 3
        tail_blocks = self.load(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        tail_blocks = ragged.mix64(
            tail_blocks + byte_offsets.view(np.uint64) * _GOLDEN_RATIO
        )
        sums[long_idx] += ragged.reduce_rows(
            np.add, tail_blocks, ragged.lengths_to_offsets(n_tail_blocks)
        )
        return ragged.mix64(sums)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of selected words as ``start`` and exclusive ``end`` in code points."""
        word_idx = np.flatnonzero(mask)
        text_idx = np.searchsorted(self.offsets, word_idx, "right") - 1
        is_span_start = ragged.is_run_start(
            text_idx, word_idx - np.arange(len(word_idx))
        )
        first = word_idx[is_span_start]
        last = word_idx[np.roll(is_span_start, -1)]
        text_idx = text_idx[is_span_start]

        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [self.text_starts[text_idx], self.starts[first], self.ends[last]]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_idx, byte_offsets)
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
        return ragged.as_lists(
            np.searchsorted(text_idx, np.arange(len(self.offsets))), spans
        )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each shingle of whitespace-delimited words.

    A text with fewer than ``shingle_size`` words yields one shingle; a text without words yields none.
    """
    words = Words.split(texts, NON_WHITESPACE)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    if shingle_size == 1:
        return ragged.owners(n_words), hashes

    # Zero-pad each text so that short texts still form a full shingle.
    padded_offsets = ragged.lengths_to_offsets(n_words + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[ragged.ranges(padded_offsets[:-1], n_words)] = hashes
    rolling_hashes = padded[:-shingle_size].copy()
    for i in range(1, shingle_size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[i : i - shingle_size]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return ragged.owners(counts), ragged.mix64(
        rolling_hashes[ragged.ranges(padded_offsets[:-1], counts)]
    )
