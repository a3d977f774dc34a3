"""Byte-level BPE encoding and decoding that matches the token ids of the ``tokenizers`` library.

Each word is stored as two contiguous arrays: its tokens and the merge ranks of adjacent pairs. A
merge step finds the leftmost minimum rank, merges that pair, and looks up the two neighbouring
ranks. Words with the same token count are stacked into a matrix so that each step is vectorized.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from stopwise.llm import frames, pieces, ragged, words

# The standard pre-tokenization regex for byte-level BPE.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Scanning is quadratic in word length, so longer words use a heap to find the minimum rank.
SHORT_WORD_BYTES = 128
_CHUNK_BYTES = 2 << 20


def encode(
    docs: DataFrame, tokenizer: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, optionally adding the round-trip ``decoded`` text.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. No special tokens are inserted and there
    is no truncation or padding; added tokens that appear in the text map to their own ids. Null or
    empty text produces no ids and decodes to an empty string. Rows are encoded independently, so
    null document ids and duplicate rows are allowed. Existing columns with the output names are
    overwritten. Very long texts are not split, and use memory proportional to their length.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        pieces.read_tokenizer_definition(tokenizer)
    )
    output_cols = ["ids", "decoded"] if decoded else ["ids"]

    @F.arrow_udf("ids array<int>, decoded string" if decoded else "ids array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pieces.Vocabulary(definition_bc.value)
        encoder = pieces.PieceEncoder(vocabulary, RankArrays(vocabulary).encode)
        for texts in words.text_chunks(batches, _CHUNK_BYTES):
            ids = encoder(texts)
            fields = [ids, _decode_token_ids(vocabulary, ids)] if decoded else [ids]
            yield pa.StructArray.from_arrays(fields, output_cols)

    return frames.with_fields(docs, encode_udf("text"), output_cols)


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    Null lists, null ids and unknown ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """
    definition_bc = df.sparkSession.sparkContext.broadcast(
        pieces.read_tokenizer_definition(tokenizer)
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pieces.Vocabulary(definition_bc.value)
        for id_lists in batches:
            lengths = np.diff(ragged.from_lists(id_lists)[0])
            for chunk in ragged.bounded_slices(lengths, words.CHUNK_BYTES):
                yield _decode_token_ids(vocabulary, id_lists[chunk])

    return df.withColumn("decoded", decode_udf("ids"))


def _decode_token_ids(vocabulary: pieces.Vocabulary, id_lists: pa.Array) -> pa.Array:
    offsets, ids = ragged.from_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    byte_offsets, data = ragged.from_binary(vocabulary.tokens.take(valid_ids))
    byte_strings = ragged.as_binary(byte_offsets[offsets], data).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


class RankArrays:
    """Vectorized BPE encoder that applies a vocabulary's merges to many words at once."""

    def __init__(self, vocabulary: pieces.Vocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged = vocabulary.merges.T
        self._never = len(left)
        pairs = left << 32 | right
        self._rank_of = dict(zip(pairs.tolist(), range(self._never), strict=True))
        self._ranks = np.append(np.argsort(pairs), self._never).astype(np.int32)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        added_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._added = regex.compile(f"({added_pattern or '(?!)'})")
        self._word = regex.compile(WORD_PATTERN)

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        pretokens: list[str] = []
        for text in texts:
            for i, part in enumerate(self._added.split(text)):
                pretokens += [part] if i % 2 else self._split(part)
        dict_array = pa.array(pretokens, pa.string()).dictionary_encode()
        return (
            self._encode_words(dict_array.dictionary)
            .take(dict_array.indices)
            .flatten()
            .to_numpy()
        )

    def _split(self, text: str) -> list[str]:
        if all(unicodedata.category(char) != "Cn" for char in set(text)):
            return self._word.findall(text)
        # Regex engines disagree on recently added Unicode letters, so defer to ``tokenizers``.
        pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pretokens]

    def _encode_words(self, unique_words: pa.Array) -> pa.ListArray:
        """Encode each word, overwriting the start of its byte ids in place with the merged ids."""
        offsets, data = ragged.from_binary(unique_words)
        ids = self._vocabulary.byte_ids[data]
        counts = np.diff(offsets)
        for token, token_id in self._vocabulary.added.items():
            if (word_idx := unique_words.index(token).as_py()) >= 0:
                ids[offsets[word_idx]], counts[word_idx] = token_id, 1

        lengths = counts.copy()
        for finished, tokens in self._merge_short(ids, offsets, lengths):
            counts[finished] = tokens.shape[1]
            ids[offsets[finished, None] + np.arange(tokens.shape[1])] = tokens
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long(ids[offsets[word_idx] : offsets[word_idx + 1]])
            counts[word_idx] = len(tokens)
            ids[offsets[word_idx] : offsets[word_idx] + len(tokens)] = tokens
        return ragged.as_lists(
            ragged.lengths_to_offsets(counts), ids[ragged.ranges(offsets[:-1], counts)]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return self._ranks[np.where(self._pairs[idx] == pairs, idx, -1)]

    def _merge_short(
        self, ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and tokens of fully merged words. Each merge reduces the width by 1."""
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        active = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = ids[offsets[new_words, None] + np.arange(width)]
            active = np.append(active, new_words)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_rank < self._never
            yield active[~can_merge], tokens[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            active = active[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = self._merged[
                min_rank[can_merge]
            ]
            for adjacent_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                pos = adjacent_pos[row]
                ranks[row, pos] = self._rank(tokens[row, pos], tokens[row, pos + 1])
        yield active, tokens

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge in the same order as ``_merge_short``, using a linked list and (rank, pos) heap."""
        ranks = self._rank(ids[:-1], ids[1:]).astype(np.int64)
        heap = np.sort(
            (ranks << 32 | np.arange(len(ranks)))[ranks < self._never]
        ).tolist()
        tombstone = len(self._vocabulary.tokens)
        tokens = memoryview(np.append(ids, tombstone))
        next_pos = memoryview(np.arange(1, len(tokens) + 1))
        prev_pos = memoryview(np.arange(-1, len(ids)))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), tombstone
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for adjacent_pos in (prev_pos[pos], pos):
                if adjacent_pos >= 0 and (rank := get_rank(adjacent_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | adjacent_pos)
        return [token for token in tokens if token != tombstone]
