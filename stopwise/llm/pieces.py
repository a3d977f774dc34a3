"""Byte-level BPE vocabulary and a caching encoder that tokenizes each distinct piece of text once.

The byte-level BPE pre-tokenizer always starts a new match at a space followed by a non-whitespace
character, and at punctuation that follows a letter or digit. Texts can be split into pieces at these
boundaries, and pieces concatenated at them in any order, without changing any token ids.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm import ragged

CHUNK_BYTES = 8 << 20
REMEMBERED_BYTES = 32 << 20

# Bytes that map to themselves in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LATIN_WORD_PATTERN = r"^ [A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_PIECES_PER_RUN = 128

EncodeFn = Callable[[list[str]], np.ndarray]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(path: str | None) -> str:
    """The text of a ``tokenizers`` JSON file, checked to be plain byte-level BPE."""
    definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model.get("type", "BPE") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    return definition


class Vocabulary:
    """Token bytes, merge rules and added tokens parsed from a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, 256)) | {
            byte: byte for byte in _PRINTABLE_BYTES
        }

        self.added: dict[str, int] = {
            t["content"]: t["id"] for t in config["added_tokens"]
        }
        id_to_bytes = {
            i: t.translate(byte_decoder).encode("latin-1", "replace")
            for t, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.added.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [
                vocab[chr(code_point)]
                for code_point in sorted(byte_decoder, key=byte_decoder.get)
            ],
            np.int32,
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).reshape(-1, 3)

    def joins_words(self) -> bool:
        """Return whether any token spans the end of a word and the following space."""
        return pc.any(pc.match_substring_regex(self.tokens, r"\S ")).as_py()


class PieceEncoder:
    """Encode batches of texts using ``encode``, which maps strings to their concatenated token ids.

    ``encode_words`` is an optional fast path for strings containing only space-prefixed Latin words.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode: EncodeFn,
        encode_words: EncodeFn | None = None,
    ):
        self._encode = encode
        self._encode_words = encode_words or encode
        self._token_bytes = np.diff(ragged.from_binary(vocabulary.tokens)[0])
        self._visible = np.ones(256, bool)
        self._visible[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in vocabulary.added]
        ] = False
        punctuation = set(string.punctuation).difference(*vocabulary.added)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._is_alphanumeric = np.array(
            [bytes([byte]).isalnum() for byte in range(256)]
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        # Common pieces tend to be cached first, so evict from the end of the cache.
        while self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]

        text_offsets, data = ragged.from_binary(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, ragged.as_binary(piece_offsets, data)]
        ).dictionary_encode()
        new_ids = self._encode_pieces(dict_encoded.dictionary[n_cached:])
        self._pieces, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        id_offsets, ids = ragged.from_lists(
            self._ids.take(dict_encoded.indices[n_cached:])
        )
        return ragged.as_lists(
            id_offsets[np.searchsorted(piece_offsets, text_offsets)], ids
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of valid split points, with one entry before each byte and one after the last."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_idx] = self._visible[data[space_idx + 1]]
        punctuation_idx = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        is_boundary[punctuation_idx] = self._is_alphanumeric[data[punctuation_idx - 1]]
        is_boundary[[0, -1]] = True
        return is_boundary

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(
            pieces.cast(pa.string()), _LATIN_WORD_PATTERN
        )
        non_word_ids = self._encode_runs(
            pieces.filter(pc.invert(is_word)), self._encode
        )
        word_ids = self._encode_runs(pieces.filter(is_word), self._encode_words)
        return pa.concat_arrays([non_word_ids, word_ids]).take(
            pc.rank(is_word).to_numpy() - 1
        )

    def _encode_runs(self, pieces: pa.Array, encode: EncodeFn) -> pa.ListArray:
        """Encode concatenated runs of pieces, then split the ids by piece using token byte lengths."""
        piece_offsets, data = ragged.from_binary(pieces)
        is_run_start = ~self._cuts(data)[piece_offsets[:-1]] | (
            np.diff(piece_offsets) == 1
        )
        is_run_start[::_PIECES_PER_RUN] = True
        runs = ragged.as_binary(piece_offsets[np.append(is_run_start, True)], data)
        ids = encode(runs.cast(pa.string()).to_pylist()).astype(np.int32)
        token_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        return ragged.as_lists(np.searchsorted(token_offsets, piece_offsets), ids)
