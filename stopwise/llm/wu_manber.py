"""Wu-Manber multi-pattern matching over windows of words (Wu and Manber, 1994).

The alphabet consists of words, and a suffix is up to three words long. The shift table gives the
distance the search can advance from a suffix without skipping the end of any window. A shift of 0
marks a candidate match, and the suffix hash selects the bucket of windows ending in that suffix.
A hash of the full window filters the bucket, and a word-by-word comparison verifies the match.

Windows are partitioned into blocks of bounded size. All blocks share one shift table, so each text
is scanned once regardless of the block count, and each candidate is routed only to the blocks that
may contain it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm import ragged
from stopwise.llm.words import ALPHANUMERIC, Words

SUFFIX_WORDS = 3
BLOCK_SCHEMA = """vocabulary array<binary>, symbols array<int>, offsets array<int>, items array<string>,
    widths array<int>, keys array<long>, starts array<int>, bounds array<int>, owners array<int>"""
# Maximum size of the shared shift and routing tables, which together use three bytes per slot.
MAX_SLOTS = 1 << 24
_ROUTE_BITS = 16
# The scan is vectorized across many cursors, each covering this many words.
_LANE_WORDS = 128
_HASH_MULTIPLIER = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class PatternBlock:
    """Hash index of the word windows of a subset of items.

    Item ``i`` has the words ``symbols[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``,
    and windows of ``widths[i]`` words. Distinct window ``w`` begins at ``starts[w]`` and belongs to
    the items ``owners[bounds[w]:bounds[w + 1]]``. Windows are sorted by ``keys``, whose upper 32 bits
    are the suffix hash, so each bucket is a contiguous range.
    """

    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    items: pa.Array
    widths: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> PatternBlock:
        """Index every run of ``window`` consecutive words. Shorter texts are indexed as one window."""
        words = Words.split(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        symbols, widths, entries = (
            encoded.indices.to_numpy(),
            np.minimum(n_words, window),
            [],
        )
        for width in np.unique(widths[widths > 0]).tolist():
            counts = np.where(widths == width, n_words - width + 1, 0)
            starts = ragged.ranges(words.offsets[:-1], counts)
            entries.append(
                (_keys(hashes, starts, width), starts, ragged.owners(counts))
            )

        keys, starts, owners = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, starts, owners = keys[order], starts[order], owners[order]
        is_new_window = ragged.is_run_start(keys, widths[owners])
        for i in range(widths.max()):
            tied_idx = np.flatnonzero(~is_new_window & (i < widths[owners]))
            is_new_window[tied_idx] = (
                symbols[starts[tied_idx] + i] != symbols[starts[tied_idx - 1] + i]
            )
        is_new_posting = is_new_window | ragged.is_run_start(owners)
        bounds = np.append(
            np.flatnonzero(is_new_window[is_new_posting]), is_new_posting.sum()
        )
        offsets, widths, *buckets = (
            array.astype(np.int32)
            for array in (
                words.offsets,
                widths,
                starts[is_new_window],
                bounds,
                owners[is_new_posting],
            )
        )
        return cls(
            encoded.dictionary,
            symbols,
            offsets,
            item_ids,
            widths,
            keys[is_new_window],
            *buckets,
        )

    def to_row(self) -> pa.Table:
        return pa.table(
            {name: ragged.as_lists([0, len(a)], a) for name, a in vars(self).items()}
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> PatternBlock:
        arrays = [row[field.name][0].values for field in fields(cls)]
        return cls(
            *(a.to_numpy() if pa.types.is_integer(a.type) else a for a in arrays)
        )

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def suffixes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's hash and distance to the next window end, for windows of this width."""
        vocab_words = Words.from_lists(
            ragged.as_lists([0, len(self.vocabulary)], self.vocabulary)
        )
        length = min(width, SUFFIX_WORDS)
        counts = np.where(self.widths == width, np.diff(self.offsets) - length + 1, 0)
        starts = ragged.ranges(self.offsets[:-1], counts)
        relative_starts = ragged.ranges(0, counts)
        hashes = _hash(vocab_words.hashes()[self.symbols], starts, length, width)
        return hashes, np.maximum(width - length - relative_starts, 0)

    def confirm(
        self, text: pa.Array, starts: np.ndarray, widths: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates word by word and return the matching candidate and window indices."""
        candidate_idx, window_idx = _join_sorted_keys(self.keys, keys)
        is_match = (
            self.widths[self.owners[self.bounds[window_idx]]] == widths[candidate_idx]
        )
        for i in range(widths.max()):
            active_idx = np.flatnonzero(is_match & (i < widths[candidate_idx]))
            expected = self.vocabulary.take(
                self.symbols[self.starts[window_idx[active_idx]] + i]
            )
            is_match[active_idx] = pc.equal(
                text.take(starts[candidate_idx[active_idx]] + i), expected
            )
        return candidate_idx[is_match], window_idx[is_match]

    def items_met(self, rows: np.ndarray, windows: np.ndarray) -> pa.Table:
        """Return the distinct (``row``, ``item``) pairs that share a matched window."""
        rows, windows = np.divmod(
            np.unique(rows * len(self.keys) + windows), len(self.keys)
        )
        counts = self.bounds[windows + 1] - self.bounds[windows]
        owners = self.owners[ragged.ranges(self.bounds[windows], counts)]
        pairs = np.unique(np.repeat(rows, counts) * len(self.items) + owners)
        return pa.table(
            {
                "row": pairs // len(self.items),
                "item": self.items.take(pairs % len(self.items)),
            }
        )


class WuManber:
    """Matcher for the windows of all blocks, which contain about ``n_words`` words in total.

    Each block is loaded once to build the shift table and is cached if it fits in ``memory_bytes``.
    Beyond that budget only a block's keys are cached, and it is reloaded just to verify a match. If
    its keys do not fit either, the block is reloaded whenever a candidate is routed to it.
    """

    def __init__(
        self,
        load_block: Callable[[int], PatternBlock],
        n_blocks: int,
        n_words: int,
        memory_bytes: int,
    ):
        n_slots = min(max(16 * n_words, 1 << 12), MAX_SLOTS)
        self._shifts = np.full(n_slots, 255, np.uint8)
        self._routes = np.zeros(n_slots, np.uint16)
        self._load = load_block
        self._n_blocks = n_blocks
        self._widths = set()
        self._blocks: dict[int, PatternBlock] = {}
        self._keys: dict[int, np.ndarray] = {}
        for block_id in range(n_blocks):
            block = self._blocks[block_id] = load_block(block_id)
            self._enter(block, 1 << block_id % _ROUTE_BITS)
            memory_bytes -= block.nbytes
            while memory_bytes < 0 and self._blocks:
                evicted_id, block = self._blocks.popitem()
                self._keys[evicted_id] = block.keys
                memory_bytes += block.nbytes - block.keys.nbytes
            if memory_bytes < 0:
                memory_bytes += self._keys.pop(block_id).nbytes

    def search(self, words: Words) -> tuple[np.ndarray, pa.Table]:
        """Return a mask of the words covered by a match and the distinct (``row``, ``item``) matches."""
        is_matched = np.zeros(len(words), bool)
        matches = [pa.schema({"row": pa.int64(), "item": pa.string()}).empty_table()]
        (starts, rows, widths, keys, routes), text = (
            self._routed_halts(words),
            words.strings(),
        )
        for block_id in range(self._n_blocks):
            routed_idx = np.flatnonzero(routes >> block_id % _ROUTE_BITS & 1)
            if block_id in self._keys:
                routed_idx = routed_idx[
                    np.unique(
                        _join_sorted_keys(self._keys[block_id], keys[routed_idx])[0]
                    )
                ]
            if len(routed_idx):
                block = self._blocks.get(block_id) or self._load(block_id)
                match_idx, window_idx = block.confirm(
                    text, starts[routed_idx], widths[routed_idx], keys[routed_idx]
                )
                for i in range(widths.max()):
                    is_matched[
                        starts[routed_idx[match_idx]]
                        + np.minimum(i, widths[routed_idx[match_idx]] - 1)
                    ] = True
                matches.append(
                    block.items_met(rows[routed_idx[match_idx]], window_idx).cast(
                        matches[0].schema
                    )
                )
        return is_matched, pa.concat_tables(matches).group_by(
            ["row", "item"], use_threads=False
        ).aggregate([])

    def _enter(self, block: PatternBlock, route_bit: int) -> None:
        for width in np.unique(block.widths[block.widths > 0]).tolist():
            hashes, distances = block.suffixes(width)
            np.minimum.at(
                self._shifts,
                self._slots(hashes),
                np.minimum(distances, 255).astype(np.uint8),
            )
            self._widths.add(width)
        for key_half in _split_keys(block.keys):
            self._routes[self._slots(key_half)] |= route_bit

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes * len(self._shifts) >> 32

    def _routed_halts(self, words: Words) -> np.ndarray:
        """Return each candidate's start, row, width, key and bitmask of blocks to probe."""
        hashes = words.hashes()
        results = [np.zeros((5, 0), np.int64)]
        for width in self._widths:
            starts = self._halts(hashes, width)
            keys = _keys(hashes, starts, width)
            routes = np.bitwise_and(
                *(self._routes[self._slots(key_half)] for key_half in _split_keys(keys))
            )
            starts, keys, routes = (
                values[routes > 0] for values in (starts, keys, routes)
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            candidates = np.stack(
                [starts, rows, np.full(len(starts), width), keys, routes]
            )
            results.append(candidates[:, starts + width <= words.offsets[rows + 1]])
        return np.concatenate(results, axis=1)

    def _halts(self, hashes: np.ndarray, width: int) -> np.ndarray:
        length = min(width, SUFFIX_WORDS)
        n_positions = len(hashes) - width + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shift = self._shifts[
                self._slots(_hash(hashes, cursors + width - length, length, width))
            ]
            candidates.append(cursors[shift == 0])
            cursors = cursors + np.clip(shift.astype(int), 1, width - length + 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)


def _hash(hashes: np.ndarray, starts: np.ndarray, length: int, salt: int) -> np.ndarray:
    """Return a 32-bit hash of the ``length`` words at each start position."""
    acc = np.full(len(starts), salt, np.uint64)
    for i in range(length):
        acc = acc * _HASH_MULTIPLIER + hashes[starts + i]
    return (ragged.mix64(acc) >> 32).view(np.int64)


def _keys(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Pack each window's suffix hash and full hash into a 64-bit key.

    The suffix hash is salted with the width so that short items do not reduce the shifts for
    full-width windows.
    """
    length = min(width, SUFFIX_WORDS)
    return _hash(hashes, starts + width - length, length, width) << 32 | _hash(
        hashes, starts, width, 0
    )


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32 & 0xFFFFFFFF, keys & 0xFFFFFFFF


def _join_sorted_keys(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``wanted`` with ``sorted_keys`` and return the matching indices, in that order."""
    match_starts = np.searchsorted(sorted_keys, wanted)
    counts = np.searchsorted(sorted_keys, wanted, "right") - match_starts
    return ragged.owners(counts), ragged.ranges(match_starts, counts)
