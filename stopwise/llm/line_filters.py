"""Candidate filters for an exact set-similarity join, applied to the posting lists of prefix tokens.

The filters follow PPJoin (Xiao et al., 2008) and the bitmap filter (Sandes et al., 2020). A similar
pair of lines passes all of them in the posting list of its rarest shared token. Only tokens from that
position onward can overlap, which gives each posting a maximum partner size, ``largest``. This one
value combines the positional filter with the upper bound of the length filter.

Tasks emit connected candidates as blocks, never as pairs. A crowd is a dense cluster: a large
fraction of a posting list that passes the filters against the same pivot line. It ends up in one
block regardless of further comparisons, so only pairs with a line outside it are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from stopwise.llm import components, prefixes, ragged

# Posting lists are keyed by half of the token hash, since a collision only adds candidates.
POSTING_DTYPE = np.dtype(
    [("line", "<i8"), ("block", "<u4"), ("size", "<i4"), ("largest", "<i4")]
)
PACKED_SCHEMA = "part int, postings binary, bitmaps binary"
UNPACKED_SCHEMA = "line long, block long, size long, largest long, bitmap binary"
BLOCK_SCHEMA = "block long, line long, largest long"
# Number of leading key bits used to identify posting lists that are too long for one task.
SLOT_BITS = 22
_SMALLEST_CROWD = 32
_MAX_CLUSTERS = 64
# Cumulative pivot counts per round of dense cluster detection, capped at 1/16 of a list's lines.
_PIVOTS = (0, 2, 8, 32, 256)
_PAIRS_AT_ONCE = 1 << 18

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def post_short(
    sets: pa.RecordBatch, long_slots: np.ndarray, threshold: Fraction, n_parts: int
) -> pa.RecordBatch:
    """Build postings for the lists that fit in one task, packed into one row per partition (``part``)."""
    postings, row_idx = _postings(sets, ~long_slots, threshold)
    parts = (postings["block"] % n_parts).astype(np.min_scalar_type(n_parts))
    order = np.argsort(parts, kind="stable")
    offsets = ragged.run_offsets(parts[order])
    bitmap_offsets, bitmaps = ragged.from_binary(sets["bitmap"].take(row_idx[order]))
    return pa.record_batch(
        {
            "part": parts[order[offsets[:-1]]].astype(np.int32),
            "postings": ragged.as_binary(
                offsets * POSTING_DTYPE.itemsize, postings.take(order).view("u1")
            ),
            "bitmaps": ragged.as_binary(bitmap_offsets[offsets], bitmaps),
        }
    )


def post_long(
    sets: pa.RecordBatch, long_slots: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Build postings for the long lists, one row per posting. ``block`` is the posting list key."""
    postings, row_idx = _postings(sets, long_slots, threshold)
    columns = {name: postings[name].astype(np.int64) for name in POSTING_DTYPE.names}
    return pa.record_batch(columns | {"bitmap": sets["bitmap"].take(row_idx)})


def blocks_of_lists(
    parts: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Filter complete posting lists into blocks. Every candidate pair is contained in some block."""
    postings = ragged.from_binary(parts["postings"])[1].view(POSTING_DTYPE)
    lists = _PostingLists(postings, ragged.from_binary(parts["bitmaps"])[1], threshold)
    is_dense = lists.crowds()
    sparse = np.flatnonzero(~is_dense)
    dense = np.flatnonzero(is_dense)
    yield lists.blocks(
        itertools.chain(
            lists.ties(dense), lists.among(sparse), lists.between(sparse, dense)
        )
    )


def with_crowds(
    strips: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Flag postings in dense clusters as ``crowded``, per ``tile`` (a strip of a long posting list)."""
    lists = _PostingLists.of_tiles(strips, threshold)
    yield strips.drop_columns("tile").take(lists.order).append_column(
        "crowded", pa.array(lists.crowds())
    )


def blocks_of_tiles(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Filter the probes in each ``tile`` of a long posting list against the tile's members."""
    lists = _PostingLists.of_tiles(tiles, threshold)
    is_probe = np.array(tiles["is_probe"])[lists.order]
    yield lists.blocks(
        lists.between(np.flatnonzero(is_probe), np.flatnonzero(~is_probe))
    )


def _postings(
    sets: pa.RecordBatch, slot_mask: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return a posting and its source row index for every prefix token in the selected slots."""
    offsets, tokens = ragged.from_lists(sets["prefix"])
    keys = (tokens.to_numpy().view(np.uint64) >> 32).view(np.int64)
    selected = np.flatnonzero(slot_mask[keys >> (32 - SLOT_BITS)])
    row_idx, (numer, denom) = (
        ragged.owners(np.diff(offsets))[selected],
        threshold.as_integer_ratio(),
    )
    sizes = sets["size"].to_numpy().astype(np.int64)[row_idx]
    positions = selected - offsets[row_idx]

    postings = np.empty(len(row_idx), POSTING_DTYPE)
    postings["line"], postings["block"], postings["size"] = (
        sets["line"].to_numpy()[row_idx],
        keys[selected],
        sizes,
    )
    postings["largest"] = np.minimum(
        (sizes - positions) * (numer + denom) // numer - sizes, 2**31 - 1
    )
    return postings, row_idx


class _PostingLists:
    """Postings sorted by list key and set size, so the length filter selects a contiguous range."""

    def __init__(self, postings: np.ndarray, bitmaps: np.ndarray, threshold: Fraction):
        self._over, self._under = threshold.as_integer_ratio()
        sizes = postings["size"].astype(np.int64)
        self.order = np.argsort(postings["block"].astype(np.int64) << 31 | sizes)
        sorted_postings = postings.take(self.order)
        self._lines, self._sizes, self._largest = (
            sorted_postings[name].astype(np.int64)
            for name in ("line", "size", "largest")
        )
        self._lengths = np.diff(ragged.run_offsets(sorted_postings["block"]))
        self._list = ragged.owners(self._lengths)
        self._keys = self._list << 32 | self._sizes

        widths = prefixes.bitmap_word_counts(sizes)
        starts = ragged.lengths_to_offsets(widths)[self.order]
        self._bitmaps = _Bitmaps(bitmaps.view(np.uint64), starts, widths[self.order])

    @classmethod
    def of_tiles(cls, rows: pa.RecordBatch, threshold: Fraction) -> _PostingLists:
        postings = np.empty(len(rows), POSTING_DTYPE)
        for name in POSTING_DTYPE.names:
            postings[name] = rows[name].to_numpy()
        postings["block"] = np.cumsum(ragged.is_run_start(rows["tile"].to_numpy()))
        return cls(postings, ragged.from_binary(rows["bitmap"])[1], threshold)

    def crowds(self) -> np.ndarray:
        """Return a mask of postings in dense clusters. This is an optimization and never affects results."""
        lengths = self._lengths[self._list]
        is_dense = np.zeros(len(self._list), bool)
        eligible = np.flatnonzero(lengths >= 2 * _SMALLEST_CROWD)
        pivots = eligible[self._largest[eligible] >= self._sizes[eligible]]
        pivots = pivots[
            np.lexsort(
                [ragged.mix64(self._lines[pivots].view(np.uint64)), self._list[pivots]]
            )
        ]
        rank = ragged.ranges(0, np.diff(ragged.run_offsets(self._list[pivots])))
        for start, stop in itertools.pairwise(_PIVOTS):
            in_round = (rank >= start) & (
                rank < np.minimum(stop, lengths[pivots] // 16)
            )
            for left, right in self.between(
                pivots[in_round & ~is_dense[pivots]], eligible
            ):
                counts = np.diff(ragged.run_offsets(left))
                in_cluster = counts.repeat(counts) >= np.maximum(
                    lengths[left] // _MAX_CLUSTERS, _SMALLEST_CROWD
                )
                is_dense[left[in_cluster]] = is_dense[right[in_cluster]] = True
        return is_dense

    def ties(self, indices: np.ndarray) -> Pairs:
        """Yield pairs that connect the given postings within each list, without applying the filters."""
        offsets = ragged.run_offsets(self._list[indices])
        yield indices, indices[offsets[:-1]].repeat(np.diff(offsets))

    def among(self, indices: np.ndarray) -> Pairs:
        """Self-join the given postings and return the pairs that pass all filters."""
        return self._passing(indices, indices, np.arange(1, len(indices) + 1))

    def between(self, probes: np.ndarray, candidates: np.ndarray) -> Pairs:
        """Return the (probe, candidate) pairs that pass all filters. ``candidates`` must be sorted."""
        min_sizes = -(-self._sizes[probes] * self._over // self._under)
        starts = np.searchsorted(
            self._keys[candidates], self._list[probes] << 32 | min_sizes
        )
        return self._passing(probes, candidates, starts)

    def blocks(self, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """Group pairs into connected components, labeled by minimum line id for consistency across lists."""
        n, buffer, n_buffered = len(self._lines), [], 0
        matched, roots = np.zeros(n, bool), np.arange(n)
        for pair in itertools.chain(pairs, [None]):
            if pair is not None:
                buffer.append(pair)
                n_buffered += len(pair[0])
            if buffer and (pair is None or n_buffered > max(n, _PAIRS_AT_ONCE)):
                left, right = map(np.concatenate, zip(*buffer, strict=True))
                matched[left] = matched[right] = True
                roots = components.local_connected_components(
                    n, roots[left], roots[right]
                )[roots]
                buffer, n_buffered = [], 0
        block_ids = np.full(n, np.iinfo(np.int64).max)
        roots = roots[matched]
        lines = self._lines[matched]
        np.minimum.at(block_ids, roots, lines)
        return pa.record_batch(
            {
                "block": block_ids[roots],
                "line": lines,
                "largest": self._largest[matched],
            }
        )

    def _passing(
        self, probes: np.ndarray, candidates: np.ndarray, starts: np.ndarray
    ) -> Pairs:
        max_keys = self._list[probes] << 32 | np.maximum(self._largest[probes], 0)
        counts = np.searchsorted(self._keys[candidates], max_keys, "right") - starts
        probes = probes[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        for part in ragged.bounded_slices(counts, _PAIRS_AT_ONCE):
            left = probes[part].repeat(counts[part])
            right = candidates[ragged.ranges(starts[part], counts[part])]
            passes_size = np.flatnonzero(self._sizes[left] <= self._largest[right])
            left = left[passes_size]
            right = right[passes_size]
            scaled_max_diff = (self._under - self._over) * (
                self._sizes[left] + self._sizes[right]
            )
            passes_bitmap = (
                self._bitmaps.differences(left, right) * (self._under + self._over)
                <= scaled_max_diff
            )
            left = left[passes_bitmap]
            right = right[passes_bitmap]
            is_distinct = self._lines[left] != self._lines[right]
            yield left[is_distinct], right[is_distinct]


class _Bitmaps:
    """Bitmap signatures of token sets. Each differing bit implies a token that is in only one set."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, widths: np.ndarray):
        self._widths = widths
        self._folded = {}
        for width in np.flatnonzero(np.bincount(self._widths)).tolist():
            foldable = np.flatnonzero(self._widths >= width)
            folded = np.zeros((width, len(foldable)), np.uint64)
            for word_idx in range(self._widths.max()):
                has_word = np.flatnonzero(self._widths[foldable] > word_idx)
                folded[word_idx % width, has_word] |= words[
                    starts[foldable[has_word]] + word_idx
                ]
            self._folded[width] = (np.cumsum(self._widths >= width) - 1, folded)

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of each pair's symmetric difference."""
        counts = np.zeros(len(left), np.int64)
        widths = np.minimum(self._widths[left], self._widths[right])
        for width, (positions, folded) in self._folded.items():
            selected = np.flatnonzero(widths == width)
            a, b = positions[left[selected]], positions[right[selected]]
            counts[selected] = sum(
                np.bitwise_count(w[a] ^ w[b]).astype(np.int16) for w in folded
            )
        return counts
