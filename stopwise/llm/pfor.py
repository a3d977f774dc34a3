"""Patched frame-of-reference (PFOR) codec for blocks of 128 uint32 values (Zukowski et al., 2006).

Each block stores its values as offsets from the block minimum, bit-packed to the width needed at a
chosen percentile. Larger values are patched from an exception list. The little-endian layout is:

    minimum u32, width u8, exception count u8, bytes per exception u8
    the low ``width`` bits of the 128 values, packed into 16 * width bytes
    for each exception, its position u8 and its remaining high bits

Blocks can be decoded independently, so an index of block start offsets provides random access.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stopwise.llm import ragged

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block start offsets. The last block is padded with the last value."""
    values = values.astype("<u4")
    blocks = np.append(
        values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), HEADER_DTYPE)
    header["minimum"] = blocks.min(axis=1)
    blocks -= header["minimum"][:, None]

    percentile_idx = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = _bit_lengths(
        np.partition(blocks, percentile_idx, axis=1)[:, percentile_idx]
    )
    block_idx, positions = np.nonzero(
        blocks > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    n_patches = np.bincount(block_idx, minlength=len(blocks))
    patch_bytes = 1 + (_bit_lengths(blocks.max(axis=1)) - widths + 7) // 8
    header["width"], header["patches"], header["patch_bytes"] = (
        widths,
        n_patches,
        patch_bytes,
    )

    offsets = ragged.lengths_to_offsets(
        HEADER_DTYPE.itemsize + 16 * widths + n_patches * patch_bytes
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[(starts[:, None] + np.arange(HEADER_DTYPE.itemsize)).ravel()] = header.view(
        np.uint8
    )
    payload_starts = starts + HEADER_DTYPE.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        windows = sliding_window_view(data, 16 * width, writeable=True)
        windows[payload_starts[widths == width]] = _pack(blocks[widths == width], width)

    exceptions = (
        blocks[block_idx, positions] >> widths[block_idx] << 8 | positions
    ).astype("<u8")
    byte_mask = np.arange(8) < patch_bytes[block_idx, None]
    patch_offsets = ragged.ranges(payload_starts + 16 * widths, n_patches * patch_bytes)
    data[patch_offsets] = exceptions[:, None].view(np.uint8)[byte_mask]
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` into a flat array of values."""
    header = data[(starts[:, None] + np.arange(HEADER_DTYPE.itemsize)).ravel()].view(
        HEADER_DTYPE
    )
    widths, n_patches, patch_bytes = (
        header[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    payload_starts = starts + HEADER_DTYPE.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        packed = sliding_window_view(data, 16 * width)[payload_starts[widths == width]]
        blocks[widths == width] = _unpack(packed, width)

    block_idx = ragged.owners(n_patches)
    exceptions = np.zeros(len(block_idx), "<i8")
    byte_mask = np.arange(8) < patch_bytes[block_idx, None]
    patch_offsets = ragged.ranges(payload_starts + 16 * widths, n_patches * patch_bytes)
    exceptions[:, None].view(np.uint8)[byte_mask] = data[patch_offsets]
    blocks[block_idx, exceptions & 0xFF] |= (
        exceptions >> 8 << widths[block_idx]
    ).astype(np.uint32)
    return (blocks + header["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the blocks, vectorized over groups of 32 values that each fill exactly ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & ((1 << width) - 1)
    packed = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        packed[word_idx] |= lane << shift
        if shift + width > 32:
            packed[word_idx + 1] |= lane >> (32 - shift)
    return np.ascontiguousarray(packed.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), "<u4")
    for lane_idx in range(32):
        word_idx, shift = divmod(lane_idx * width, 32)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > 32:
            lanes[lane_idx] |= words[word_idx + 1] << (32 - shift)
    return (lanes & ((1 << width) - 1)).T.reshape(-1, BLOCK_SIZE)
