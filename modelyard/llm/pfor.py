"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers in blocks of 128.

Block layout, little-endian:

- header: the minimum (4 bytes), then the bit width, exception count and bytes per exception (1 byte each);
- the low ``width`` bits of each value's delta from the minimum;
- the positions of the exceptions, i.e. values that need more bits (1 byte each), followed by their high bits.
"""

import math

import numpy as np

from modelyard.llm.arrays import list_offsets, list_parent_indices, ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A trailing partial block is padded with its last value.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values without an exception.
    """
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype("<u4", copy=False).reshape(-1, BLOCK_SIZE)
    sorted_values = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_values[:, 0]
    headers["width"] = _bit_length(
        sorted_values[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
        - sorted_values[:, 0]
    )
    headers["exception_bytes"] = (
        _bit_length(sorted_values[:, -1] - sorted_values[:, 0]) - headers["width"] + 7
    ) // 8
    deltas = blocks - sorted_values[:, :1]
    high_bits = deltas >> headers["width"][:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))

    sizes = _part_sizes(headers)
    starts = list_offsets(sizes.ravel())[:-1].reshape(sizes.shape)
    encoded = np.empty(sizes.sum(), np.uint8)
    encoded[ranges(starts[:, 0], sizes[:, 0])] = headers.view(np.uint8)
    for width in np.unique(headers["width"]).tolist():
        rows = np.flatnonzero(headers["width"] == width)
        bits = np.unpackbits(deltas[rows].view(np.uint8), bitorder="little").reshape(
            -1, 32
        )
        encoded[ranges(starts[rows, 1], sizes[rows, 1])] = np.packbits(
            bits[:, :width], bitorder="little"
        )
    encoded[ranges(starts[:, 2], sizes[:, 2])] = positions
    high_bytes = high_bits[block_idx, positions].view(np.uint8).reshape(-1, 4)
    encoded[ranges(starts[:, 3], sizes[:, 3])] = high_bytes[
        np.arange(4) < headers["exception_bytes"][block_idx, None]
    ]
    return encoded, sizes.sum(axis=1)


def decode(encoded: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets into a flat array of values."""
    headers = (
        encoded[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    sizes = _part_sizes(headers)
    starts = block_starts[:, None] + sizes.cumsum(axis=1) - sizes
    deltas = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for width in np.unique(headers["width"]).tolist():
        rows = np.flatnonzero(headers["width"] == width)
        low_bits = np.unpackbits(
            encoded[ranges(starts[rows, 1], sizes[rows, 1])], bitorder="little"
        )
        bits = np.zeros((len(rows) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = low_bits.reshape(len(bits), width)
        deltas[rows] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_idx = list_parent_indices(sizes[:, 2])
    high_bytes = np.zeros((len(block_idx), 4), np.uint8)
    high_bytes[np.arange(4) < headers["exception_bytes"][block_idx, None]] = encoded[
        ranges(starts[:, 3], sizes[:, 3])
    ]
    deltas[block_idx, encoded[ranges(starts[:, 2], sizes[:, 2])]] |= (
        high_bytes.view("<u4")[:, 0] << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _part_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, low bits, exception positions and exception high bits."""
    width = headers["width"].astype(np.int64)
    n_exceptions = headers["exceptions"].astype(np.int64)
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return np.column_stack(
        [
            header_sizes,
            width * BLOCK_SIZE // 8,
            n_exceptions,
            n_exceptions * headers["exception_bytes"],
        ]
    )
