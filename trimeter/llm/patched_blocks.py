"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores ``BLOCK`` values relative to their minimum, ``base``. Its bit ``width`` is chosen to fit a given
percentile of the values, and values that need more bits are exceptions. The byte layout of a block is:

1. ``width`` bit planes, least significant first, each with one bit per value;
2. the position of each exception in the block, as one byte;
3. the bits of each exception above ``width``, in ``patch_bytes`` little-endian bytes.

An index stores each block's ``start``, ``base``, ``width``, ``n_exceptions`` and ``patch_bytes``, so blocks can be
decoded independently.
"""

import math

import numpy as np

from trimeter.llm.batches import sizes_to_offsets

BLOCK = 256
BLOCK_INDEX_DTYPE = np.dtype(
    [
        ("start", "<i8"),
        ("base", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("patch_bytes", "u1"),
    ]
)

_PLANE_BYTES = BLOCK // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array as a block index and bytes. A partial last block is padded with its own minimum."""
    n_blocks = math.ceil(len(values) / BLOCK)
    padding = np.full(
        n_blocks * BLOCK - len(values), values[(n_blocks - 1) * BLOCK :].min()
    )
    blocks = np.concatenate([values, padding], dtype="<u4").reshape(n_blocks, BLOCK)
    index = np.zeros(n_blocks, BLOCK_INDEX_DTYPE)
    index["base"] = blocks.min(axis=1)
    blocks -= index["base"][:, None]
    rank = math.ceil(percentile / 100 * BLOCK) - 1
    index["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])

    high_bits = blocks >> index["width"].astype("<u4")[:, None]
    exceptions = np.flatnonzero(high_bits != 0)
    index["n_exceptions"] = np.bincount(exceptions // BLOCK, minlength=n_blocks)
    index["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    planes = np.empty((n_blocks, index["width"].max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            octets = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(
            octets & (1 << bit % 8), bitorder="little"
        ).reshape(n_blocks, _PLANE_BYTES)

    sections, has_plane, has_patch_byte = _block_layout(index)
    data = np.empty(len(sections), np.uint8)
    data[sections == 0] = planes[has_plane].ravel()
    data[sections == 1] = exceptions % BLOCK
    data[sections == 2] = (
        high_bits.ravel()[exceptions].view(np.uint8).reshape(-1, 4)[has_patch_byte]
    )
    index["start"] = sizes_to_offsets(block_sizes(index))[:-1]
    return index, data


def decode_blocks(index: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks from their index entries and bytes. The result includes any padding."""
    sections, has_plane, has_patch_byte = _block_layout(index)
    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    planes[has_plane] = data[sections == 0].reshape(-1, _PLANE_BYTES)
    values = np.repeat(index["base"], BLOCK)
    for start_bit in range(0, planes.shape[1], 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, planes.shape[1])):
            octets |= np.unpackbits(planes[:, bit], bitorder="little") * np.uint8(
                1 << bit % 8
            )
        values += octets.astype("<u4") << start_bit

    patches = np.zeros(has_patch_byte.shape, np.uint8)
    patches[has_patch_byte] = data[sections == 2]
    block_idx = np.repeat(np.arange(len(index)), index["n_exceptions"])
    values[block_idx * BLOCK + data[sections == 1]] += (
        patches.view("<u4").ravel() << index["width"][block_idx]
    )
    return values


def block_sizes(index: np.ndarray) -> np.ndarray:
    """Return the encoded size of each block in bytes."""
    return _section_sizes(index).sum(axis=1)


def _section_sizes(index: np.ndarray) -> np.ndarray:
    width = index["width"].astype(np.int64)
    n_exceptions = index["n_exceptions"].astype(np.int64)
    return np.column_stack(
        [width * _PLANE_BYTES, n_exceptions, n_exceptions * index["patch_bytes"]]
    )


def _block_layout(index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's section (0 to 2), a mask of each block's bit planes and a mask of each exception's bytes."""
    sections = np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(index)), _section_sizes(index).ravel()
    )
    has_plane = np.arange(index["width"].max()) < index["width"][:, None]
    has_patch_byte = (
        np.arange(4) < np.repeat(index["patch_bytes"], index["n_exceptions"])[:, None]
    )
    return sections, has_plane, has_patch_byte


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
