"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values is always byte-aligned, so packing and unpacking are vectorized over the
eight columns of these groups instead of processing individual values.
"""

from collections.abc import Iterator

import numpy as np

MAX_BITS = 32


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count: int, bits: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return (count * bits + 7) // 8


def _byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield each column of a group, each byte it spans, and the byte's bit offset in the value."""
    for col in range(8):
        for byte in range(col * bits // 8, packed_size(col + 1, bits)):
            yield col, byte, 8 * byte - col * bits


def pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Pack values into bytes, raising ``ValueError`` if any does not fit in ``bits`` bits."""
    if not 1 <= bits <= MAX_BITS or int(values.max(initial=0)) >> bits:
        raise ValueError(f"{values.max(initial=0)} cannot be stored in {bits} bits")
    groups = np.pad(values.astype(np.uint32), (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for col, byte, shift in _byte_overlaps(bits):
        part = groups[:, col] >> shift if shift >= 0 else groups[:, col] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.ravel()[: packed_size(len(values), bits)]


def unpack_bits(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from packed bytes."""
    if len(packed) < packed_size(count, bits):
        raise ValueError(
            f"{len(packed)} bytes are too few for {count} values of {bits} bits"
        )
    packed = np.pad(packed, (0, -len(packed) % bits)).reshape(-1, bits)
    groups = np.zeros((len(packed), 8), np.uint32)
    for col, byte, shift in _byte_overlaps(bits):
        part = packed[:, byte].astype(np.uint32)
        groups[:, col] |= part << shift if shift >= 0 else part >> -shift
    return groups.ravel()[:count] & np.uint32((1 << bits) - 1)
