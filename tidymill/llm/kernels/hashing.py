"""Vectorized tokenization and sliding-window hashing of words or bytes for batches of texts."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tidymill.llm.kernels.arrays import binary_array, extract_ranges, flatten_bytes

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this length are hashed in vectorized 8-byte passes; longer ones individually.
_SHORT_WORD_BYTES = 64


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values; the seed selects the permutation."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(
    hashes: np.ndarray, length: int, covered: int = 1, seed: int = 0
) -> np.ndarray:
    """Hash every window of size ``length`` by combining hashes of windows of size ``covered``."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:], seed)
        covered += step
    return hashes


def span_hashes(
    hashes: np.ndarray,
    covered: int,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    max_length: int,
) -> np.ndarray:
    """Hash spans of ``covered`` to ``max_length`` units from ``covered``-unit window hashes."""
    result = np.full(len(starts), lengths, np.uint64)
    for offset in range(0, max_length, covered):
        result = mix64(
            result * _GOLDEN + hashes[starts + np.minimum(offset, lengths - covered)]
        )
    return result


def byte_window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes. ``data`` must hold at least ``length`` bytes."""
    if length < 8:
        return window_hashes(mix64(data.astype(np.uint64)), length)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return window_hashes(mix64(uint64_windows), length, covered=8)


def minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each window, taking the leftmost on ties.

    The minimizer depends only on the window's content, and adjacent windows usually share it.
    """
    keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` contains the words in
    ``offsets[i]:offsets[i + 1]``, and its bytes begin at ``text_offsets[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = flatten_bytes(texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as a binary array, and each word's index into it."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words_and_gaps = binary_array(self.data, boundaries)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        # XOR with 0x20 maps only spaces to zero, so words can be zero-padded unambiguously.
        flipped = np.zeros(len(self.data) + 8, np.uint8)
        np.bitwise_xor(self.data, 0x20, out=flipped[:-8])
        uint64_windows = np.ndarray(len(self.data), "<u8", flipped, strides=(1,))

        def read_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_windows[starts] & _BYTE_PREFIX_MASKS.take(
                remaining, mode="clip"
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_blocks(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_blocks = read_blocks(self.starts[pending] + offset, remaining)
            hashes[pending] = mix64(hashes[pending] + next_blocks)
            pending = pending[remaining > 8]
        long_words = extract_ranges(
            self.data, self.starts[pending], lengths[pending]
        ).to_pylist()
        hashes[pending] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
        return hashes
