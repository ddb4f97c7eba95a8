"""Suffix sorting by merge sort with logarithmic-time comparisons.

To compare two suffixes, a binary search over their polynomial prefix hashes finds the longest
common extension, and the next byte decides the order. The result is verified against the raw
bytes; if a hash collision produced a wrong order, the sort is retried with a different base.
"""

from itertools import count

import numpy as np

from tidymill.llm.kernels.arrays import expand_ranges, lengths_to_offsets

MODULUS = 2**32 - 5  # The largest 32-bit prime.


class HashComparer:
    """Vectorized comparator for the rows of a byte matrix, based on prefix hashes."""

    def __init__(self, suffixes: np.ndarray, base: int, modulus: int) -> None:
        self._suffixes = suffixes
        self._depth = suffixes.shape[1]
        hashes = np.zeros((self._depth + 1, len(suffixes)), np.uint32)
        prefix_hash = np.zeros(len(suffixes), np.uint64)
        for length, column in enumerate(np.ascontiguousarray(suffixes.T), 1):
            prefix_hash = (prefix_hash * np.uint64(base) + column) % np.uint64(modulus)
            hashes[length] = prefix_hash
        self._hashes = hashes.T.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair, comparing by hash."""
        left = left * (self._depth + 1)
        right = right * (self._depth + 1)
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidates = np.minimum(lengths + (1 << bit), self._depth)
            is_equal = (
                self._hashes[left + candidates] == self._hashes[right + candidates]
            )
            lengths = np.where(is_equal, candidates, lengths)
        return lengths

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left suffix of each pair sorts strictly before the right."""
        position = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._suffixes[left, position] < self._suffixes[right, position]


def _merge_sort(comparer: HashComparer, sizes: np.ndarray) -> np.ndarray:
    """Argsort each consecutive bucket with a bottom-up merge sort, vectorized across buckets."""
    ranks = expand_ranges(0, sizes)
    remaining = np.repeat(sizes, sizes) - ranks
    order = np.arange(len(ranks))
    width = 1
    while width < sizes.max():
        starts = np.flatnonzero((ranks & (2 * width - 1) == 0) & (remaining > width))
        starts = starts[
            comparer.is_less(order[starts + width], order[starts + width - 1])
        ]
        right_sizes = np.minimum(remaining[starts] - width, width)
        right_rows = order[expand_ranges(starts + width, right_sizes)]
        # Binary search the left run for the insertion point of each suffix in the right run.
        positions = np.repeat(starts, right_sizes)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            positions += step * ~comparer.is_less(
                right_rows, order[positions + step - 1]
            )
        positions += expand_ranges(0, right_sizes)
        is_left_slot = np.zeros(len(order), bool)
        is_left_slot[expand_ranges(starts, width + right_sizes)] = True
        is_left_slot[positions] = False
        order[is_left_slot] = order[expand_ranges(starts, np.full(len(starts), width))]
        order[positions] = right_rows
        width *= 2
    return order


def sort_suffixes(
    suffixes: np.ndarray, sizes: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within consecutive buckets of the given sizes.

    Returns the suffix array and the longest common prefix (LCP) array. Each LCP value is the exact
    length of the prefix shared with the previous entry, or -1 at the start of a bucket.
    """
    bucket_starts = lengths_to_offsets(sizes)[:-1]
    row_indices = np.arange(len(suffixes))
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(256, modulus))
        order = _merge_sort(HashComparer(suffixes, base, modulus), sizes)
        current = suffixes[order]
        previous = np.roll(current, 1, axis=0)
        is_mismatch = current != previous
        lcp = is_mismatch.argmax(axis=1)
        is_out_of_order = current[row_indices, lcp] < previous[row_indices, lcp]
        is_out_of_order[bucket_starts] = False
        if not is_out_of_order.any():
            lcp[~is_mismatch[row_indices, lcp]] = suffixes.shape[1]
            lcp[bucket_starts] = -1
            return order, lcp


class _PrefixClasses:
    """Groups the suffixes of each bucket into equivalence classes by common prefix."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        depth = max(int(lengths.max()), 1)
        suffixes = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, depth)), depth
        )[starts]
        suffixes *= np.arange(depth) < lengths[:, None]
        order, self._common = sort_suffixes(suffixes, sizes)
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))

    def at_depth(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return class ids based on the first ``depth`` bytes, for suffixes at least that long."""
        return np.cumsum(self._common < depth)[self._places[rows]]


def later_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    sizes: np.ndarray,
    ranks: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the ``length``-byte windows that also occur in an earlier context.

    Contexts must be grouped into buckets of the given sizes and sorted by ascending ``ranks``; only
    a strictly lower rank counts as earlier. Every window of a context contains its anchor position,
    and equal windows contain it at the same offset. Two windows are therefore equal if and only if
    the suffixes at their anchors match far enough to the right, and the suffixes of the reversed
    text match far enough to the left.
    """
    anchor_offsets = offsets[:-1] + anchors
    right_classes = _PrefixClasses(
        data, anchor_offsets, offsets[1:] - anchor_offsets, sizes
    )
    left_classes = _PrefixClasses(
        data[::-1], len(data) - anchor_offsets, anchors, sizes
    )
    counts = np.diff(offsets) - length + 1
    window_offsets = lengths_to_offsets(counts)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for left_length in range(int(anchors.max()) + 1):
        rows = np.flatnonzero(
            (anchors >= left_length) & (anchors - counts < left_length)
        )
        classes = left_classes.at_depth(left_length, rows) * (len(anchors) + 1)
        classes += right_classes.at_depth(length - left_length, rows)
        _, first_indices, inverse = np.unique(
            classes, return_index=True, return_inverse=True
        )
        windows = window_offsets[rows] + anchors[rows] - left_length
        is_duplicate[windows] = ranks[rows] > ranks[rows[first_indices]][inverse]
    return is_duplicate
