"""Set similarity join on one tile, using multiple prefix filters (Rong et al., 2013).

Two sets that meet a Jaccard threshold share a prefix token under every global token ordering.
Each ordering therefore prunes pairs independently, and only pairs that pass all are verified.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from tidymill.llm.kernels.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tidymill.llm.kernels.hashing import mix64


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a bit matrix packed into 64-bit words, with the given (row, column) bits set."""
    stride = (shape[1] + 63) // 64
    bits = np.zeros(shape[0] * stride, "<u8")
    np.bitwise_or.at(
        bits, rows * stride + (columns >> 6), 1 << (columns & 63).astype(np.uint64)
    )
    return bits.reshape(shape[0], stride)


class PrefixIndex:
    """An inverted index from each token to the sets whose prefix contains it, for one ordering."""

    def __init__(self, prefix_tokens: np.ndarray, prefix_lengths: np.ndarray) -> None:
        vocab, self._tokens = np.unique(prefix_tokens, return_inverse=True)
        self._offsets = lengths_to_offsets(prefix_lengths)
        shape = len(vocab), len(prefix_lengths)
        self._holders = _build_bit_matrix(
            self._tokens, lengths_to_row_indices(prefix_lengths), shape
        )

    def partners(self, row: int) -> np.ndarray:
        """Return a mask of the sets that share a prefix token with set ``row``."""
        postings = self._holders[
            self._tokens[self._offsets[row] : self._offsets[row + 1]]
        ]
        bits = np.bitwise_or.reduce(postings).view(np.uint8)
        return np.unpackbits(
            bits, count=len(self._offsets) - 1, bitorder="little"
        ).view(bool)


def build_prefix_indexes(
    tokens: np.ndarray, lengths: np.ndarray, prefix_lengths: np.ndarray, orders: int
) -> list[PrefixIndex]:
    """Build prefix indexes for the input token ordering and ``orders - 1`` hashed orderings."""
    set_ids = lengths_to_row_indices(lengths)
    prefix_positions = expand_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
    permuted = (
        tokens[np.lexsort([mix64(tokens, seed), set_ids])] for seed in range(1, orders)
    )
    return [
        PrefixIndex(ordered[prefix_positions], prefix_lengths)
        for ordered in (tokens, *permuted)
    ]


def find_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    orders: int,
    candidate_filter: Callable[[int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the indices of later similar sets that pass ``candidate_filter``.

    Set ``i`` has ``sizes[i]`` tokens, but ``tokens`` holds only the ``lengths[i]`` shared with
    another set, in one global ordering. The omitted tokens sort first in every ordering.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_lengths = lengths + 1 + (-sizes * numerator // denominator)
    indexes = build_prefix_indexes(tokens, lengths, prefix_lengths, orders)
    vocab, token_ids = np.unique(tokens, return_inverse=True)
    bitsets = _build_bit_matrix(
        lengths_to_row_indices(lengths), token_ids, (len(sizes), len(vocab))
    )
    for row in range(len(sizes) - 1):
        min_overlap = -(-(sizes + sizes[row]) * numerator // (numerator + denominator))
        is_candidate = np.minimum(lengths, lengths[row]) >= min_overlap
        is_candidate &= candidate_filter(row)
        is_candidate[: row + 1] = False
        for index in indexes:
            if is_candidate.any():
                is_candidate &= index.partners(row)
        candidates = np.flatnonzero(is_candidate)
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        if len(matches := candidates[overlaps >= min_overlap[candidates]]):
            yield row, matches


def cluster_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    orders: int,
) -> np.ndarray:
    """Return the minimum label in each set's connected component.

    Sets are connected if they are similar or share a label. Pairs that are already connected skip
    verification, so a tile of near-duplicates costs about one verification per set.
    """
    labels = labels.copy()

    def has_other_label(row: int) -> np.ndarray:
        return labels != labels[row]

    for row, matches in find_similar_sets(
        tokens, lengths, sizes, threshold, orders, has_other_label
    ):
        merged_labels = np.append(labels[matches], labels[row])
        labels[np.isin(labels, merged_labels, kind="sort")] = merged_labels.min()
    return labels
