"""Exact top-k inner product search over buckets of similar norm (Teflioudi et al., "LEMP", 2015).

An inner product is the product of two norms and a cosine, so a query's current k-th best score and
a bucket's maximum norm define a local cosine threshold. If it exceeds 1, the bucket is skipped. If
it is high, few directions qualify, and range filters on the query's largest coordinates prune best.
If it is low, items can only be pruned by norm. The remaining candidates are scored exactly.
"""

from collections import Counter

import numpy as np

from tidymill.llm.kernels.arrays import expand_ranges, lengths_to_row_indices, find_runs

NO_SCORE = np.iinfo(np.int64).min
BUCKET_ITEMS = 1024
FOCUS_COORDINATES = 4
# Use coordinate pruning only if its first range has less than this fraction of the candidates left
# by norm pruning: individual dot products cost several times more than those in a matrix multiply.
COORDINATE_SHARE = 0.15
# Tolerance applied to bounds so that rounding errors never prune a tie.
SLACK = 1e-6
_QUERY_BATCH_SIZE = 256


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each integer vector."""
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _normalize(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(lengths, 1)[:, None]


class _Bucket:
    """Items in descending order of norm, with a sorted index for each coordinate."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lengths = lengths
        self.directions = _normalize(vectors, lengths)
        # Values lie in [-1, 1], so offsetting coordinate ``c`` by ``4 c`` yields one sorted array.
        shifted = self.directions.T + 4 * np.arange(vectors.shape[1])[:, None]
        order = np.argsort(shifted, axis=1)
        self.listed_items = order.ravel()
        self.listed_values = np.take_along_axis(shifted, order, axis=1).ravel()


class TopKSearch:
    """Tracks the top ``k`` items for each integer query vector, breaking ties by smallest ID.

    ``lower_bounds`` holds a known lower bound on each query's k-th best score. ``work`` counts
    (query, bucket) pairs by pruning strategy, as well as the inner products computed.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
        exclude_self: bool,
    ) -> None:
        self._query_ids = ids
        self._vectors = vectors
        self._floors = lower_bounds.copy()
        self._exclude_self = exclude_self
        self._lengths = l2_norms(vectors)
        directions = _normalize(vectors, self._lengths)
        self._focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        self._angles = np.arccos(
            np.take_along_axis(directions, self._focus, axis=1).clip(-1, 1)
        )
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.item_ids = np.zeros((len(ids), k), np.int64)
        self.work = Counter()

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top-k with these items, largest norm first to raise the lower bounds early."""
        norms = l2_norms(vectors)
        upper_bound = norms.max(initial=0) * self._lengths.max(initial=0) * (1 + SLACK)
        if upper_bound >= 2**63:
            raise OverflowError(
                "the vectors are too long for 64-bit scores; use a smaller scale"
            )
        # Doubles multiply much faster, and are exact while every partial sum stays below 2**53.
        exact_dtype = np.float64 if upper_bound < 2**53 else np.int64
        queries = self._vectors.astype(exact_dtype)
        order = np.argsort(-norms, kind="stable")
        for start in range(0, len(order), BUCKET_ITEMS):
            items = order[start : start + BUCKET_ITEMS]
            max_scores = self._lengths * norms[items[0]]
            active = np.flatnonzero(max_scores * (1 + SLACK) >= self._floors)
            self.work["skipped"] += len(max_scores) - len(active)
            if not len(active):
                return
            bucket = _Bucket(
                ids[items], vectors[items].astype(exact_dtype), norms[items]
            )
            for rows in np.split(
                active, range(_QUERY_BATCH_SIZE, len(active), _QUERY_BATCH_SIZE)
            ):
                self._scan_bucket(bucket, queries, rows)

    def _scan_bucket(
        self, bucket: _Bucket, queries: np.ndarray, rows: np.ndarray
    ) -> None:
        min_norms = (
            self._floors[rows] / np.maximum(self._lengths[rows], 1) * (1 - SLACK)
        )
        candidate_counts = np.searchsorted(-bucket.lengths, -min_norms, "right")
        local_threshold = min_norms / max(bucket.lengths[0], 1)
        # An item within this angle of the query has each coordinate in a range around the query's.
        max_angle = np.arccos(local_threshold.clip(-1, 1))[:, None]
        lows = np.cos(np.minimum(self._angles[rows] + max_angle, np.pi)) - SLACK
        highs = np.cos(np.maximum(self._angles[rows] - max_angle, 0)) + SLACK
        shift = 4 * self._focus[rows, 0]
        range_starts = np.searchsorted(bucket.listed_values, lows[:, 0] + shift)
        range_sizes = (
            np.searchsorted(bucket.listed_values, highs[:, 0] + shift) - range_starts
        )
        by_coordinate = (local_threshold > 0) & (
            range_sizes < COORDINATE_SHARE * candidate_counts
        )
        self.work.update(
            coordinate=int(by_coordinate.sum()), length=int((~by_coordinate).sum())
        )

        query_rows = lengths_to_row_indices(range_sizes * by_coordinate)
        items = bucket.listed_items[
            expand_ranges(range_starts, range_sizes * by_coordinate)
        ]
        values = bucket.directions[items[:, None], self._focus[rows[query_rows]]]
        is_feasible = (
            (values >= lows[query_rows]) & (values <= highs[query_rows])
        ).all(axis=1)
        query_rows = rows[query_rows[is_feasible]]
        items = items[is_feasible]
        scores = np.vecdot(queries[query_rows], bucket.vectors[items]).astype(np.int64)
        self._offer(query_rows, bucket.ids[items], scores)
        self.work["products"] += len(scores)
        self._multiply(
            bucket, queries, rows[~by_coordinate], candidate_counts[~by_coordinate]
        )

    def _multiply(
        self,
        bucket: _Bucket,
        queries: np.ndarray,
        rows: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> None:
        count = candidate_counts.max(initial=0)
        k = self.scores.shape[1]
        scores = (queries[rows] @ bucket.vectors[:count].T).astype(np.int64)
        self.work["products"] += scores.size
        if self._exclude_self:
            scores[self._query_ids[rows, None] == bucket.ids[:count]] = NO_SCORE
        lower_bounds = self._floors[rows]
        if count > k:
            lower_bounds = np.maximum(
                lower_bounds, np.partition(scores, -k, axis=1)[:, -k]
            )
        query_rows, items = np.nonzero(scores >= lower_bounds[:, None])
        self._offer(rows[query_rows], bucket.ids[items], scores[query_rows, items])

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self._floors[rows]
        if self._exclude_self:
            is_candidate &= ids != self._query_ids[rows]
        changed = np.unique(rows[is_candidate])
        k = self.scores.shape[1]
        rows = np.append(rows[is_candidate], np.repeat(changed, k))
        ids = np.append(ids[is_candidate], self.item_ids[changed])
        scores = np.append(scores[is_candidate], self.scores[changed])
        order = np.lexsort([ids, ~scores, rows])
        top_k = order[find_runs(rows[order])[0][:, None] + np.arange(k)]
        self.scores[changed], self.item_ids[changed] = scores[top_k], ids[top_k]
        self._floors[changed] = np.maximum(
            self._floors[changed], self.scores[changed, -1]
        )
