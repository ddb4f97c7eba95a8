"""Brute-force Python reference implementations of the operators, without pruning or indexes."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def flags_to_spans(flags) -> list[tuple[int, int]]:
    """Return the start and length of each run of true flags."""
    spans, start = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(start, length)] * flag
        start += length
    return spans


def line_keep_flags(rows, min_documents=10, min_length=1, keep_first=False) -> dict:
    """Map each row to its per-line keep flags."""
    keys = {
        row: [line.strip().lower() for line in _to_bytes(row[1]).split(b"\n")]
        for row in rows
    }
    locations = defaultdict(set)
    for (doc_id, _), lines in keys.items():
        for line_no, key in enumerate(lines):
            if doc_id is not None and len(key.decode()) >= min_length:
                locations[key].add((doc_id, line_no))
    common = {
        key: min(locs)
        for key, locs in locations.items()
        if len(dict(locs)) >= min_documents
    }
    return {
        row: [
            row[0] is None
            or key not in common
            or (keep_first and common[key] == (row[0], line_no))
            for line_no, key in enumerate(lines)
        ]
        for row, lines in keys.items()
    }


def removed_bytes(rows, length=100) -> dict:
    """Map each row to its per-byte removal flags. Rows sharing an id must have the same text."""
    seen = set()
    removed = {row: [False] * len(_to_bytes(row[1])) for row in rows}
    for row in sorted(row for row in removed if row[0] is not None):
        data = _to_bytes(row[1])
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[row][start : start + length] = [True] * length
            seen.add(data[start : start + length])
    return removed


def removed_words(rows, window=35) -> dict:
    """Map each row to its per-word removal flags."""

    def get_ngrams(row):
        words = _to_bytes(row[1]).split() if row[0] is not None else []
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for row in rows for ngram in get_ngrams(row))
    removed = {row: [False] * len(_to_bytes(row[1]).split()) for row in rows}
    for row in removed:
        for start, ngram in enumerate(get_ngrams(row)):
            if counts[ngram] > 1:
                removed[row][start : start + window] = [True] * window
    return removed


def shingles(text, size=5) -> set:
    """Return the distinct word shingles of a text."""
    words = _to_bytes(text).lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard_components(rows, threshold="0.8", size=5) -> dict:
    """Map each id to its connected component using all-pairs Jaccard similarity."""
    shingle_sets = [
        (doc_id, shingles(text, size)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(threshold)
    ]
    return connected_components(dict(shingle_sets), edges)


def is_finite(vector) -> bool:
    """Return whether a vector is non-null and all its components are finite."""
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_links(rows, threshold=0.93) -> list[tuple]:
    """Return same-label id pairs meeting the cosine threshold, from (id, vector, label) rows."""
    groups = defaultdict(list)
    for vec_id, vector, label in rows:
        if None not in (vec_id, label) and is_finite(vector) and any(vector):
            groups[label, len(vector)].append((vec_id, vector))
    edges = []
    for members in groups.values():
        ids, vectors = zip(*members)
        normed = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(normed @ normed.T >= threshold)
            if a < b
        ]
    return edges


def top_k(queries, items, k=10, exclude_self=True) -> list[tuple]:
    """Return top-k ``(query_id, rank, item_id, score)`` rows using arbitrary-precision integers."""

    def quantize(rows):
        valid_rows = (row for row in rows if row[0] is not None and is_finite(row[1]))
        return [(row[0], [math.floor(1024 * x) for x in row[1]]) for row in valid_rows]

    results, items = [], quantize(items)
    for query_id, query in quantize(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, item)), item_id)
            for item_id, item in items
            if not (exclude_self and item_id == query_id)
        )
        results += [
            (query_id, n, item, -score) for n, (score, item) in enumerate(scored[:k], 1)
        ]
    return results


def _to_bytes(text) -> bytes:
    return (text or "").encode()
