"""Hierarchical navigable small-world graphs (Malkov and Yashunin, 2018) over one shard's vectors.

Nodes are numbered in random order, and layer ``l`` holds the first ``n / degree**l`` of them, so
node 0 is the entry point. Searches are vectorized across queries. Nodes are inserted in batches,
with candidate neighbours drawn from both the existing graph and the batch. A missing link is -1.
"""

import numpy as np

from tidymill.llm.kernels.arrays import (
    union_components,
    expand_ranges,
    lengths_to_row_indices,
    find_runs,
)

BATCH_SIZE = 256
# A beam entry packs the distance bits, the node ID and an "expanded" flag into one integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max
# Beam results up to this far below the threshold are still verified, along with their components.
_MARGIN = 0.02


def _pack_entries(
    similarities: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    distances = (
        np.maximum(1 - similarities, 0, dtype=np.float32)
        .view(np.int32)
        .astype(np.int64)
    )
    return np.where(
        is_valid, distances << 32 | nodes.astype(np.int64) << 1, _EMPTY_ENTRY
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, -1, (entries & 0xFFFFFFFF) >> 1)


def _unpack_similarities(entries: np.ndarray) -> np.ndarray:
    distances = (entries >> 32).astype(np.int32).view(np.float32)
    return np.where(entries == _EMPTY_ENTRY, -np.inf, 1 - distances)


class Hnsw:
    """An HNSW index of unit vectors. ``layers[l][node]`` lists neighbours, bottom layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Hnsw":
        """Index all vectors, with ``degree`` links per node and twice that in the bottom layer."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + BATCH_SIZE, len(vectors))), degree, beam
            )
        return graph

    def _score(
        self, queries: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
    ) -> np.ndarray:
        vectors = self.vectors.take(nodes, axis=0)
        return _pack_entries((vectors @ queries[:, :, None])[:, :, 0], nodes, is_valid)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(links) + 1), bool)
        is_visited[:, -1] = is_visited[active[:, None], entry_points] = True
        results = np.full((len(queries), beam), _EMPTY_ENTRY)
        results[:, : entry_points.shape[1]] = np.sort(
            self._score(queries, entry_points, entry_points >= 0)
        )[:, :beam]
        while len(active):
            beams = results[active]
            rows = np.arange(len(active))
            nearest = (beams & 1).argmin(axis=1)
            neighbours = links[_unpack_nodes(beams[rows, nearest])]
            beams[rows, nearest] |= 1
            is_new = ~is_visited[active[:, None], neighbours]
            is_visited[active[:, None], neighbours] = True
            beams = np.hstack([beams, self._score(queries[active], neighbours, is_new)])
            results[active] = beams = np.sort(beams)[:, :beam]
            active = active[(beams & 1).min(axis=1) == 0]
        return results

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their similarities."""
        queries = queries.astype(np.float32)
        entry_points = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            entry_points = _unpack_nodes(
                self._search_layer(links, queries, entry_points, 1)
            )
        results = self._search_layer(self.layers[0], queries, entry_points, beam)
        return _unpack_nodes(results), _unpack_similarities(results)

    def _diverse(self, candidates: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Select up to ``max_neighbours`` sorted candidates with the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected one than to the base node.
        """
        vectors = self.vectors[_unpack_nodes(candidates)]
        base_similarities = _unpack_similarities(candidates)
        occludes = vectors @ vectors.transpose(0, 2, 1) > base_similarities[:, None, :]
        is_selected = candidates != _EMPTY_ENTRY
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                occludes[:, i, i + 1 :] & is_selected[:, i, None]
            )
        return np.sort(np.where(is_selected, candidates, _EMPTY_ENTRY))[
            :, :max_neighbours
        ]

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[batch]
        batch_entries = _pack_entries(
            vectors @ vectors.T, batch[None, :], batch[:, None] != batch[None, :]
        )
        entry_points = np.zeros((len(batch), 1), np.int64)
        for links in reversed(self.layers):
            insert_count = int(np.searchsorted(batch, len(links)))
            results = np.full((len(batch), beam), _EMPTY_ENTRY)
            if batch[0] > 0:
                results = self._search_layer(
                    links, vectors, entry_points, beam if insert_count else 1
                )
                entry_points = _unpack_nodes(results)
            if insert_count:
                candidates = np.sort(
                    np.hstack([results, batch_entries[:, :insert_count]])[:insert_count]
                )[:, :beam]
                selected = self._diverse(candidates, degree)
                links[batch[:insert_count], : selected.shape[1]] = _unpack_nodes(
                    selected
                )
                self._link_back(links, batch[:insert_count], selected)

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add the reverse of each new link and prune adjacency lists that overflow."""
        rows, columns = np.nonzero(selected != _EMPTY_ENTRY)
        sources = sources[rows]
        entries = selected[rows, columns]
        max_degree = links.shape[1]
        is_missing = (links[_unpack_nodes(entries)] != sources[:, None]).all(axis=1)
        sources = sources[is_missing]
        entries = entries[is_missing]
        order = np.lexsort([entries, _unpack_nodes(entries)])
        run_starts, counts = find_runs(_unpack_nodes(entries[order]))
        targets = _unpack_nodes(entries[order[run_starts]])
        counts = np.minimum(counts, max_degree)
        incoming = np.full((len(targets), counts.max(initial=0)), -1, np.int32)
        nearest = order[expand_ranges(run_starts, counts)]
        incoming[lengths_to_row_indices(counts), expand_ranges(0, counts)] = sources[
            nearest
        ]
        merged = np.sort(np.hstack([links[targets], incoming]))[:, ::-1]
        links[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero((merged[:, max_degree:] >= 0).any(axis=1))
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            candidates = self._score(
                self.vectors[targets[rows]], merged[rows], merged[rows] >= 0
            )
            links[targets[rows]] = _unpack_nodes(
                self._diverse(np.sort(candidates), max_degree)
            )


class RangeSearch:
    """Finds indexed unit vectors within a cosine threshold of a query, with no result limit.

    Beam search returns a bounded number of nodes, so the graph is split into connected components
    over the links that meet the threshold. A query that is close to any node of a component is
    verified against the whole component in double precision.
    """

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], threshold: float
    ) -> None:
        self._vectors = vectors
        self._threshold = threshold
        self._graph = Hnsw(vectors, layers)
        self._clumps = np.arange(len(vectors))
        for neighbours in layers[0].T:
            similarities = np.vecdot(
                self._graph.vectors, self._graph.vectors[neighbours]
            )
            sources = np.flatnonzero(
                (neighbours >= 0) & (similarities >= threshold - _MARGIN)
            )
            self._clumps = union_components(self._clumps, sources, neighbours[sources])

    def links(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return verified (query, node) pairs. Exact if ``beam`` is at least the shard size."""
        is_reached = np.full(
            (len(queries), len(self._vectors)), beam >= len(self._vectors)
        )
        if beam < len(self._vectors):
            nodes, similarities = self._graph.search(queries, beam)
            rows, columns = np.nonzero(similarities >= self._threshold - _MARGIN)
            is_reached[rows, self._clumps[nodes[rows, columns]]] = True
        candidates = np.flatnonzero(is_reached.any(axis=0)[self._clumps])
        is_match = queries @ self._vectors[candidates].T >= self._threshold
        rows, columns = np.nonzero(is_match & is_reached[:, self._clumps[candidates]])
        return rows, candidates[columns]

    def _probes(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Perturb sampled vectors to just within the threshold, where recall is hardest."""
        origins = self._vectors[rng.integers(len(self._vectors), size=count)]
        orthogonal = rng.standard_normal(origins.shape)
        orthogonal -= origins * np.vecdot(orthogonal, origins)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = min(self._threshold + 1e-6, 1)
        return cosine * origins + np.sqrt(1 - cosine**2) * orthogonal

    def audited_beam(
        self, queries: np.ndarray, beam: int, min_recall: float, audit_size: int
    ) -> tuple[int, float]:
        """Double the beam width until recall reaches ``min_recall``; return the width and recall.

        Recall is measured against brute force on a sample of real queries and, since most of those
        have no matches, on synthetic probes that each have one. The result is the minimum of the
        per-pair and mean per-query recall across both sets.
        """
        rng = np.random.default_rng(0)
        sample = queries[rng.permutation(len(queries))[:audit_size]]
        query_batches = [sample, self._probes(audit_size, rng)]
        exact_counts = [
            (batch @ self._vectors.T >= self._threshold).sum(axis=1)
            for batch in query_batches
        ]
        while True:
            recall = 1.0
            for batch, expected in zip(query_batches, exact_counts):
                if expected.any():
                    retrieved = np.bincount(
                        self.links(batch, beam)[0], minlength=len(batch)
                    )
                    macro_recall = np.mean(
                        retrieved[expected > 0] / expected[expected > 0]
                    )
                    recall = min(recall, retrieved.sum() / expected.sum(), macro_recall)
            if recall >= min_recall or beam >= len(self._vectors):
                return beam, float(recall)
            beam *= 2
