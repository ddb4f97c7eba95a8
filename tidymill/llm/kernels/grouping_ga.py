"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), on one island's population.

Genes represent bins rather than items. A packing is stored as one bin ID per item, with items
sorted by descending length and bin IDs numbered consecutively.
"""

from bisect import bisect_left, insort

import numpy as np

# Maximum number of bins emptied per mutation; selection is weighted by free capacity.
_MUTATED_BINS = 6
# Maximum number of swaps between unassigned and assigned items per offspring.
_MAX_SWAPS = 200
_MAX_INJECTED_BINS = 32


class PackingProblem:
    """A bin packing instance with item ``lengths`` in descending order and a fixed ``capacity``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._rng = rng
        volume_bound = -(-int(self._lengths.sum()) // capacity)
        self.lower_bound = max(
            volume_bound, int((2 * self._lengths > capacity).sum()), 1
        )

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return (bin count, -sum of squared loads); uneven loads are closer to freeing a bin."""
        loads = self._fills(bins)
        return len(loads), -int(loads @ loads)

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in the given order, to the fullest bin with enough free capacity."""
        free_space = self._capacity - self._fills(bins)
        open_bins = np.flatnonzero(free_space >= self._lengths[-1])
        sorted_bins = np.sort(free_space[open_bins] << 32 | open_bins).tolist()
        next_bin, assignments = len(free_space), []
        for length in self._lengths[items].tolist():
            position = bisect_left(sorted_bins, length << 32)
            if position == len(sorted_bins):
                entry = self._capacity << 32 | next_bin
                next_bin = next_bin + 1
            else:
                entry = sorted_bins.pop(position)
            insort(sorted_bins, entry - (length << 32))
            assignments.append(entry & 0xFFFFFFFF)
        bins[items] = assignments
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing by randomized best-fit decreasing; zero noise is plain BFD."""
        noisy_lengths = self._lengths * (
            1 + noise * self._rng.standard_normal(len(self._lengths))
        )
        return self._best_fit(
            np.full(len(noisy_lengths), -1), np.argsort(-noisy_lengths, kind="stable")
        )

    def _swap_in(self, bins: np.ndarray) -> None:
        """Swap unassigned items with shorter assigned ones to fill bins and ease reinsertion."""
        free_space = np.append(self._capacity - self._fills(bins), 0)
        assigned = np.flatnonzero(free_space[bins] > 0)
        unassigned = self._rng.permutation(np.flatnonzero(bins < 0)).tolist()
        for _ in range(_MAX_SWAPS):
            if not unassigned or not len(assigned):
                return
            item = unassigned.pop()
            gains = self._lengths[item] - self._lengths[assigned]
            free_after_swap = free_space[bins[assigned]] - gains
            candidates = np.flatnonzero((gains > 0) & (free_after_swap >= 0))
            if len(candidates):
                best = candidates[free_after_swap[candidates].argmin()]
                evicted, assigned[best] = assigned[best], item
                bins[item], bins[evicted] = bins[evicted], -1
                free_space[bins[item]] = free_after_swap[best]
                unassigned.append(evicted)

    def child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create an offspring: inject well-filled donor bins, mutate, and repair with best fit."""
        donor_loads = self._fills(donor)
        parent_loads = self._fills(parent)
        # Prefer well-filled donor bins whose items are in underfilled bins of the parent.
        min_parent_loads = np.full(len(donor_loads), self._capacity)
        np.minimum.at(min_parent_loads, donor, parent_loads[parent])
        is_eligible = (donor_loads >= np.median(donor_loads)) & (
            donor_loads > min_parent_loads
        )
        limit = self._rng.integers(1, _MAX_INJECTED_BINS + 1)
        is_injected = np.isin(
            donor, self._rng.permutation(np.flatnonzero(is_eligible))[:limit]
        )

        # Empty the parent bins that would duplicate an injected item, plus a few more as mutation.
        waste = (self._capacity + 1 - parent_loads) * self._rng.exponential(
            size=len(parent_loads)
        )
        mutated_bins = np.argsort(-waste)[: self._rng.integers(1, _MUTATED_BINS + 1)]
        is_emptied = np.zeros(len(parent_loads), bool)
        is_emptied[parent[is_injected]] = is_emptied[mutated_bins] = True
        bins = np.where(is_emptied[parent], -1, parent)
        bins[is_injected] = donor[is_injected] + len(parent_loads)
        self._swap_in(bins)
        return self._best_fit(bins, np.flatnonzero(bins < 0))

    def evolve(
        self, packings: list[np.ndarray], population_size: int, offspring_count: int
    ) -> list[np.ndarray]:
        """Generate up to ``offspring_count`` offspring and return the packings, best first.

        Stops early if a packing is provably optimal. To preserve diversity, an offspring is
        discarded if the population already contains a packing with the same cost.
        """
        population = {
            self.cost(bins): bins for bins in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(offspring_count):
            ranked = sorted(population)[:population_size]
            if ranked[0][0] <= self.lower_bound:
                return [population[ranked[0]]]
            population = {cost: population[cost] for cost in ranked}
            # Select the parent by binary tournament and the donor uniformly at random.
            *tournament, donor = self._rng.integers(len(ranked), size=3)
            offspring = self.child(
                population[ranked[min(tournament)]], population[ranked[donor]]
            )
            population.setdefault(self.cost(offspring), offspring)
        return [population[cost] for cost in sorted(population)[:population_size]]
