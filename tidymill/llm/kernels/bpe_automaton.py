"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with one state that accepts every base symbol. Each merge ``left + right`` then
adds an arc for the merged token wherever ``left`` could be followed by ``right``, and redirects the
``left`` arcs to a new state that has no arc for ``right``.

All arcs with the same label lead to the same state, so the transition table only needs to store
each state's forbidden labels. Labels are numbered so that each merge forbids one contiguous range,
and the table stores the bounds of those ranges.

Every word, and each of its prefixes, corresponds to exactly one path. Encoding takes a single pass:
an Aho-Corasick automaton finds the labels that end at each symbol, and the transition table
determines which one extends the path of the preceding prefix. No merges are applied at runtime.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from tidymill.llm.kernels.arrays import lengths_to_offsets

# Maximum word length for the vectorized loop; a longer word would keep it running for just one row.
LOCKSTEP_SYMBOLS = 96

Merge = tuple[int, int, int]


def _number_labels(
    symbol_count: int, pairs: list[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Number symbols and merges in preorder, so each token is followed by its right extensions.

    Later merges come first, so the labels a merge forbids (its right operand and that operand's
    later extensions) form a range starting at the operand. Returns the labels and range widths.
    """
    sizes = [1] * (symbol_count + len(pairs))
    offsets = [0] * len(pairs)
    widths = [0] * len(pairs)
    for rank in reversed(range(len(pairs))):
        left, right = pairs[rank]
        offsets[rank] = sizes[left]
        sizes[left] += sizes[symbol_count + rank]
        widths[rank] = sizes[right]
    labels = lengths_to_offsets(sizes[:symbol_count])[:-1].tolist()
    for (left, _), offset in zip(pairs, offsets):
        labels.append(labels[left] + offset)
    return labels, widths


def _add_range(bounds: list[int], low: int, high: int) -> list[int]:
    """Add ``[low, high)`` to an interval set represented as a sorted list of bounds."""
    first = bisect_left(bounds, low)
    last = bisect_right(bounds, high)
    return (
        bounds[:first]
        + [low] * (first % 2 == 0)
        + [high] * (last % 2 == 0)
        + bounds[last:]
    )


class _LabelMatcher:
    """An Aho-Corasick automaton whose patterns are the labels' symbol sequences.

    Nodes are numbered breadth first, so arc ``i`` of the sorted ``arcs`` leads to node ``i + 1``.
    ``longest`` is the longest label that ends at a node, and ``shorter`` a label's longest suffix.
    """

    def __init__(
        self, patterns: dict[int, str], symbol_count: int, label_count: int
    ) -> None:
        prefixes = {
            word[:end] for word in patterns.values() for end in range(len(word) + 1)
        }
        prefixes = sorted(sorted(prefixes), key=len)
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        labels = {word: label for label, word in patterns.items()}
        arcs = []
        fallback = [0]
        longest = [-1]
        shorter = [-1] * label_count
        for prefix in prefixes[1:]:
            arcs.append(nodes[prefix[:-1]] * symbol_count + ord(prefix[-1]))
            suffix = prefix[1:]
            while suffix not in nodes:
                suffix = suffix[1:]
            fallback.append(nodes[suffix])
            longest.append(labels.get(prefix, longest[nodes[suffix]]))
            if prefix in labels:
                shorter[labels[prefix]] = longest[nodes[suffix]]
        self.symbol_count = symbol_count
        self.arcs = np.array([*arcs, len(prefixes) * symbol_count])
        self.fallback, self.longest, self.shorter = map(
            np.array, (fallback, longest, shorter)
        )

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance the automaton by one symbol for each word in a batch."""
        next_nodes = np.empty_like(nodes)
        pending = np.arange(len(nodes))
        while len(pending):
            arc_keys = nodes * self.symbol_count + symbols[pending]
            arcs = np.searchsorted(self.arcs, arc_keys)
            next_nodes[pending] = arcs + 1
            is_missing = self.arcs[arcs] != arc_keys
            pending = pending[is_missing]
            nodes = self.fallback[nodes[is_missing]]
        return next_nodes


class BpeAutomaton:
    """A BPE encoder compiled from base symbol token ids and ``(left, right, merged)`` id triples."""

    def __init__(self, symbol_ids: Sequence[int], merges: Sequence[Merge]) -> None:
        symbol_count = len(symbol_ids)
        token_to_index = {token: symbol for symbol, token in enumerate(symbol_ids)}
        pairs = []
        for rank, (left, right, merged) in enumerate(merges):
            if left not in token_to_index or right not in token_to_index:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            pairs.append((token_to_index[left], token_to_index[right]))
            token_to_index.setdefault(merged, symbol_count + rank)
        labels, widths = _number_labels(symbol_count, pairs)
        patterns = {labels[symbol]: chr(symbol) for symbol in range(symbol_count)}
        # A state is a list of forbidden label bounds; labels with the same target share one list.
        targets = dict.fromkeys(patterns, [])
        for rank, (left, right) in enumerate(pairs):
            left, right, merged = (
                labels[left],
                labels[right],
                labels[symbol_count + rank],
            )
            is_reachable = left in targets and right in targets
            if not is_reachable or bisect_right(targets[left], right) % 2:
                continue
            if token_to_index[merges[rank][2]] != symbol_count + rank:
                raise ValueError(
                    f"merge {rank} makes a token that an earlier merge also names"
                )
            patterns[merged] = patterns[left] + patterns[right]
            targets[merged] = targets[right]
            targets[left] = _add_range(targets[left], right, right + widths[rank])

        self._matcher = _LabelMatcher(patterns, symbol_count, len(labels))
        self._token_ids = np.zeros(len(labels), np.uint32)
        self._token_ids[labels] = [*symbol_ids, *(merged for _, _, merged in merges)]
        self._lengths = np.array(
            [len(patterns.get(label, "")) for label in range(len(labels))]
        )
        self._tabulate(targets, len(labels))

    def _tabulate(self, targets: dict[int, list[int]], label_count: int) -> None:
        """Flatten the transition table and record the row offset of each label's target state."""
        states = {id(bounds): bounds for bounds in targets.values()}
        rows = {state: index * (label_count + 1) for index, state in enumerate(states)}
        self._target_rows = np.zeros(label_count, np.int64)
        self._target_rows[list(targets)] = [
            rows[id(bounds)] for bounds in targets.values()
        ]
        self._bounds = np.concatenate(
            [
                rows[state] + np.array(bounds, np.int64)
                for state, bounds in states.items()
            ]
        )

    def _has_arc(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, rows + labels, "right") % 2 == 0

    def _trace_many(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        path: np.ndarray,
    ) -> None:
        """Write each word's labels into ``path``, each at the position of its last symbol."""
        end_labels = np.zeros(len(symbols), np.int64)
        positions = starts
        active_lengths = lengths
        nodes = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            is_active = active_lengths > depth
            positions = positions[is_active]
            active_lengths = active_lengths[is_active]
            nodes = self._matcher.step(nodes[is_active], symbols[positions + depth])
            pending = positions + depth
            labels = self._matcher.longest[nodes]
            while len(pending):
                end_labels[pending] = labels
                # The start state has an arc for every label.
                has_predecessor = self._lengths[labels] <= depth
                pending = pending[has_predecessor]
                labels = labels[has_predecessor]
                rows = self._target_rows[end_labels[pending - self._lengths[labels]]]
                is_rejected = ~self._has_arc(rows, labels)
                pending = pending[is_rejected]
                labels = self._matcher.shorter[labels[is_rejected]]
        positions = starts + lengths - 1
        while (in_bounds := positions >= starts).any():
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            path[positions] = end_labels[positions]
            positions = positions - self._lengths[end_labels[positions]]

    def _trace_one(self, symbols: np.ndarray, path: np.ndarray) -> None:
        """Take the same transitions as :meth:`_trace_many` for a single word of any length."""
        matcher = self._matcher
        tables = matcher.arcs, matcher.fallback, matcher.longest, matcher.shorter
        arcs, fallback, longest, shorter = map(memoryview, tables)
        bounds, rows, lengths = map(
            memoryview, (self._bounds, self._target_rows, self._lengths)
        )
        end_labels, node = [], 0
        for symbol in symbols.tolist():
            arc_key = node * matcher.symbol_count + symbol
            while arcs[arc := bisect_left(arcs, arc_key)] != arc_key:
                node = fallback[node]
                arc_key = node * matcher.symbol_count + symbol
            node = arc + 1
            label = longest[node]
            while lengths[label] <= len(end_labels):
                if (
                    bisect_right(bounds, rows[end_labels[-lengths[label]]] + label) % 2
                    == 0
                ):
                    break
                label = shorter[label]
            end_labels.append(label)
        position = len(end_labels) - 1
        while position >= 0:
            path[position] = end_labels[position]
            position -= lengths[end_labels[position]]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words from a flat symbol array, returning token ids and per-word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        path = np.full(len(symbols), -1)
        is_long = lengths > LOCKSTEP_SYMBOLS
        self._trace_many(symbols, starts[~is_long], lengths[~is_long], path)
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            self._trace_one(symbols[start:end], path[start:end])
        token_ends = np.flatnonzero(path >= 0)
        return self._token_ids[path[token_ends]], np.searchsorted(token_ends, offsets)
