"""Tests for splitting documents into pieces and packing them into sequences."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    make_overlapping_corpus,
    make_documents_frame,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_frame
from tidymill.llm.kernels.grouping_ga import PackingProblem
from tidymill.llm.packing import (
    EvolutionSettings,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tidymill.llm.support.tokens import resolve_tokenizer_path

VOCABULARY = "word_bpe_49k.json"


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Return triplets of lengths that exactly fill bins of 1000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def group_by_sequence(rows, capacity: int, length_column: str = "length") -> dict:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and fits capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row[length_column])):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate(
            (piece[length_column] for piece in pieces), initial=0
        )
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def test_crossover_produces_valid_packing_and_inherits_donor_bins():
    lengths = make_triplet_lengths(40)
    problem = PackingProblem(lengths, 1000, np.random.default_rng(0))
    host = problem.founder(0)
    donor = problem.founder(0.3)

    def get_bins(assignment):
        return {
            tuple(np.flatnonzero(assignment == bin_id)) for bin_id in set(assignment)
        }

    for _ in range(20):
        child = problem.child(host, donor)
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000
    children = [problem.child(host, donor) for _ in range(5)]
    assert any(get_bins(child) & get_bins(donor) - get_bins(host) for child in children)


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_lengths(100)
    best_fit_bins = (
        PackingProblem(lengths, 1000, np.random.default_rng(0)).founder(0).max() + 1
    )
    pieces_df = with_clashing_columns(
        make_frame(spark, "tokens long", zip(lengths.tolist()))
    )
    packed, rerun = (
        pack_pieces(pieces_df, 1000, length_column="tokens").collect() for _ in "12"
    )
    assert sorted(row.tokens for row in packed) == sorted(lengths)
    assert all((row.key, row.length) == ("key", "length") for row in packed)
    assert len(group_by_sequence(packed, 1000, "tokens")) <= 103 < 110 < best_fit_bins
    assert sorted(packed) == sorted(rerun)


def test_splits_only_oversized_documents_and_packs_pieces_intact(spark, small_batches):
    rows = make_overlapping_corpus(0) + [
        (1, "word " * 255),
        (2, "word " * 256),
        (4, "word " * 99_999),
    ]
    path = resolve_tokenizer_path(VOCABULARY)
    capacity = 256
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    pieces_df = tokenize_and_split(make_documents_frame(spark, rows), path, 1, capacity)
    packed_df = pack_pieces(
        pieces_df, capacity, EvolutionSettings(pool_size=50, children=10)
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequences = group_by_sequence(packed_rows, capacity)
    assert len(sequences) < 1.03 * sum(row.length for row in packed_rows) / capacity
    assert {
        row.sequence_id: row[1:] for row in assemble_sequences(packed_df).collect()
    } == {
        seq_id: (
            b"".join(p.ids for p in seq),
            [p.doc_id for p in seq],
            [p.offset for p in seq],
        )
        for seq_id, seq in sequences.items()
    }


@pytest.mark.parametrize(
    "lengths, count", [([5] * 9, 5), ([10, 10], 2), ([0, 0], 1), ([], 0)]
)
def test_handles_ties_boundary_lengths_and_empty_input(spark, lengths, count):
    packed = pack_pieces(make_frame(spark, "length int", zip(lengths)), 10).collect()
    assert (len(packed), len(group_by_sequence(packed, 10))) == (len(lengths), count)


@pytest.mark.parametrize("length", [None, -1, 11])
def test_rejects_null_or_out_of_range_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 0 to 10"):
        pack_pieces(make_frame(spark, "length int", [(3,), (length,)]), 10)
