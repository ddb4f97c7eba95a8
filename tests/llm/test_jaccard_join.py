"""Tests for grouping near-duplicate documents by Jaccard similarity."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_words,
    collect_results,
    make_documents_frame,
)
from tidymill.llm import jaccard_join
from tidymill.llm.jaccard_join import jaccard_groups
from tidymill.llm.kernels.prefix_filters import (
    cluster_similar_sets,
    build_prefix_indexes,
)


def make_near_duplicates(seed: int) -> list[tuple]:
    """Build star- and chain-shaped clusters near the threshold, including truncated copies."""
    rng = random.Random(seed)
    texts = []
    for cluster_size in [70, 20, 8, 3, 2, 2, 2, 1, 1]:
        original = generate_words(rng, rng.choice([30, 100, 160]))
        is_chain = rng.random() < 0.4
        for _ in range(cluster_size):
            words = original[: len(original) - rng.choice([0, 0, 0, 4])]
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["X", "x", *generate_words(rng, 2)]
                )
            texts.append(" ".join(words))
            original = words if is_chain and len(words) > 20 else original
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b",
        "É a",
        "é a",
        "a b c d e",
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    return rows + [rows[0], (None, texts[0])]


def assert_matches_brute_force(spark, rows, threshold="0.8", shingle_size=5, orders=3):
    expected = brute_force.jaccard_components(rows, threshold, shingle_size)
    groups = jaccard_groups(
        make_documents_frame(spark, rows), float(threshold), shingle_size, orders
    )
    actual = collect_results(groups, "group")
    assert len(actual) == len(rows)
    for doc_id, text, group in actual:
        n_shingles = (
            None if doc_id is None else len(brute_force.shingles(text, shingle_size))
        )
        assert group == (n_shingles, expected.get(doc_id))


@pytest.mark.parametrize("settings", [("0.8", 5, 3), ("0.55", 2, 1), ("1", 3, 4)])
def test_groups_match_brute_force(spark, settings):
    assert_matches_brute_force(spark, make_near_duplicates(settings[1]), *settings)


@pytest.mark.parametrize("seed", [1, 7])
def test_finds_links_across_tiles(spark, small_batches, monkeypatch, seed):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 3)
    assert_matches_brute_force(spark, make_near_duplicates(seed))


@pytest.mark.parametrize("rows", [make_near_duplicates(3), []], ids=["tiles", "empty"])
def test_counts_each_link_once_despite_repeated_comparisons(spark, monkeypatch, rows):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 5)
    sets = [brute_force.shingles(text) for doc_id, text in rows if doc_id is not None]
    components = brute_force.jaccard_components(rows)
    actual = collect_results(
        jaccard_groups(make_documents_frame(spark, rows), count_links=True), "group"
    )
    assert len(actual) == len(rows)
    for doc_id, text, group in actual:
        shingles = brute_force.shingles(text)
        n_links = (
            sum(
                5 * len(shingles & other) >= 4 * len(shingles | other) for other in sets
            )
            - 1
        )
        assert group.n_links == (None if doc_id is None else n_links if shingles else 0)
        assert group.component_id == components.get(doc_id)


def test_similarity_threshold_is_inclusive(spark):
    first = generate_words(random.Random(1), 104)
    second = generate_words(random.Random(2), 104)
    rows = enumerate(map(" ".join, [first, first[:84], second, second[:83]]))
    actual = collect_results(jaccard_groups(make_documents_frame(spark, rows)), "group")
    groups = {doc_id: tuple(group) for doc_id, _, group in actual}
    assert groups == {0: (100, 0), 1: (80, 0), 2: (100, 2), 3: (79, 3)}


def test_compares_long_texts_without_truncation(spark):
    words, other = (
        generate_words(random.Random(seed), 60_000, vocabulary=10**6) for seed in (0, 1)
    )
    texts = [words, other[:5_000] + words[5_000:], words[:50_000] + other[50_000:]]
    actual = collect_results(
        jaccard_groups(make_documents_frame(spark, enumerate(map(" ".join, texts)))),
        "group",
    )
    assert {doc_id: group.component_id for doc_id, _, group in actual} == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_additional_orderings_prune_candidates_without_losing_links():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.permutation(120)[:20]) for _ in range(80)]
    tokens = np.concatenate(sets + sets[:5]).astype(np.uint64)
    sizes = np.full(85, 20)
    indexes = build_prefix_indexes(tokens, sizes, np.full(85, 5), orders=3)
    candidate_masks = np.array(
        [[index.partners(row) for row in range(85)] for index in indexes]
    )
    candidate_counts = np.logical_and.accumulate(candidate_masks).sum(axis=(1, 2))
    assert (
        candidate_counts[0] > 1.3 * candidate_counts[1] > 1.3**2 * candidate_counts[2]
    )
    labels = cluster_similar_sets(
        tokens, sizes, sizes, np.arange(85), Fraction(4, 5), orders=3
    )
    assert labels.tolist() == [*range(80), *range(5)]
