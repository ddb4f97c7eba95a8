"""Tests for keep-first deduplication of long byte strings and the underlying suffix sort."""

import os
import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    make_overlapping_corpus,
    generate_words,
    collect_results,
    make_documents_frame,
)
from tidymill.llm import suffix_dedup
from tidymill.llm.kernels import suffix_sort
from tidymill.llm.suffix_dedup import dedup_suffixes


def assert_matches_brute_force(spark, rows, length):
    expected = brute_force.removed_bytes(rows, length)
    actual = collect_results(
        dedup_suffixes(make_documents_frame(spark, rows), length), "deduplicated"
    )
    assert len(actual) == len(rows)
    for doc_id, text, result in actual:
        mask = expected[doc_id, text]
        data = (text or "").encode()
        assert result.kept == bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
        assert (result.n_bytes, result.n_removed) == (len(mask), sum(mask))
        assert result.spans == brute_force.flags_to_spans(mask)
        mask_iter = iter(mask)
        intact_chars = (
            c for c in text or "" if not any([next(mask_iter) for _ in c.encode()])
        )
        assert result.text == (text and "".join(intact_chars))


def make_corpus_with_one_text_per_id(seed: int) -> list[tuple]:
    rows = make_overlapping_corpus(seed)
    return [row for row in rows if dict(rows)[row[0]] == row[1]]


def assert_sorted(suffixes, sizes, order, lcp):
    rows = [bytes(row) for row in suffixes]
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        expected = sorted(rows[start : start + size])
        assert [rows[index] for index in order[start : start + size]] == expected
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]
        assert lcp[start : start + size].tolist() == [-1, *expected_lcp]


def test_suffix_sort_returns_order_and_lcp_array():
    sizes = np.array([1, 2, 3, 64, 1, 300, 7])
    suffixes = (np.random.default_rng(0).random((sizes.sum(), 37)) < 0.05).astype(
        np.uint8
    ) * 200
    assert_sorted(suffixes, sizes, *suffix_sort.sort_suffixes(suffixes, sizes))


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    original_comparer = suffix_sort.HashComparer
    bases = []

    def collide_on_first_call(suffixes, base, modulus):
        bases.append(base)
        # With base 1 the hash is a sum, so all permutations of a prefix collide.
        return original_comparer(suffixes, 1 if len(bases) == 1 else base, modulus)

    monkeypatch.setattr(suffix_sort, "HashComparer", collide_on_first_call)
    suffixes = np.array([[2, 1, 0], [1, 2, 5]], np.uint8)
    sizes = np.array([2])
    assert_sorted(suffixes, sizes, *suffix_sort.sort_suffixes(suffixes, sizes))
    assert len(set(bases)) == 2


@pytest.mark.parametrize("length", [1, 7, 30, 100])
def test_removed_bytes_match_brute_force(spark, length):
    assert_matches_brute_force(spark, make_corpus_with_one_text_per_id(length), length)


@pytest.mark.parametrize("bucket_contexts", [1, 20, 10**6])
def test_result_is_independent_of_bucket_and_block_size(
    spark, small_batches, monkeypatch, bucket_contexts
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_CONTEXTS", bucket_contexts)
    monkeypatch.setattr(suffix_dedup, "BLOCK_CONTEXTS", 40)
    assert_matches_brute_force(spark, make_corpus_with_one_text_per_id(5), 100)


def test_match_requires_minimum_length_within_one_document(spark):
    text = "".join(f"{n:03d}" for n in range(100))
    rows = [
        (1, text[:150]),
        (2, text[150:]),
        (3, text[100:200]),
        (4, text[:99]),
        (5, text[1:101]),
    ]
    actual = collect_results(
        dedup_suffixes(make_documents_frame(spark, rows, partitions=1)), "deduplicated"
    )
    assert {n: result.n_removed for n, _, result in actual} == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 100,
    }


def test_documents_with_same_id_keep_one_copy_of_shared_text(spark):
    shared = "".join(f"{n:03d}" for n in range(50))
    rows = [(1, "a" + shared), (1, shared + "b")]
    actual = collect_results(
        dedup_suffixes(make_documents_frame(spark, rows)), "deduplicated"
    )
    assert sorted(result.n_removed for _, _, result in actual) == [0, 150]


def test_long_documents_are_not_truncated(spark):
    text = " ".join(generate_words(random.Random(0), 350_000, vocabulary=10**6))
    rows = [(1, text + "#" + text[:500]), (2, "z" * 200_000)]
    actual = collect_results(
        dedup_suffixes(make_documents_frame(spark, rows)), "deduplicated"
    )
    assert {doc_id: result.spans for doc_id, _, result in actual} == {
        1: [(len(text.encode()) + 1, len(text[:500].encode()))],
        2: [(1, 199_999)],
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
