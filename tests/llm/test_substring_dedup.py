"""Tests for word-level substring deduplication."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    make_overlapping_corpus,
    generate_words,
    collect_results,
    make_documents_frame,
)
from tests.support import shuffle_volume
from tidymill.llm.substring_dedup import dedup_substrings, level_lengths


def assert_matches_brute_force(spark, rows, window):
    expected = brute_force.removed_words(rows, window)
    actual = collect_results(
        dedup_substrings(make_documents_frame(spark, rows), window), "deduplicated"
    )
    assert len(actual) == len(rows)
    for doc_id, text, result in actual:
        mask = expected[doc_id, text]
        kept_words = [
            w for w, removed in zip((text or "").encode().split(), mask) if not removed
        ]
        assert (result.text or "").encode().split() == kept_words
        assert (result.n_words, result.n_removed) == (len(mask), sum(mask))
        assert result.spans == brute_force.flags_to_spans(mask)
        assert any(mask) or result.text == text


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35) == [9, 18, 35]
    assert level_lengths(64) == [8, 16, 32, 64]
    assert level_lengths(3) == [3]


@pytest.mark.parametrize("window", [1, 16, 35, 61])
def test_removed_words_match_brute_force(spark, small_batches, window):
    assert_matches_brute_force(spark, make_overlapping_corpus(window), window)


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [(1, " x\ta b  c\ny  z"), (2, "a\nb c"), (3, "A b c")]
    actual = collect_results(
        dedup_substrings(make_documents_frame(spark, rows), 3), "deduplicated"
    )
    assert {doc_id: result.text for doc_id, _, result in actual} == {
        1: " x\ty  z",
        2: "",
        3: "A b c",
    }


def test_normalizes_whitespace_when_keep_spacing_is_false(spark):
    texts = [" x\ta b  c\ny \r\v\fz\n", "a\nb c", None, " \n", "p\x1cq\u00a0r\u0085 \0"]
    df = dedup_substrings(
        make_documents_frame(spark, enumerate(texts)), 3, keep_spacing=False
    )
    actual = {
        doc_id: result.text for doc_id, _, result in collect_results(df, "deduplicated")
    }
    assert actual == dict(enumerate(["x y z", "", None, "", texts[4]]))


def test_detects_duplicate_at_end_of_long_document(spark):
    words = generate_words(random.Random(0), 400_000, vocabulary=10**6)
    rows = [(1, " ".join(words + words[:35]))]
    ((_, _, result),) = collect_results(
        dedup_substrings(make_documents_frame(spark, rows)), "deduplicated"
    )
    assert result.spans == [(0, 35), (400_000, 35)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ".join(map(str, range(99))))]]
)
def test_input_without_duplicate_candidates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_detects_duplicates_across_copies_edits_and_excerpts(
    spark, small_batches, vocabulary
):
    rng = random.Random(vocabulary)
    texts = []
    for num_copies in [1, 2, 3, 12] * 3:
        words = generate_words(rng, 300, vocabulary)
        edited = [word if rng.random() < 0.98 else "edit" for word in words]
        excerpts = [words[rng.randrange(250) :][:length] for length in (34, 35, 36, 50)]
        texts += [" ".join(text) for text in [*[words] * num_copies, edited, *excerpts]]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)
    assert_matches_brute_force(
        spark, list(enumerate(rng.sample(texts, len(texts)))), 35
    )


def test_duplicate_documents_avoid_per_window_shuffle(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 10_000)) for _ in range(10)] * 2
    make_documents_frame(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents")
    docs_df = spark.read.parquet(f"{tmp_path}/documents")

    def run_dedup():
        removed_counts = (
            dedup_substrings(docs_df).select("deduplicated.n_removed").collect()
        )
        assert removed_counts == [(10_000,)] * 20

    # Shuffling every window would cost 16 bytes each for the fingerprint alone.
    assert 0 < shuffle_volume(spark, run_dedup)["bytes"] < 16 * 200_000
