"""Tests for line-level deduplication across documents."""

import random
from itertools import compress

import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_results, make_documents_frame
from tidymill.llm import line_dedup
from tidymill.llm.line_dedup import dedup_lines


def make_multiline_corpus() -> list[tuple]:
    rng = random.Random(1)
    formatters = [str, str.upper, " {}\t".format, "{}\r".format, "{}\u00a0".format]

    def generate_line() -> str:
        number = int(rng.paretovariate(0.5))
        return rng.choice(formatters)(
            rng.choice([f"line {number}", f"é{number}", "ab", ""])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 12)))
        for _ in range(150)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return rows + [rows[0], rows[0], (None, texts[1])]


@pytest.mark.parametrize("block_lines", [line_dedup.BLOCK_LINES, 1])
@pytest.mark.parametrize("settings", [(10, 1, False), (1, 0, True), (4, 3, True)])
def test_dedup_lines_matches_brute_force(
    spark, small_batches, monkeypatch, block_lines, settings
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    rows = make_multiline_corpus()
    expected = brute_force.line_keep_flags(rows, *settings)
    actual = collect_results(
        dedup_lines(make_documents_frame(spark, rows), *settings), "deduplicated"
    )
    assert len(actual) == len(rows)
    for doc_id, text, result in actual:
        keep_flags = expected[doc_id, text]
        assert result.text == (
            text and "\n".join(compress(text.split("\n"), keep_flags))
        )
        assert (result.n_lines, result.n_dropped) == (
            len(keep_flags),
            keep_flags.count(False),
        )
        dropped_spans = brute_force.flags_to_spans(not flag for flag in keep_flags)
        assert result.keep_flips == [
            pos for start, n in dropped_spans for pos in (start, start + n)
        ]


def test_threshold_counts_distinct_documents(spark):
    rows = [(n, f"ten\nown {n}\nnine\nnine" if n else "own\n TEN ") for n in range(10)]
    rows += [rows[1], (2, "nine\nanother text under this id\nten")]
    actual = collect_results(
        dedup_lines(make_documents_frame(spark, rows)), "deduplicated"
    )
    assert sorted(result.text for doc_id, _, result in actual if doc_id < 3) == [
        "nine\nanother text under this id",
        "own",
        *["own 1\nnine\nnine"] * 2,
        "own 2\nnine\nnine",
    ]


def test_removes_interleaved_common_lines_from_long_text(spark):
    unique_lines = [f"line {n}" for n in range(60_000)]
    rows = [(0, "\nshared\n".join(unique_lines)), (1, "shared")]
    actual = collect_results(
        dedup_lines(make_documents_frame(spark, rows), 2), "deduplicated"
    )
    assert {doc_id: result.text for doc_id, _, result in actual} == {
        0: "\n".join(unique_lines),
        1: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_frame(spark, [])).collect() == []
