"""End-to-end tests for the pipeline from raw documents to packed sequences."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.test_language_id import generate_text
from tests.llm.test_packing import group_by_sequence
from tests.support import make_frame
from tidymill.llm.support.tokens import resolve_tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    records = [
        (*row, "made-up", None if row[1] is None else len(row[1])) for row in rows
    ]
    return with_clashing_columns(make_frame(spark, SCHEMA, records))


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(0)
    languages = {n: ["aa", "bb", "cc"][n % 3] for n in range(60)}
    clean_texts = {
        n: generate_text(rng, language, 150) for n, language in languages.items()
    }
    texts = {
        n: text + "\nAll rights reserved" * (n < 12) for n, text in clean_texts.items()
    }
    texts[59] += "#" + clean_texts[20][:400]
    texts |= {
        60: "1234 5678 !!!",
        61: None,
        62: clean_texts[30],
        63: clean_texts[30] + " one more",
    }
    texts[64] = " ".join(
        generate_text(rng, language, 50) for language in ("aa", "bb", "cc")
    )
    docs_df = documents(
        spark, [(n, text, languages.get(n)) for n, text in texts.items()]
    )

    after_language_filter = {
        n: text for n, text in texts.items() if n not in (60, 61, 64)
    }
    after_line_dedup = after_language_filter | {n: clean_texts[n] for n in range(12)}
    after_near_dedup = {n: after_line_dedup[n] for n in range(60)}
    after_passage_dedup = clean_texts | {59: clean_texts[59] + "#"}
    expected = [
        after_language_filter,
        after_line_dedup,
        after_near_dedup,
        after_passage_dedup,
    ]
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows = docs_df.collect()
        assert sorted((row.doc_id, row.text) for row in rows) == sorted(
            expected_texts.items()
        )
        assert all(row.n_chars == len(row.text) for row in rows)
        assert all(row[column] == column for row in rows for column in CLASHING_NAMES)

    pieces = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(corpus_pipeline.VOCABULARY))
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces} == {
        n: tokenizer.encode(text).ids + [1] for n, text in after_passage_dedup.items()
    }
    assert (
        len(group_by_sequence(pieces, 4096))
        <= sum(row.length for row in pieces) // 4096 + 2
    )


@pytest.mark.parametrize("lang", ["aa", None])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, lang):
    rows = [(n, text, lang) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        (99, "a repeated row", lang),
        (99, "a repeated row", lang),
    ]
    rows.append((100, " ".join(f"w{n}" for n in range(30_000)), lang))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_ids = [n for n, text, _ in rows if any(map(str.isalpha, text or ""))]
    actual_ids = [row.doc_id for row in pieces if row.piece == 0]
    assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str)
    assert len(group_by_sequence(pieces, 4096)) > 30


def test_empty_input_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
