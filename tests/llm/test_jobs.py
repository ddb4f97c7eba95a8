"""End-to-end tests for the corpus CLI, from Parquet input to reports. All texts are synthetic."""

import json

import pytest
from tokenizers import Tokenizer

from tests.support import make_frame
from tidymill.llm import jobs
from tidymill.llm.support.tokens import resolve_tokenizer_path

TEXTS = ["one two three\nfooter", "one two three\nfooter", "six\nfooter", None]
VOCABULARY = resolve_tokenizer_path("word_bpe_49k.json")
TOKEN_COUNT = len(
    Tokenizer.from_file(VOCABULARY).encode(
        " ".join(TEXTS[:3]), add_special_tokens=False
    )
)
EXPECTED_REPORTS = {
    "label-languages DOCUMENTS OUTPUT DOCUMENTS": {"rows": 4, "undetermined": 1},
    "remove-common-lines DOCUMENTS OUTPUT --min-documents 3 --keep-first": {
        "dropped_lines": 2
    },
    "group-documents DOCUMENTS OUTPUT --count-links": {"rows": 4, "surplus": 1},
    "remove-later-passages DOCUMENTS OUTPUT --min-bytes 10": {"removed_bytes": 20},
    "remove-repeated-runs DOCUMENTS OUTPUT --words 3": {"removed_words": 8},
    "group-embeddings VECTORS OUTPUT": {"rows": 3, "surplus": 1, "lowest_recall": 1.0},
    "search-embeddings VECTORS OUTPUT VECTORS --k 2": {"rows": 6},
    "encode-documents DOCUMENTS OUTPUT VOCABULARY": {"rows": 4, "tokens": TOKEN_COUNT},
    "pack-documents DOCUMENTS OUTPUT VOCABULARY 1": {
        "rows": 1,
        "tokens": TOKEN_COUNT + 4,
    },
    "write-tokens DOCUMENTS OUTPUT VOCABULARY 1": {
        "documents": 4,
        "tokens": TOKEN_COUNT + 4,
    },
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    documents = [(n, text, "en") for n, text in enumerate(TEXTS)]
    vectors = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.0, 1.0], 1)]
    tables = {
        "DOCUMENTS": make_frame(
            spark, "doc_id long, text string, lang string", documents
        ),
        "VECTORS": make_frame(
            spark, "vec_id long, embedding array<float>, label int", vectors
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}")
    return {name: f"{input_dir}/{name}" for name in tables} | {"VOCABULARY": VOCABULARY}


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(jobs, "get_session", lambda name: spark)


@pytest.mark.parametrize("line", EXPECTED_REPORTS)
def test_command_reports_metrics_and_does_not_overwrite_output(
    inputs, tmp_path, capsys, line
):
    paths = inputs | {"OUTPUT": f"{tmp_path}/output"}
    args = [paths.get(arg, arg) for arg in line.split()]
    jobs.main(args)
    assert json.loads(capsys.readouterr().out).items() >= EXPECTED_REPORTS[line].items()
    with pytest.raises(FileExistsError):
        jobs.main(args)
