"""Tests for the BPE automaton and chunk cache, using ``tokenizers`` as the reference."""

import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_overlapping_corpus,
    collect_results,
    make_documents_frame,
)
from tests.support import make_frame
from tidymill.llm import bpe
from tidymill.llm.kernels.arrays import lengths_to_offsets
from tidymill.llm.kernels.bpe_automaton import BpeAutomaton
from tidymill.llm.support.tokens import TextEncoder, Vocabulary, resolve_tokenizer_path

FRAGMENTS = [
    *"ab 1.,'s\n\t\r\x1c\u00a0\u2028\u0085\u0301éΣ語",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoders(path):
    """Return automaton- and library-backed encoders with small caches to force frequent eviction."""
    return [
        TextEncoder(model, 2_000)
        for model in (bpe.compile_vocabulary(path), Vocabulary(path))
    ]


def assert_matches_library(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_library_for_random_merges(seed):
    rng = random.Random(seed)
    vocab, merges = {"a": 0, "b": 1}, []
    while len(merges) < 14:
        left, right = rng.choices(
            list(vocab), [4.0 ** -len(token) for token in vocab], k=2
        )
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    words = ["".join(word) for size in range(10) for word in product("ab", repeat=size)]
    words += ["a" * 301, "ab" * 90, "".join(rng.choices("ab", k=500))]
    automaton = BpeAutomaton(
        [0, 1], [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
    )
    symbols = np.array([vocab[letter] for letter in "".join(words)])
    ids, offsets = automaton.encode(symbols, lengths_to_offsets(list(map(len, words))))
    model = models.BPE(vocab, merges)
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encode_matches_library_for_tokens_and_token_pairs(path, library):
    tokens = [
        library.decode([n]).removesuffix("</w>")
        for n in range(library.get_vocab_size())
    ]
    pairs = map("".join, zip(tokens, random.Random(0).sample(tokens, len(tokens))))
    assert_matches_library(
        TextEncoder(bpe.compile_vocabulary(path)), library, [*tokens, *pairs]
    )


def test_encode_matches_library_for_alphabetic_words(encoders, library):
    rng = random.Random(0)
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    words = [
        letter + "".join(rng.choices(letters + ["e"] * 999, k=3))
        for letter in letters * 3
    ]
    for encoder in encoders:
        assert_matches_library(
            encoder, library, [*words, " ".join(words), "ΟΔΟΣ ǅ ẞ ſ ŉ"]
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_library_for_arbitrary_text(encoders, library, texts):
    for encoder in encoders:
        assert_matches_library(encoder, library, texts)


def test_round_trip_matches_library(spark, small_batches, path, library):
    rows = make_overlapping_corpus(0) + [
        (1, "many words, " * 200_000),
        (2, "unbroken" * 10_000),
    ]
    actual = collect_results(
        bpe.round_trip(make_documents_frame(spark, rows), path), "encoded"
    )
    assert len(actual) == len(rows)
    for _, text, encoded in actual:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(encoded.ids, "<u4").tolist(), encoded.n_tokens) == (
            ids,
            len(ids),
        )
        assert encoded.text == library.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(make_documents_frame(spark, enumerate(EDGE_CASE_TEXTS)), path)
    decoded = bpe.decode(
        encoded.withColumn("ids", F.col("encoded.ids")), path, output="again"
    )
    assert all(row.again == (row.text or "") for row in decoded.collect())


def test_decode_matches_library_for_null_unknown_and_truncated_ids(
    spark, path, library
):
    id_lists = [
        [],
        [10**6, 70, 60_000],
        library.encode("😀語", add_special_tokens=False).ids[:-1],
    ]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)]
    decoded = bpe.decode(make_frame(spark, "ids binary", rows), path).collect()
    assert [row.text for row in decoded] == [*map(library.decode, id_lists), ""]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.round_trip(make_documents_frame(spark, []), path).collect() == []


@pytest.mark.parametrize(
    "part, option", [("pre_tokenizer", "add_prefix_space"), ("model", "ignore_merges")]
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config[part][option] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.CompiledBpe(str(tmp_path / "changed.json"))
