"""Check corpus queries on the test datasets against brute force and the tokenizers library."""

from hashlib import sha256
from itertools import accumulate, compress
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.samples import read_table_rows
from tests.llm.test_packing import group_by_sequence
from tests.support import assert_same_rows, dataset
from tidymill.llm import queries
from tidymill.llm.support.tokens import resolve_tokenizer_path

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def rows():
    return sorted(read_table_rows("documents", "doc_id", "text", scale=SCALE))


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def exclude_removed(values, removal_mask) -> list:
    return [value for value, is_removed in zip(values, removal_mask) if not is_removed]


def tokenise(rows, vocabulary: str, eos_ids: list[int]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    return [np.array(encoding.ids + eos_ids, "<u4") for encoding in encodings]


def test_embedding_near_duplicates(spark):
    vectors = read_table_rows("embeddings", "vec_id", "embedding", "label", scale=SCALE)
    edges = brute_force.cosine_links(vectors)
    components = brute_force.connected_components([row[0] for row in vectors], edges)
    expected = [
        (n, sum(n in e for e in edges), root, n == root)
        for n, root in components.items()
    ]
    actual = queries.embedding_near_duplicates(spark, dataset(SCALE)).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert min(row.audited_recall for row in actual) >= 0.99


def test_exact_top_k(spark):
    vectors = read_table_rows("embeddings", "vec_id", "embedding", scale=SCALE)
    expected = brute_force.top_k([row for row in vectors if row[0] % 100 == 0], vectors)
    assert_same_rows(queries.exact_top_k(spark, dataset(SCALE)), expected)


def test_bpe_round_trip(spark, rows):
    decode = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json")).decode
    expected = [
        (
            doc_id,
            len(ids),
            digest(ids.tobytes()),
            digest(decode(ids.tolist(), False).encode()),
        )
        for (doc_id, _), ids in zip(rows, tokenise(rows, "word_bpe_49k.json", []))
    ]
    assert_same_rows(queries.bpe_round_trip(spark, dataset(SCALE)), expected)


def test_line_dedup(spark, rows):
    expected = []
    for (doc_id, text), keep_mask in brute_force.line_keep_flags(rows).items():
        deduped = "\n".join(compress(text.split("\n"), keep_mask))
        expected.append(
            (doc_id, len(keep_mask), keep_mask.count(False), digest(deduped.encode()))
        )
    assert_same_rows(queries.line_dedup(spark, dataset(SCALE)), expected)


def test_sequence_packing(spark, rows):
    expected = [
        (doc_id, piece_index, start, len(ids[start:][:4096]), crc32(ids[start:][:4096]))
        for (doc_id, _), ids in zip(rows, tokenise(rows, "word_bpe_49k.json", [1]))
        for piece_index, start in enumerate(range(0, len(ids), 4096))
    ]
    actual = queries.sequence_packing(spark, dataset(SCALE)).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert (
        len(group_by_sequence(actual, 4096))
        <= sum(row.length for row in actual) // 4096 + 2
    )


def test_jaccard_join(spark):
    rows = read_table_rows("documents", "doc_id", "text")
    components = brute_force.jaccard_components(rows)
    expected = [(n, len(brute_force.shingles(text)), components[n]) for n, text in rows]
    assert_same_rows(queries.jaccard_join(spark, dataset("sf0.001")), expected)


def test_suffix_array_dedup(spark, rows):
    expected = []
    for (doc_id, text), mask in brute_force.removed_bytes(rows).items():
        checksum = digest(bytes(exclude_removed(text.encode(), mask)))
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(brute_force.flags_to_spans(mask)),
                checksum,
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, dataset(SCALE)), expected)


def test_token_files(spark, rows):
    tokens = tokenise(rows, "byte_bpe_50k.json", [0])
    offsets = accumulate(map(len, tokens), initial=0)
    expected = [
        (row[0], pos, len(ids), crc32(ids))
        for row, pos, ids in zip(rows, offsets, tokens)
    ]
    assert_same_rows(queries.token_files(spark, dataset(SCALE)), expected)


def test_language_id(spark):
    labels = dict(read_table_rows("documents", "doc_id", "lang", scale=SCALE))
    predictions = queries.language_id(spark, dataset(SCALE)).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out} == {
        n for n in labels if crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95


def test_substring_dedup(spark, rows):
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            digest(b" ".join(exclude_removed(text.encode().split(), mask))),
        )
        for (doc_id, text), mask in brute_force.removed_words(rows).items()
    ]
    assert_same_rows(queries.substring_dedup(spark, dataset(SCALE)), expected)
