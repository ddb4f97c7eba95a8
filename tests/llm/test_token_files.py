"""Tests for reading and writing bit-packed token files."""

from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import make_overlapping_corpus, make_documents_frame
from tidymill.llm.kernels.bit_packing import bits_for, pack_bits, unpack_bits
from tidymill.llm.support.tokens import resolve_tokenizer_path
from tidymill.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    read_token_index,
    write_token_files,
)

VOCABULARY = "byte_bpe_50k.json"


def test_bit_width_is_minimal_for_vocabulary_size():
    assert list(map(bits_for, [1, 2, 3, 32_000, 65_536, 65_537])) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_values_pack_contiguously_and_round_trip_at_every_bit_width(bits):
    for count in (0, 1, 7, 8, 61):
        values = np.random.default_rng(bits).integers(
            0, 1 << bits, count, dtype=np.uint32
        )
        expected = sum(int(value) << bits * index for index, value in enumerate(values))
        packed = pack_bits(values, bits)
        assert packed.tobytes() == expected.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == values.tolist()


def test_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="8 cannot be stored in 3 bits"):
        pack_bits(np.array([1, 8]), 3)


def test_shard_supports_arbitrary_range_reads(tmp_path):
    ids = np.random.default_rng(0).integers(0, 1 << 13, 90)
    path = str(tmp_path / "shard.bin")
    with ShardWriter(path, bits=13, block_tokens=21) as writer:
        assert [writer.append(chunk) for chunk in np.split(ids, [50, 50])] == [
            0,
            50,
            50,
        ]
    with ShardReader(path) as reader:
        assert (len(reader), reader.bits) == (90, 13)
        for start in range(91):
            for end in range(start, 91, 7):
                assert (
                    reader.read(start, end - start).tolist() == ids[start:end].tolist()
                )
        with pytest.raises(IndexError):
            reader.read(89, 2)


def test_rejects_incomplete_shard_from_failed_write(tmp_path):
    with pytest.raises(ValueError), ShardWriter(
        str(tmp_path / "shard.bin"), bits=4
    ) as writer:
        writer.append(np.arange(99) % 16)
        writer.append(np.array([16]))
    with pytest.raises(ValueError, match="not a complete token file"):
        ShardReader(str(tmp_path / "shard.bin"))


def test_documents_round_trip_in_doc_id_order(spark, small_batches, tmp_path):
    rows = make_overlapping_corpus(0) + [(77, "a long text. " * 300_000)]
    out_dir = tmp_path / "a folder"
    path = resolve_tokenizer_path(VOCABULARY)
    stats = write_token_files(
        make_documents_frame(spark, rows), str(out_dir), path, 0, 5, block_tokens=999
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    tokenizer = Tokenizer.from_file(path)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text in rows
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [
        (row[0], offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, offset, doc_tokens in zip(rows, offsets, ids)
    ]
    assert read_token_files(spark, str(out_dir)).orderBy("start").collect() == expected
    assert stats == {
        "documents": len(rows),
        "tokens": offsets[-1],
        "files": 5,
        "bits": 16,
    }
    assert (
        sum(file.stat().st_size for file in out_dir.glob("tokens/*"))
        < 2.05 * offsets[-1]
    )

    index_df = read_token_index(spark, str(out_dir)).filter("doc_id % 3 = 0")
    expected_subset = [
        row for row in expected if row[0] is not None and row[0] % 3 == 0
    ]
    assert (
        read_token_files(spark, str(out_dir), index_df).orderBy("start").collect()
        == expected_subset
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        make_documents_frame(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        0,
    )
    assert write_token_files(*args)["tokens"] == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
