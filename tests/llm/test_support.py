"""Tests for shared operator utilities: duplicate detection under skew, batching, executor loss."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_overlapping_corpus, make_documents_frame
from tests.support import assert_same_rows
from tidymill.llm.jaccard_join import jaccard_groups
from tidymill.llm.line_dedup import dedup_lines
from tidymill.llm.substring_dedup import dedup_substrings
from tidymill.llm.suffix_dedup import dedup_suffixes
from tidymill.llm.support import buckets, repeats, tasks


def test_hot_fingerprint_does_not_skew_partitions():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 90_000)
    fingerprints[::3] = 7
    partitioned = repeats._partition_block(
        pa.record_batch({"fingerprint": fingerprints}), ["fingerprint"], 100
    )
    assert partitioned["fingerprint"].value_lengths().to_numpy().max() < 1.2 * 900
    is_hot = partitioned["fingerprint"].flatten().to_numpy() == 7
    assert partitioned["is_known"].flatten().to_pylist() == is_hot.tolist()


def test_fingerprints_differing_only_in_high_bits_are_distinct():
    unique_key, duplicate_key = 5 + (1 << 62), 5
    batch = pa.record_batch({"fingerprint": [duplicate_key, unique_key, duplicate_key]})
    partitioned = repeats._partition_block(batch, ["fingerprint"], 7)
    actual = dict(zip(partitioned["target"], partitioned["fingerprint"].to_pylist()))
    assert actual == {
        duplicate_key % 7: [duplicate_key, duplicate_key],
        unique_key % 7: [unique_key],
    }
    assert not any(partitioned["is_known"].flatten().to_pylist())


def test_detects_adjacent_duplicates_across_batches(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_RECORDS", 8)
    parts = [[1, 2], [2], [3, 4, 4], [5], [6], [6]]
    batches = [
        pa.record_batch({"key": keys, "is_known": [k == 5 for k in keys]})
        for keys in parts
    ]
    duplicates = pa.concat_batches(list(repeats._filter_repeated(batches, ["key"])))
    assert duplicates["key"].to_pylist() == [2, 2, 4, 4, 5, 6, 6]


def test_buckets_are_not_split_at_batch_boundaries(monkeypatch):
    monkeypatch.setattr(buckets, "HELD_RECORDS", 2)
    parts = [np.array(part) for part in ([0, 1, 11], [21], [31, 2], [3, 13, 4])]
    batches = [
        pa.record_batch(buckets._pack_by_bucket(part, part, 10)) for part in parts
    ]
    chunks = buckets.iter_complete_buckets(batches, parts[0].dtype)
    assert [chunk.tolist() for chunk in chunks] == [[0, 1, 11, 21, 31], [2, 3, 13], [4]]


def test_batches_are_sliced_by_size_without_splitting_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["abcdef", None, "abcdef", "x" * 50, "", "y"]})
    assert [batch_slice.num_rows for batch_slice in tasks.slice_batches([batch])] == [
        3,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "operator", [dedup_lines, dedup_substrings, dedup_suffixes, jaccard_groups]
)
def test_result_is_recomputed_after_losing_shuffle_output_and_cached_blocks(
    spark, operator
):
    docs_df = make_documents_frame(spark, make_overlapping_corpus(0, documents=30))
    result_df = operator(docs_df, output="result").select("doc_id", F.to_json("result"))
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.collect(), expected)
