"""Shuffle large volumes of fixed-width records, packed into one row per block and hash bucket.

Spark partitions and sorts the packed rows, which amortizes its per-row overhead across many
records. Each partition has many buckets, and a reduce task keeps only a few in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidymill.llm.kernels.arrays import binary_array, flatten_bytes, find_runs
from tidymill.llm.support.tasks import Batches, Columns, map_batches, numbers
from tidymill.operators.skew import get_shuffle_partitions

MIN_BUCKETS = 2048
MIN_BUCKETS_PER_PARTITION = 8
# Small buckets are buffered and yielded together once they total this many records.
HELD_RECORDS = 100_000


def _pack_by_bucket(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> Columns:
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, _ = find_runs(bucket_ids[order])
    offsets = np.append(run_starts, len(order)) * records.itemsize
    packed_records = binary_array(records.take(order).view(np.uint8), offsets)
    return {"bucket": bucket_ids[order[run_starts]], "records": packed_records}


def shuffle_into_buckets(
    df: DataFrame, mapper: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]]
) -> DataFrame:
    """Co-locate records by hash. ``mapper`` yields ``(records, hashes)`` blocks for a partition."""
    num_partitions = get_shuffle_partitions(df)
    num_buckets = num_partitions * max(
        MIN_BUCKETS_PER_PARTITION, -(-MIN_BUCKETS // num_partitions)
    )

    def pack_blocks(batches: Batches) -> Iterator[Columns]:
        return (
            _pack_by_bucket(block, hashes, num_buckets)
            for block, hashes in mapper(batches)
            if len(block)
        )

    packed = map_batches(df, pack_blocks, "bucket int, records binary")
    return packed.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def iter_complete_buckets(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Read a partition from :func:`shuffle_into_buckets` in chunks that never split a bucket."""
    buffer, previous_bucket = bytearray(), None
    for batch in batches:
        (bucket_ids,) = numbers(batch, "bucket")
        data, offsets = flatten_bytes(batch["records"])
        for start, length in zip(*find_runs(bucket_ids)):
            if (
                bucket_ids[start] != previous_bucket
                and len(buffer) >= HELD_RECORDS * dtype.itemsize
            ):
                yield np.frombuffer(buffer, dtype)
                buffer = bytearray()
            buffer += data[offsets[start] : offsets[start + length]].data
            previous_bucket = bucket_ids[start]
    if buffer:
        yield np.frombuffer(buffer, dtype)
