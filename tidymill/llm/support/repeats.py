"""Find records with duplicate fingerprints in large volumes of small records.

A map task sends one representative per fingerprint and block to the fingerprint's partition. The
block's other records with that fingerprint are known duplicates and are distributed round-robin,
so even a passage that makes up a third of the corpus causes no partition skew. Records are shuffled
as arrays, one row per block and partition, which takes about half the bytes of one row per record.
The reduce side uses Spark's external sort and only compares adjacent records.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.llm.kernels.arrays import mark_run_starts, find_runs
from tidymill.llm.support.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_batches,
    numbers,
    slice_batches,
)
from tidymill.operators.skew import get_shuffle_partitions

BLOCK_RECORDS = 500_000


def _has_equal_neighbour(is_run_start: np.ndarray) -> np.ndarray:
    return ~is_run_start | ~np.append(is_run_start[1:], True)


def _hash_grouping_order(hashes: np.ndarray) -> np.ndarray:
    """Return sort indices that group equal hashes and are deterministic across machines.

    Packing each position into its hash allows an unstable sort, which is much cheaper than a stable
    one. A collision on the remaining bits can split a run, but that only adds a representative.
    """
    position_bits = len(hashes).bit_length()
    packed = np.sort(hashes << position_bits | np.arange(len(hashes)))
    return packed & ((1 << position_bits) - 1)


def _partition_block(
    block: pa.RecordBatch, keys: Sequence[str], partitions: int
) -> Columns:
    """Split a block of records into one row of arrays per partition."""
    key_columns = numbers(block, *keys)
    order = _hash_grouping_order(key_columns[0])
    is_run_start = mark_run_starts(*(column[order] for column in key_columns))
    is_known_duplicate = np.empty(len(order), bool)
    is_known_duplicate[order] = _has_equal_neighbour(is_run_start)
    partition_ids = key_columns[0] % partitions
    duplicates = order[~is_run_start]
    partition_ids[duplicates] = (
        partition_ids[duplicates] + np.arange(len(duplicates))
    ) % partitions

    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partitions)), kind="stable"
    )
    run_starts, _ = find_runs(partition_ids[order])
    offsets = np.append(run_starts, len(order))
    partitioned = block.append_column("is_known", pa.array(is_known_duplicate)).take(
        order
    )
    arrays = {
        name: pa.ListArray.from_arrays(offsets, partitioned[name])
        for name in partitioned.column_names
    }
    return {"target": partition_ids[order[run_starts]], **arrays}


def _filter_repeated(batches: Batches, keys: Sequence[str]) -> Iterator[Columns]:
    """Yield the records with duplicate keys from sorted batches.

    The last record of each batch is buffered so that it can be compared with the next batch.
    """
    pending, pending_is_duplicate = [], False
    for batch in coalesce_batches(batches, BLOCK_RECORDS // 8):
        batch = pa.concat_batches([*pending, batch])
        is_known_duplicate, *key_columns = numbers(batch, "is_known", *keys)
        is_duplicate = is_known_duplicate | _has_equal_neighbour(
            mark_run_starts(*key_columns)
        )
        is_duplicate[0] |= pending_is_duplicate
        pending = [batch[-1:]]
        pending_is_duplicate = is_duplicate[-1]
        yield batch[:-1].filter(is_duplicate[:-1])
    if pending_is_duplicate:
        yield pending[0]


def find_repeated_records(
    texts: DataFrame,
    make_records: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
    keys: Sequence[str] = ("fingerprint",),
) -> DataFrame:
    """Build records from slices of ``texts`` and return those whose ``keys`` occur more than once.

    Keys must be uniformly distributed 64-bit integers. The columns of ``texts`` other than ``text``
    must uniquely identify a text: sorting by them ensures that a retried task selects the same
    representatives.
    """
    partitions = get_shuffle_partitions(texts)
    fields = StructType.fromDDL(f"{schema}, is_known boolean")
    array_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )

    def partition_records(batches: Batches) -> Iterator[Columns]:
        records = (
            pa.record_batch(make_records(rows)) for rows in slice_batches(batches)
        )
        return (
            _partition_block(block, keys, partitions)
            for block in coalesce_batches(records, BLOCK_RECORDS)
        )

    sorted_texts = texts.sortWithinPartitions(*texts.drop("text").columns)
    shuffled = (
        map_batches(sorted_texts, partition_records, f"target int, {array_ddl}")
        .repartitionById(partitions, "target")
        .select(F.inline(F.arrays_zip(*fields.names)))
        .sortWithinPartitions(*keys)
    )
    return map_batches(shuffled, partial(_filter_repeated, keys=keys), schema)
