"""Data skew detection: find keys with too many rows for a single task."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this do not cause straggler tasks.
MIN_PIECE_ROWS = 50_000
_BUCKETS_PER_PARTITION = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt_buckets(df: DataFrame, keys: Sequence[Column]) -> Column | None:
    """Return an expression for each key's salt bucket count, or ``None`` if no key is skewed.

    This triggers a job over the key columns. Rows are counted per hash bucket rather than per key,
    so counts combine map-side and the result size depends on the shuffle partitions, not the data.
    """
    num_partitions = get_shuffle_partitions(df)
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    ).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    target_size = max(
        MIN_PIECE_ROWS, sum(bucket_sizes.values()) // (2 * num_partitions)
    )
    # Round up to powers of two so each row needs only a few set lookups, even with many hot buckets.
    hot_buckets = defaultdict(list)
    for bucket_id, size in bucket_sizes.items():
        if size > target_size:
            hot_buckets[2 ** math.ceil(math.log2(size / target_size))].append(bucket_id)
    if not hot_buckets:
        return None
    cases = [
        F.when(bucket.isin(ids), num_salts) for num_salts, ids in hot_buckets.items()
    ]
    return F.coalesce(*cases, F.lit(1))
