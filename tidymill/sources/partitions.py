"""Table partitioning helpers, so that an update rewrites only the affected partitions.

A partitioned folder has one ``partition_key=<number>`` subfolder per partition. The value is
derived from each row, so this library's readers drop it; other readers see an extra column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.session import session_settings

PARTITION = "partition_key"
# Each partition file has a fixed overhead, so even a small write needs all cores.
SHUFFLE_WRITE_CONFIG = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Without a shuffle, each write task sorts its input by partition; this split size fits in memory.
DIRECT_WRITE_CONFIG = {"spark.sql.files.maxPartitionBytes": "32m"}
# Below this average row count per file, compacting the output is worth a shuffle.
MIN_ROWS_PER_FILE = 10_000


def month_partition(date_col: Column) -> Column:
    """Return the ``yyyyMM`` partition value of a date, such as 202503, or 0 for null."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0)).cast(
        "bigint"
    )


def range_partition(id_col: Column, bits: int) -> Column:
    """Return the partition value of an ID, with ``2**bits`` IDs per partition; null maps to 0."""
    return F.coalesce(F.shiftright(id_col.cast("bigint"), bits), F.lit(0))


def collect_partition_values(df: DataFrame, partition_col: Column) -> list[int]:
    """Collect the distinct partition values of ``df`` in sorted order."""
    return sorted(value for (value,) in df.select(partition_col).distinct().collect())


def estimate_rows_per_file(df: DataFrame) -> float:
    """Estimate the average rows per file for a write without a shuffle; 0 if ``df`` is empty."""
    file_groups = df.select(F.spark_partition_id().alias("task"), PARTITION).groupBy(
        "task", PARTITION
    )
    with session_settings(df.sparkSession, DIRECT_WRITE_CONFIG):
        return file_groups.count().agg(F.avg("count")).first()[0] or 0
