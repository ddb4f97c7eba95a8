"""Sorting, top-N selection, ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.columns import column
from tidymill.sources.storage import materialize


def _parse_sort_keys(keys: Sequence[str]) -> list[Column]:
    return [
        column(key[1:]).desc() if key.startswith("-") else column(key).asc()
        for key in keys
    ]


def sort_by_date(frame: DataFrame, name: str) -> DataFrame:
    """Sort by a date column, nulls last.

    The other columns break ties, making the order deterministic. Together with the input partition
    ID, they also let Spark split a skewed date or a large group of identical rows across tasks.
    """
    tiebreakers = [column(col_name) for col_name in frame.columns if col_name != name]
    return frame.orderBy(
        column(name).asc_nulls_last(), *tiebreakers, F.spark_partition_id()
    )


def sort_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Sort by columns, ascending with nulls first; ``-name`` is descending with nulls last."""
    return frame.orderBy(_parse_sort_keys(keys))


def top_n_rows(frame: DataFrame, n: int, *keys: str) -> DataFrame:
    """Return the top ``n`` rows in :func:`sort_by_keys` order, numbered in ``position``.

    Each task keeps only its local top ``n`` rows, and only the global top ``n`` reach the window.
    """
    order = _parse_sort_keys(keys)
    position = F.row_number().over(Window.orderBy(order))
    return frame.orderBy(order).limit(n).select(position.alias("position"), "*")


def rank_by_count(counts_df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Rank groups by descending row count; ties share a rank and leave a gap.

    Ranks are computed per distinct count. Groups over N rows have fewer than sqrt(2N) distinct
    counts, which bounds the window and broadcast sizes regardless of the number of groups.
    """
    histogram_df = counts_df.groupBy(count_col).agg(F.count("*").alias("_groups"))
    cumulative_groups = F.sum("_groups").over(Window.orderBy(F.desc(count_col)))
    ranks_df = histogram_df.select(
        count_col, (cumulative_groups - F.col("_groups") + 1).cast("int").alias(name)
    )
    return counts_df.join(F.broadcast(ranks_df), count_col).select(
        *map(column, counts_df.columns), name
    )


def _cumulative_sum(
    value: str, keys: Sequence[str], order: Sequence[str], up_to: int = 0
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    return F.sum(value).over(window)


def running_total(
    frame: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a running total of ``value`` per key. Each key's rows must fit in a single task."""
    return frame.withColumn(name, _cumulative_sum(value, [key], order))


def running_total_by_ranges(
    frame: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute :func:`running_total` for non-null keys with any number of rows.

    Rows are range-partitioned and materialized to fix the boundaries. Each partition computes local
    totals and adds its first key's offset from earlier partitions, one broadcast row per partition.
    """
    partitioned_df = frame.repartitionByRange(key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges_df = materialize(partitioned_df, "ranges")
    offsets_df = (
        ranges_df.groupBy(key, "_range")
        .agg(F.sum(value).alias(value))
        .select(
            key,
            "_range",
            _cumulative_sum(value, [key], ["_range"], up_to=-1).alias("_carried"),
        )
        .dropna()
    )
    total = _cumulative_sum(value, [key, "_range"], order) + F.coalesce(
        "_carried", F.lit(0)
    )
    joined_df = ranges_df.join(F.broadcast(offsets_df), [key, "_range"], "left")
    return joined_df.select(*map(column, frame.columns), total.alias(name))
