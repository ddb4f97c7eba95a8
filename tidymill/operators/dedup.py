"""Duplicate detection and deduplication.

Rows are duplicates if they are equal ignoring case and accents. Whitespace is significant, numbers
are compared without rounding and null equals null. Duplicates are ordered by all columns in schema
order, with strings compared by code point, so results do not depend on input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.folding import fingerprint
from tidymill.operators import skew
from tidymill.operators.columns import (
    column,
    columns_of_type,
    quote_identifier,
    select_columns,
)
from tidymill.operators.ordering import running_total, running_total_by_ranges

# Maximum number of identical rows exploded from a single aggregated row.
MAX_RUN_LENGTH = 4096
# Fraction of rows sampled to detect duplicate groups with very many distinct variants.
_SAMPLE_FRACTION = 0.002


def copy_key(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build the deduplication key from ``columns``, or from all columns by default."""
    dtypes = dict(df.dtypes)

    def cast_to_string(col_name: str) -> Column:
        is_float = dtypes[col_name] in ("float", "double")
        return (column(col_name) + 0.0 if is_float else column(col_name)).cast("string")

    return fingerprint(map(cast_to_string, columns or df.columns))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Null is treated as a regular key.

    Spark plans this filter on ``row_number`` as a group limit that also runs before the shuffle,
    so a hot key sends at most one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows, keeping the row that sorts first in each duplicate group."""
    keyed_df = df.withColumn("_copy_key", copy_key(df, columns))
    order_by = [quote_identifier(col_name) for col_name in df.columns]
    return dedup_keep_first(keyed_df, ["_copy_key"], order_by).drop("_copy_key")


def dedup_and_select(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Return ``output_cols`` of the :func:`dedup_rows` result without shuffling full rows.

    Duplicates differ only in string columns. Those after the last selected string column only
    break ties between rows that are identical in the output.
    """
    sort_cols = columns_of_type(df, "string")
    while sort_cols and sort_cols[-1] not in output_cols:
        sort_cols.pop()
    keyed_df = df.withColumn("_copy_key", copy_key(df))
    order_by = [quote_identifier(col_name) for col_name in sort_cols or output_cols]
    return select_columns(
        dedup_keep_first(keyed_df, ["_copy_key"], order_by), output_cols
    )


def _has_variant_skew(df: DataFrame, key: Column) -> bool:
    """Check whether a duplicate group has too many variants for one task. Only affects the plan."""
    variant_counts = df.sample(_SAMPLE_FRACTION, seed=0).distinct().groupBy(key).count()
    return not variant_counts.filter(
        F.col("count") > skew.MIN_PIECE_ROWS * _SAMPLE_FRACTION
    ).isEmpty()


def _build_row_number_ranges(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Assign each distinct row its row numbers, ``_first`` to ``_last``, in its duplicate group.

    Identical rows are aggregated first, so only each group's distinct variants need sorting.
    """
    key = copy_key(df, columns)
    order_by = [quote_identifier(col_name) for col_name in df.columns]
    variants_df = (
        df.groupBy(order_by)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_copy_key", key)
    )
    running_total_fn = (
        running_total_by_ranges if _has_variant_skew(df, key) else running_total
    )
    ranges_df = running_total_fn(variants_df, "_copy_key", order_by, "_rows", "_last")
    return ranges_df.withColumn("_first", F.col("_last") - F.col("_rows") + 1).drop(
        "_rows", "_copy_key"
    )


def _explode_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode row number ranges into rows, splitting and repartitioning long ranges first."""
    first, last = F.col("_first"), F.col("_last")
    is_long = last - first >= MAX_RUN_LENGTH
    chunks_df = (
        ranges_df.filter(is_long)
        .withColumn("_first", F.explode(F.sequence(first, last, F.lit(MAX_RUN_LENGTH))))
        .withColumn("_last", F.least(last, first + MAX_RUN_LENGTH - 1))
        .repartition(skew.get_shuffle_partitions(ranges_df), "_first")
    )
    return (
        ranges_df.filter(~is_long)
        .unionByName(chunks_df)
        .withColumn("row_num", F.explode(F.sequence(first, last)))
        .drop("_first", "_last")
    )


def number_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``row_num``, a 1-based bigint row number within each duplicate group."""
    return _explode_ranges(_build_row_number_ranges(df, columns))


def list_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows that :func:`dedup_rows` removes, with their ``row_num``."""
    duplicate_ranges = _build_row_number_ranges(df, columns).filter(F.col("_last") > 1)
    return _explode_ranges(
        duplicate_ranges.withColumn("_first", F.greatest("_first", F.lit(2)))
    )
