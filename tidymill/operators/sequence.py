"""Distributed lag and forward fill over the ordered rows of a file.

A window partitioned by file would sort each file on a single core. Instead, rows are bucketed into
blocks by position. A window runs within each block, and the value carried over from earlier blocks
comes from a summary with one row per block, which is processed recursively. Positions are unique,
so a block's width is an upper bound on its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.text import blank_to_null
from tidymill.operators.columns import column
from tidymill.sources.storage import materialize

# Block width in bits at each level, leaving 24 of a position's 64 bits for the final level.
BLOCK_BITS = (16, 24)


def _with_preceding_value(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    """Add ``_preceding``: the last non-null ``_value`` at a lower ``_position`` in ``_group``."""

    def get_previous_non_null(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy("_position")
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if not block_bits:
        return df.withColumn("_preceding", get_previous_non_null("_group"))
    block_index = F.shiftright("_position", block_bits[0]).alias("_position")
    bucketed_df = df.withColumn("_block", F.struct("_group", block_index))
    non_null_position = F.when(F.col("_value").isNotNull(), F.col("_position"))
    summary_df = bucketed_df.groupBy("_block").agg(
        F.max_by("_value", non_null_position).alias("_value")
    )
    if len(block_bits) > 1:
        # The next level reads the summary twice; materialize it to avoid rescanning the input.
        summary_df = materialize(summary_df, "block-summary")
    carryover_df = _with_preceding_value(
        summary_df.select("_block.*", "_value"), block_bits[1:]
    ).select(
        F.struct("_group", "_position").alias("_block"),
        F.col("_preceding").alias("_inherited"),
    )
    return (
        bucketed_df.join(carryover_df, "_block", "left")
        .withColumn(
            "_preceding", F.coalesce(get_previous_non_null("_block"), "_inherited")
        )
        .drop("_block", "_inherited")
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among preceding rows with the same keys.

    ``position_col`` must be a non-null integer column that is unique per key. Gaps are allowed.
    """
    temp_cols = {
        "_group": F.struct(*map(column, keys)),
        "_position": column(position_col).cast("bigint"),
        "_value": value,
    }
    result_df = _with_preceding_value(df.withColumns(temp_cols), BLOCK_BITS)
    return result_df.withColumnRenamed("_preceding", output_col).drop(*temp_cols)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the previous row's ``value``, even if it is null, like ``lag``."""
    lagged_df = with_previous_non_null(
        df, keys, position_col, F.struct(value.alias("value")), output_col
    )
    return lagged_df.withColumn(output_col, column(output_col).getField("value"))


def forward_fill(
    df: DataFrame, keys: Sequence[str], position_col: str, col_name: str
) -> DataFrame:
    """Forward-fill blank strings with the last non-blank value, e.g. for merged spreadsheet cells.

    ``<col_name>_filled`` flags the filled rows. Leading blanks become null. Only blank rows are
    shuffled in full; other rows contribute just their keys, position and value.
    """
    current_value = blank_to_null(column(col_name))
    previous_value = F.col("_above")
    blank_row = F.when(
        current_value.isNull(), F.struct(*map(column, df.columns))
    ).alias("_gap")
    projected_df = df.select(
        *map(column, [*keys, position_col]), current_value.alias("_own"), blank_row
    )
    filled_df = (
        with_previous_non_null(
            projected_df, keys, position_col, F.col("_own"), "_above"
        )
        .filter(F.col("_gap").isNotNull())
        .select("_gap.*", previous_value)
        .withColumn(col_name, previous_value)
    )
    combined_df = df.filter(current_value.isNotNull()).unionByName(
        filled_df, allowMissingColumns=True
    )
    return combined_df.withColumn(
        f"{col_name}_filled", previous_value.isNotNull()
    ).drop("_above")
