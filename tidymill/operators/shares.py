"""Row counts and percent-of-total calculations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.folding import fold_text
from tidymill.functions.numbers import percent_half_up, rounded_ratio
from tidymill.operators.columns import column


def count_by(df: DataFrame, *keys: str | Column, name: str) -> DataFrame:
    """Return the row count of each group in the column ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_metric(df: DataFrame, metric_name: str) -> DataFrame:
    """Return the row count as a single ``metric, value`` row."""
    return df.agg(F.lit(metric_name).alias("metric"), F.count("*").alias("value"))


def with_percent_of_total(
    df: DataFrame, value_col: str, name: str, places: int = 4
) -> DataFrame:
    """Add each row's percentage of the grand total; null if the total is 0 or overflows.

    The total is a scalar subquery, so the rows themselves are never shuffled.
    """
    total = df.agg(F.try_sum(column(value_col))).scalar()
    return df.withColumn(
        name, rounded_ratio(column(value_col), total, places, factor=100)
    )


def percent_by_group(df: DataFrame, key: str, count_col: str, name: str) -> DataFrame:
    """Return each label's row count and percentage of all rows, ignoring case and accents.

    Each label is represented by the variant that sorts first.
    """
    counts_df = (
        df.groupBy(fold_text(column(key)).alias("_folded"))
        .agg(F.min(column(key)).alias(key), F.count("*").alias(count_col))
        .drop("_folded")
    )
    total = counts_df.agg(F.sum(count_col)).scalar()
    return counts_df.withColumn(name, percent_half_up(F.col(count_col), total))


def percent_within_parent(
    df: DataFrame, parent_col: str, child_col: str, count_col: str, name: str
) -> DataFrame:
    """Return the row count per parent and child, and its percentage of the parent's total.

    The window runs over the aggregated counts, one row per child, rather than the input rows.
    """
    counts_df = count_by(df, column(parent_col), column(child_col), name=count_col)
    parent_total = F.sum(count_col).over(Window.partitionBy(column(parent_col)))
    return counts_df.withColumn(name, percent_half_up(F.col(count_col), parent_total))
