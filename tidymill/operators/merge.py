"""Key-based upserts of a batch into a target table.

An upsert replaces whole key groups rather than individual rows: all target rows whose key appears
in the batch are deleted, and all batch rows are inserted. Key comparison is exact and null-safe,
so loading a batch is idempotent.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum, sum_or_zero
from tidymill.functions.dates import format_datetime, utc_literal
from tidymill.functions.numbers import round_half_even
from tidymill.operators.columns import column, select_columns
from tidymill.operators.filters import delete_where
from tidymill.operators.joins import lookup_join, split_by_bloom_filter


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``source_col``."""
    return union_by_name(
        df.select(F.lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return select_columns(df, keys).distinct()


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys that occur on both sides."""
    return _distinct_keys(left, keys).intersect(_distinct_keys(right, keys))


def rows_to_update(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is in the target."""
    return lookup_join(batch, _distinct_keys(target, keys), keys, "left_semi")


def rows_to_insert(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return lookup_join(batch, _distinct_keys(target, keys), keys, "left_anti")


def get_unmatched_target_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the batch. Most of them are never shuffled."""
    batch_keys = _distinct_keys(batch, keys)
    unmatched_df, candidates_df = split_by_bloom_filter(target, batch_keys, keys)
    return unmatched_df.union(lookup_join(candidates_df, batch_keys, keys, "left_anti"))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting the batch into the target."""
    return union_by_name([get_unmatched_target_rows(target, batch, keys), batch])


def keep_latest_versions(
    batches: DataFrame, keys: Sequence[str], version_col: str, stored: bool = False
) -> DataFrame:
    """Keep all rows of the latest version of each key.

    Only keys with multiple versions are looked up, and those are usually few. Set ``stored`` for
    materialized batches: an extra scan then keeps most other rows out of the shuffle.
    """
    version = column(version_col)
    multi_version_keys = (
        batches.groupBy(*map(column, keys))
        .agg(F.max(version).alias("_newest"), F.min(version).alias("_oldest"))
        .filter(F.col("_oldest") < F.col("_newest"))
        .drop("_oldest")
    )

    def drop_stale_versions(df: DataFrame) -> DataFrame:
        return delete_where(
            lookup_join(df, multi_version_keys, keys), version < F.col("_newest")
        ).drop("_newest")

    if not stored:
        return drop_stale_versions(batches)
    unmatched_df, candidates_df = split_by_bloom_filter(
        batches, multi_version_keys, keys
    )
    return unmatched_df.union(drop_stale_versions(candidates_df))


def upsert_in_order(
    target: DataFrame, batches: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Upsert multiple batches in ascending ``version_col`` order, using a single merge."""
    return union_by_name(
        [
            get_unmatched_target_rows(target, batches, keys),
            keep_latest_versions(batches, keys, version_col),
        ]
    )


def key_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    amount_col: str | None = None,
) -> DataFrame:
    """Preview the upsert action (``update``, ``insert`` or ``keep``) and row counts for each key.

    With ``amount_col``, also sum that column for each side, rounded to cents. Both sides feed one
    aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """
    columns = [*keys, amount_col] if amount_col else keys
    sides = {
        "target": select_columns(target, columns),
        "batch": select_columns(batch, columns),
    }
    metrics = {f"{side}_rows": F.count_if(F.col("_side") == side) for side in sides}
    if amount_col:
        for side in sides:
            side_amount = F.when(F.col("_side") == side, column(amount_col))
            metrics[f"{side}_{amount_col}"] = round_half_even(exact_sum(side_amount))
    metrics_df = (
        union_with_source(sides, "_side")
        .groupBy(*map(column, keys))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    action = (
        F.when(F.col("batch_rows") == 0, "keep")
        .when(F.col("target_rows") == 0, "insert")
        .otherwise("update")
    )
    return metrics_df.select(
        *map(column, keys), action.alias("action"), *map(column, metrics)
    )


def compute_upsert_counts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row of upsert metrics. All metrics count rows, not keys."""

    def count_rows(side: str, *actions: str) -> Column:
        return sum_or_zero(
            F.when(F.col("action").isin(*actions), F.col(f"{side}_rows"))
        )

    return key_changes(target, batch, keys).agg(
        count_rows("target", "keep", "update").alias("existing_rows"),
        count_rows("batch", "insert", "update").alias("batch_rows"),
        count_rows("batch", "update").alias("rows_to_update"),
        count_rows("batch", "insert").alias("rows_to_insert"),
        count_rows("target", "keep").alias("rows_kept"),
        (count_rows("target", "keep") + count_rows("batch", "insert", "update")).alias(
            "final_rows"
        ),
    )


def date_span_label(dates: Column) -> Column:
    """Aggregate dates into text like ``2024-01-01 to 2024-12-31``; null if there are none."""
    return F.concat(
        format_datetime(F.min(dates)), F.lit(" to "), format_datetime(F.max(dates))
    )


def add_batch_metadata(
    batch: DataFrame, date_col: str, run_time: datetime
) -> DataFrame:
    """Add ``export_date``, the date range of the whole batch, and ``run_timestamp``."""
    date_range = batch.agg(date_span_label(column(date_col)))
    return batch.withColumns(
        {"export_date": date_range.scalar(), "run_timestamp": utc_literal(run_time)}
    )
