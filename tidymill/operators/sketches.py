"""Approximate aggregations using fixed-size sketches: a single pass with no shuffle of raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.columns import column, quote_identifier

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Pre-merge sketches in groups of this many tasks so that no single task receives them all.
TASKS_PER_MERGE = 512


def _merge_group_id() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)


def build_hll_sketches(
    df: DataFrame, key: str, sketch_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``row_count`` and named, storable HyperLogLog sketches of columns for each group.

    Nulls are skipped. Values are hashed first because the sketch itself would also skip ``''``.
    """
    hashes = [
        F.when(column(source).isNotNull(), F.xxhash64(column(source))).alias(name)
        for name, source in sketch_columns.items()
    ]
    sketch_aggs = [
        F.hll_sketch_agg(name, _REGISTER_BITS).alias(name) for name in sketch_columns
    ]
    union_aggs = [F.hll_union_agg(name).alias(name) for name in sketch_columns]
    return (
        df.select(key, _merge_group_id().alias("_group"), *hashes)
        .groupBy(key, "_group")
        .agg(F.count("*").alias("row_count"), *sketch_aggs)
        .groupBy(key)
        .agg(F.sum("row_count").alias("row_count"), *union_aggs)
    )


def estimate_distinct_count(sketch: Column) -> Column:
    """Union HyperLogLog sketches and estimate their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def quantiles_by(
    df: DataFrame, key: str, value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``value_count`` and approximate, non-interpolated ``p<percentile>`` columns per group."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column(value), fractions, _QUANTILE_ACCURACY)
    return df.groupBy(column(key)).agg(
        F.count(column(value)).alias("value_count"),
        *[
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_frequent_values(
    df: DataFrame, names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of string columns that occur in at least ``min_share`` of the rows.

    Each column uses a frequent-items sketch with an error below a tenth of that share. The cutoff
    is 80% of ``min_share``, so there are no false negatives and false positives are close to it.
    """
    top_k = F.lit(round(2 / min_share))
    max_tracked = F.lit(round(30 / min_share))
    sketches = [
        F.call_function("approx_top_k_accumulate", column(name), max_tracked).alias(
            name
        )
        for name in names
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    counts_df = (
        df.withColumn("_group", _merge_group_id())
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot(
            "_rows", [quote_identifier(name) for name in names], "column_name", "sketch"
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("_rows").alias("total_rows"),
        )
        .select("column_name", F.inline("top"), "total_rows")
    )
    is_frequent = F.col("count") >= F.col("total_rows") * (0.8 * min_share)
    return counts_df.filter(F.col("item").isNotNull() & is_frequent).withColumnsRenamed(
        {"item": "value", "count": "approx_rows"}
    )
