"""Daily page metrics in long and wide format."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import sum_or_zero
from tidymill.functions.dates import parse_timestamp_utc, to_day
from tidymill.functions.numbers import rounded_ratio
from tidymill.functions.text import fill_text
from tidymill.operators.columns import (
    with_columns_no_pushdown,
    to_numeric_or_zero,
    transform_columns,
)
from tidymill.operators.filters import DateWindow, filter_date_range
from tidymill.operators.merge import union_by_name
from tidymill.plans.social.posts import DEFAULT_WINDOW

STANDARD_METRICS = ("page_engaged_users", "page_fans", "page_impressions", "page_reach")
_PAGE_DAY_KEY = ("page_name", "date")


def parse_insights(raw_df: DataFrame) -> DataFrame:
    """Parse flattened insights into a UTC timestamp, date and numeric value (0 if invalid)."""
    timestamped_df = with_columns_no_pushdown(
        raw_df, {"end_time": parse_timestamp_utc(F.col("end_time"))}
    )
    filled_df = transform_columns(
        timestamped_df, ["page_name", "page_id", "metric"], fill_text
    )
    return to_numeric_or_zero(filled_df, ["value"], "double").withColumn(
        "date", to_day(F.col("end_time"))
    )


def insights_in_window(
    parsed: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter parsed insights to those whose ``end_time`` is in the date window."""
    return filter_date_range(parsed, "end_time", window)


def insight_detail(insights: DataFrame) -> DataFrame:
    """Select the insight detail columns, excluding page identifiers."""
    return insights.select("metric", "value", "end_time", "date")


def _collect_distinct_metrics(insights: DataFrame) -> list[str]:
    """Collect sorted distinct metrics, raising like ``pivot`` if they exceed ``pivotMaxValues``."""
    max_values = int(insights.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    metrics = [
        row.metric for row in insights.select("metric").distinct().take(max_values + 1)
    ]
    if len(metrics) > max_values:
        raise ValueError(f"more than {max_values} metrics; name the ones to pivot")
    return sorted(metrics)


def _build_metric_column_names(metrics: Sequence[str]) -> list[str]:
    """Build a column name per metric, suffixing collisions (Spark names are case-insensitive)."""
    name_counts = Counter(_PAGE_DAY_KEY)
    names = []
    for metric in metrics:
        name = metric or "unnamed"
        name_counts[name.lower()] += 1
        names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{name_counts[name.lower()]}"
        )
    return names


def pivot_metrics(
    insights: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per page name and date, summing each metric (0 if not reported).

    If ``metrics`` is omitted, they are inferred from the data, which requires an extra scan.
    """
    metrics = _collect_distinct_metrics(insights) if metrics is None else metrics
    sums = [
        sum_or_zero(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for metric, name in zip(metrics, _build_metric_column_names(metrics))
    ]
    if not sums:
        return insights.select(*_PAGE_DAY_KEY).distinct()
    return insights.groupBy(*_PAGE_DAY_KEY).agg(*sums)


def daily_metric_totals(insights: DataFrame) -> DataFrame:
    """Sum each metric per day across all pages."""
    return insights.groupBy("date", "metric").agg(F.sum("value").alias("total_value"))


def join_engagement_with_reach(page_posts: DataFrame, insights: DataFrame) -> DataFrame:
    """Combine each page's daily post and interaction totals with its reported reach.

    Reach is null on days with no insights, and 0 on days with only other metrics. A union and a
    single aggregation replace two aggregations and a full outer join.
    """
    reach = (
        F.when(F.col("metric") == "page_reach", F.col("value"))
        .otherwise(0.0)
        .alias("reach")
    )
    combined_df = union_by_name(
        [
            page_posts.select(*_PAGE_DAY_KEY, "total_interactions"),
            insights.select(*_PAGE_DAY_KEY, reach),
        ]
    )
    interactions = sum_or_zero(F.col("total_interactions"))
    return combined_df.groupBy(*_PAGE_DAY_KEY).agg(
        F.count("total_interactions").alias("total_posts"),
        interactions.alias("total_interactions"),
        F.sum("reach").alias("page_reach"),
        rounded_ratio(interactions, F.sum("reach"), places=4).alias(
            "interactions_per_reach"
        ),
    )
