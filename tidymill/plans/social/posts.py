"""Engagement metrics for the account's own posts and its page posts."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_timestamp_utc, to_day
from tidymill.functions.numbers import rounded_ratio
from tidymill.functions.text import fill_text, has_text
from tidymill.operators.columns import (
    with_columns_no_pushdown,
    to_numeric_or_zero,
    transform_columns,
)
from tidymill.operators.filters import DateWindow, filter_date_range
from tidymill.operators.shares import with_percent_of_total

DEFAULT_WINDOW = DateWindow(date(2024, 1, 1), date(2025, 12, 31))
POSTS_SCHEMA = (
    "feed string, page_name string, page_id string, post_id string, message string, "
    "created_time string, likes string, comments string, shares string"
)
# Weight of each interaction type in the engagement score.
ENGAGEMENT_WEIGHTS = {"likes": 1, "comments": 2, "shares": 3}
COUNT_COLUMNS = tuple(ENGAGEMENT_WEIGHTS)
_DETAIL_COLUMNS = ("post_id", "created_time", *COUNT_COLUMNS, "total_interactions")


def add_engagement_metrics(posts: DataFrame) -> DataFrame:
    """Add ``total_interactions`` and the weighted ``engagement_score``; null on bigint overflow."""
    weighted_counts = [
        F.try_multiply(name, F.lit(weight))
        for name, weight in ENGAGEMENT_WEIGHTS.items()
    ]
    totals = {
        "total_interactions": reduce(F.try_add, COUNT_COLUMNS),
        "engagement_score": reduce(F.try_add, weighted_counts),
    }
    return posts.withColumns(totals)


def parse_posts(raw_df: DataFrame) -> DataFrame:
    """Parse flattened posts into a UTC timestamp, date, counts and engagement metrics.

    Invalid counts default to 0, and ``message`` is replaced with a ``has_text`` flag.
    """
    timestamped_df = with_columns_no_pushdown(
        raw_df, {"created_time": parse_timestamp_utc(F.col("created_time"))}
    )
    filled_df = transform_columns(
        timestamped_df, ["page_name", "page_id", "post_id"], fill_text
    )
    derived_columns = {
        "has_text": has_text(F.col("message")),
        "date": to_day(F.col("created_time")),
    }
    typed_df = to_numeric_or_zero(filled_df, COUNT_COLUMNS, "bigint")
    return add_engagement_metrics(typed_df).withColumns(derived_columns).drop("message")


def posts_in_window(
    parsed: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter parsed posts to those created in the date window."""
    return filter_date_range(parsed, "created_time", window)


def own_post_detail(posts: DataFrame) -> DataFrame:
    """Select the detail columns and engagement score for the account's own posts."""
    return posts.select(*_DETAIL_COLUMNS, "engagement_score", "has_text", "date")


def page_post_detail(posts: DataFrame) -> DataFrame:
    """Return each page post with its percentage of the total interactions in ``posts``."""
    return with_percent_of_total(
        posts.select(*_DETAIL_COLUMNS), "total_interactions", "engagement_rate"
    )


def _aggregate_posts(
    posts: DataFrame, keys: tuple[str, ...], avg_column: Column, avg_alias: str
) -> DataFrame:
    return posts.groupBy(*keys).agg(
        F.count("*").alias("total_posts"),
        *[F.try_sum(column).alias(f"total_{column}") for column in COUNT_COLUMNS],
        rounded_ratio(F.try_sum(avg_column), F.count(avg_column), places=2).alias(
            avg_alias
        ),
    )


def daily_post_summary(posts: DataFrame) -> DataFrame:
    """Aggregate post counts, interactions and the mean engagement score per day."""
    return _aggregate_posts(
        posts, ("date",), F.col("engagement_score"), "avg_engagement_score"
    )


def page_summary(posts: DataFrame, *within: str) -> DataFrame:
    """Aggregate post counts and interactions by page name and any ``within`` columns."""
    return _aggregate_posts(
        posts, ("page_name", *within), F.col("total_interactions"), "avg_interactions"
    )
