"""Social media queries over a folder of landed API pages and flat tables.

The tables are ``feed_responses``, ``feed_owners``, ``posts``, ``page_insights`` and ``campaigns``.
:mod:`tidymill.plans.social.jobs` runs the same steps with CSV input and output folders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.documents import text_at
from tidymill.operators.filters import DateWindow, filter_in
from tidymill.plans.social import campaigns, contacts, flatten, insights, posts
from tidymill.plans.social.jobs import extract_feeds, read_landing
from tidymill.plans.social.posts import DEFAULT_WINDOW
from tidymill.plans.social.responses import (
    ITEM_KEY,
    Responses,
    failed_requests,
    read_response_pages,
)
from tidymill.plans.social.transforms import write_transformations
from tidymill.sources.csv_files import count_records, read_csv_typed, write_csv
from tidymill.sources.storage import join_path, create_scratch_folder
from tidymill.sources.tables import read_dataset


def _read_responses_with_owners(
    spark: SparkSession, folder: str, *feeds: str
) -> Responses:
    return read_response_pages(*read_landing(spark, folder), feeds)


def _read_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "feed_responses")


def _read_raw_posts(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return filter_in(read_dataset(spark, folder, "posts"), "feed", [feed])


def _load_posts(
    spark: SparkSession, folder: str, feed: str, window: DateWindow
) -> DataFrame:
    return posts.posts_in_window(
        posts.parse_posts(_read_raw_posts(spark, folder, feed)), window
    )


def _load_insights(spark: SparkSession, folder: str, window: DateWindow) -> DataFrame:
    parsed_df = insights.parse_insights(read_dataset(spark, folder, "page_insights"))
    return insights.insights_in_window(parsed_df, window)


def feed_response_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's items from the pages before its first failed page."""
    responses = read_response_pages(_read_feed_responses(spark, folder))
    item_ids_df = (
        responses.items()
        .withColumn("item_id", text_at(F.col("item"), "$.id"))
        .drop("item")
    )
    return responses.keep_accepted(item_ids_df).select(
        *ITEM_KEY, "feed", "parent_id", "item_id"
    )


def feed_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests to retry, with their first failed page and error message."""
    return failed_requests(_read_feed_responses(spark, folder))


def feed_posts_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed own posts and page posts into records with interaction counts."""
    return flatten.flatten_posts(
        _read_responses_with_owners(spark, folder, "own_posts", "page_posts")
    )


def feed_insights_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the landed insights into one record per page, metric and reported day."""
    return flatten.explode_insights(
        _read_responses_with_owners(spark, folder, "insights")
    )


def feed_campaigns_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed campaigns into records with account, settings and metrics."""
    return flatten.flatten_campaigns(
        _read_responses_with_owners(spark, folder, "campaigns")
    )


def feed_contacts_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed contacts into records, including duplicates."""
    return flatten.flatten_contacts(
        read_response_pages(_read_feed_responses(spark, folder), feeds=["contacts"])
    )


def feed_extract_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five flat files to scratch space and count the records read back from each."""
    output_folder = create_scratch_folder(spark, "flat-files")
    write_status = extract_feeds(spark, folder, output_folder)["written"]
    was_written = F.col("output").isin(
        [name for name, flag in write_status.items() if flag]
    )
    return count_records(spark, output_folder, list(write_status)).withColumn(
        "written", was_written
    )


def feed_to_page_summary(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the per-page engagement summary directly from landed API responses."""
    posts_df = flatten.flatten_posts(
        _read_responses_with_owners(spark, folder, "page_posts"), ["page_posts"]
    )
    return posts.page_summary(
        posts.posts_in_window(posts.parse_posts(posts_df), window)
    )


def contacts_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contact list from landed pages: one row per id, with first and last name."""
    return contacts.contact_list(
        contacts.parse_contacts(feed_contacts_flatten(spark, folder))
    )


def contacts_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the contacts."""
    return contacts.contacts_summary(contacts_transform(spark, folder))


def own_posts_transform(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the account's own posts in the date window, with their engagement score."""
    return posts.own_post_detail(_load_posts(spark, folder, "own_posts", window))


def own_posts_daily_summary(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarise the account's own posts per day."""
    return posts.daily_post_summary(_load_posts(spark, folder, "own_posts", window))


def page_posts_transform(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return page posts in the date window, each with its percentage of total interactions."""
    return posts.page_post_detail(_load_posts(spark, folder, "page_posts", window))


def page_posts_summary(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarise engagement per page in the date window."""
    return posts.page_summary(_load_posts(spark, folder, "page_posts", window))


def insights_transform(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the cleaned page metrics in the date window."""
    return insights.insight_detail(_load_insights(spark, folder, window))


def insights_pivot(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Pivot the standard page metrics to one row per page and day."""
    return insights.pivot_metrics(
        _load_insights(spark, folder, window), insights.STANDARD_METRICS
    )


def insights_daily_totals(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Sum each page metric per day across all pages."""
    return insights.daily_metric_totals(_load_insights(spark, folder, window))


def page_day_engagement(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Combine each page's daily post interactions with its reported reach."""
    page_posts = _load_posts(spark, folder, "page_posts", window)
    return insights.join_engagement_with_reach(
        page_posts, _load_insights(spark, folder, window)
    )


def campaigns_transform(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return active, paused and completed campaigns in the date window, with their ratios."""
    parsed_df = campaigns.parse_campaigns(read_dataset(spark, folder, "campaigns"))
    return campaigns.filter_reportable_campaigns(parsed_df, window)


def campaigns_by_objective(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarise spend, reach and mean ratios per campaign objective."""
    return campaigns.objective_summary(campaigns_transform(spark, folder, window))


def campaigns_by_account(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarise campaigns, spend and clicks per advertising account."""
    return campaigns.account_summary(campaigns_transform(spark, folder, window))


def social_transform_all(
    spark: SparkSession, folder: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write all twelve outputs to scratch space and count the records read back from each."""
    flat_files = {
        "own_posts": _read_raw_posts(spark, folder, "own_posts"),
        "page_posts": _read_raw_posts(spark, folder, "page_posts"),
        "page_insights": read_dataset(spark, folder, "page_insights"),
        "campaigns": read_dataset(spark, folder, "campaigns"),
        "contacts": feed_contacts_flatten(spark, folder),
    }
    output_folder = create_scratch_folder(spark, "social-reports")
    reports = write_transformations(spark, flat_files, output_folder, window)
    output_names = [name for report in reports.values() for name in report["outputs"]]
    return count_records(spark, output_folder, output_names)


def posts_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all posts to CSV and read them back as the downstream stage would."""
    raw_df = read_dataset(spark, folder, "posts")
    path = join_path(create_scratch_folder(spark, "hand-off"), "posts")
    write_csv(raw_df, path)
    return read_csv_typed(spark, path, raw_df.schema)
