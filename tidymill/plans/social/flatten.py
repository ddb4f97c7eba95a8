"""Flatten each feed's JSON items into records. JSON nulls are treated as missing values.

Each function takes the result of ``read_response_pages`` (with owners, for feeds that have them)
and preserves item positions. Values are not trimmed, parsed or deduplicated here.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.documents import elements_at, integer_at, member_at, text_at
from tidymill.plans.social.responses import ITEM_KEY, Responses

_POST_FIELDS = ("post_id", "message", "created_time", "likes", "comments", "shares")
_CAMPAIGN_SETTINGS = (
    "status",
    "objective",
    "daily_budget",
    "lifetime_budget",
    "start_time",
    "stop_time",
)
_CAMPAIGN_METRICS = ("impressions", "clicks", "spend", "reach", "ctr", "cpc")

# Output columns for each of the five flat files.
FLAT_FILE_COLUMNS = {
    "own_posts": _POST_FIELDS,
    "page_posts": ("page_name", "page_id", *_POST_FIELDS),
    "page_insights": ("page_name", "page_id", "metric", "value", "end_time"),
    "campaigns": (
        "account_name",
        "account_id",
        "campaign_id",
        "campaign_name",
        *_CAMPAIGN_SETTINGS,
        *_CAMPAIGN_METRICS,
    ),
    "contacts": ("friend_id", "name"),
}


def _extract_item_text(*field_names: str) -> Column:
    return text_at(F.col("item"), *[f"$.{name}" for name in field_names], default="")


def _select_accepted_records(
    responses: Responses, items: DataFrame, fields: dict[str, Column]
) -> DataFrame:
    return responses.keep_accepted(
        items.withColumns(fields).select("landing", "item_no", *fields)
    )


def _filter_known_owners(
    records: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    matched = records.filter(F.col("owner_name").isNotNull())
    return matched.withColumnsRenamed(
        {"owner_name": name_column, "parent_id": id_column}
    )


def flatten_posts(
    responses: Responses, feeds: Collection[str] = ("own_posts", "page_posts")
) -> DataFrame:
    """Flatten own posts and page posts, falling back to ``story`` when ``message`` is missing."""
    item = F.col("item")
    is_page_post = F.col("feed") == "page_posts"
    fields = {
        "post_id": _extract_item_text("id"),
        "message": _extract_item_text("message", "story"),
        "created_time": _extract_item_text("created_time"),
        "likes": integer_at(item, "$.likes.summary.total_count", default=0),
        "comments": integer_at(item, "$.comments.summary.total_count", default=0),
        "shares": integer_at(item, "$.shares.count", default=0),
    }
    records = _select_accepted_records(responses, responses.items(*feeds), fields)
    return records.filter(~is_page_post | F.col("owner_name").isNotNull()).select(
        *ITEM_KEY,
        "feed",
        F.when(is_page_post, F.col("owner_name")).alias("page_name"),
        F.when(is_page_post, F.col("parent_id")).alias("page_id"),
        *fields,
    )


def explode_insights(responses: Responses) -> DataFrame:
    """Return one row per page, metric and reported day; ``value_no`` is the day's 1-based index."""
    exploded_values = F.posexplode(elements_at(F.col("item"), "$.values")).alias(
        "index", "reading"
    )
    metrics = responses.items("insights").withColumn(
        "metric", _extract_item_text("name")
    )
    fields = {
        "value_no": F.col("index") + 1,
        "metric": F.col("metric"),
        "value": text_at(F.col("reading"), "$.value", default="0"),
        "end_time": text_at(F.col("reading"), "$.end_time", default=""),
    }
    records = _select_accepted_records(
        responses, metrics.select("*", exploded_values), fields
    )
    matched = _filter_known_owners(records, "page_name", "page_id")
    return matched.select(*ITEM_KEY, "value_no", *FLAT_FILE_COLUMNS["page_insights"])


def flatten_campaigns(responses: Responses) -> DataFrame:
    """Extract each campaign's account, settings and first insights entry as raw strings."""
    metrics = member_at(F.col("item"), "$.insights.data[0]")
    fields = {
        "campaign_id": _extract_item_text("id"),
        "campaign_name": _extract_item_text("name"),
        **{name: _extract_item_text(name) for name in _CAMPAIGN_SETTINGS},
        **{
            name: text_at(metrics, f"$.{name}", default="0")
            for name in _CAMPAIGN_METRICS
        },
    }
    records = _select_accepted_records(responses, responses.items("campaigns"), fields)
    matched = _filter_known_owners(records, "account_name", "account_id")
    return matched.select(*ITEM_KEY, *FLAT_FILE_COLUMNS["campaigns"])


def flatten_contacts(responses: Responses) -> DataFrame:
    """Extract each contact's ID and name."""
    fields = {"friend_id": _extract_item_text("id"), "name": _extract_item_text("name")}
    return _select_accepted_records(
        responses, responses.items("contacts"), fields
    ).select(*ITEM_KEY, *fields)
