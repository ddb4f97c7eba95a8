"""Parse paginated API responses into the items of each request.

Pages are keyed by ``request_id`` and ``page_no``, and duplicates count once. A page *fails* if its
body is not a JSON object or contains an ``error``. Results after a failure are unreliable, so a
page is *accepted* only if neither it nor an earlier page of the same request fails.

Each body is parsed once and materialized to scratch space. Acceptance is computed from a narrow
projection of that data, and only the fields extracted from the items are joined to the result.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.documents import (
    PARSER_SETTINGS,
    elements_at,
    parse_object,
    text_at,
)
from tidymill.operators.columns import with_columns_no_pushdown
from tidymill.operators.filters import delete_where, filter_in
from tidymill.operators.joins import join_parent, lookup_join
from tidymill.session import session_settings
from tidymill.sources.storage import materialize

RESPONSES_SCHEMA = (
    "request_id bigint, feed string, parent_id string, page_no int, "
    "fetched_at timestamp_ntz, body string"
)
OWNERS_SCHEMA = "owner_id string, kind string, name string"
PAGE_KEY = ["request_id", "page_no"]
ITEM_KEY = [*PAGE_KEY, "item_no"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``failed``, ``error_message`` and ``items``. Requires PARSER_SETTINGS."""
    page_label = F.format_string("page %s of request %s", "page_no", "request_id")
    document = F.col("document")
    derived_columns = {
        "failed": document.isNull() | text_at(document, "$.error").isNotNull(),
        "error_message": text_at(document, "$.error.message"),
        "items": elements_at(document, "$.data"),
    }
    parsed_df = with_columns_no_pushdown(
        pages, {"document": parse_object(F.col("body"), page_label)}
    )
    return parsed_df.withColumns(derived_columns).drop("body", "document")


def find_first_failures(parsed_df: DataFrame) -> DataFrame:
    """Return each failed request's ``first_failed_page`` and that page's ``error_message``."""
    return (
        parsed_df.filter("failed")
        .groupBy("request_id")
        .agg(
            F.min("page_no").alias("first_failed_page"),
            F.min_by("error_message", "page_no").alias("error_message"),
        )
    )


def failed_requests(pages: DataFrame) -> DataFrame:
    """Parse landed pages and materialize :func:`find_first_failures`, discarding the items."""
    with session_settings(pages.sparkSession, PARSER_SETTINGS):
        return materialize(find_first_failures(parse_pages(pages)), "failed-requests")


@dataclass(frozen=True)
class Responses:
    """All ``parsed`` pages and the deduplicated ``accepted`` ones, keyed by row ID ``landing``."""

    parsed: DataFrame
    accepted: DataFrame

    def failures(self) -> DataFrame:
        """Apply :func:`find_first_failures` to the parsed pages."""
        return find_first_failures(self.parsed)

    def items(self, *feeds: str) -> DataFrame:
        """Return ``landing, item_no, item`` for ``feeds`` (all by default), accepted or not."""
        pages = filter_in(self.parsed, "feed", feeds) if feeds else self.parsed
        items = pages.select("landing", F.posexplode("items").alias("item_no", "item"))
        return items.withColumn("item_no", F.col("item_no") + 1)

    def keep_accepted(self, df: DataFrame) -> DataFrame:
        """Filter to records from accepted pages, adding the page key, feed and owner."""
        return df.join(self.accepted, "landing").drop("landing")


def _filter_pages_for_feeds(pages: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Filter pages to ``feeds``, or return all pages if any request mixes them with other feeds."""
    is_selected = F.col("feed").isin(*feeds)
    is_mixed = (F.bool_or(is_selected) & ~F.bool_and(is_selected)).alias("is_mixed")
    mixed_requests_df = pages.groupBy("request_id").agg(is_mixed).filter("is_mixed")
    return pages.filter(is_selected) if mixed_requests_df.isEmpty() else pages


def _with_owner_names(pages: DataFrame, owners: DataFrame) -> DataFrame:
    extra_join_keys = [column for column in owners.columns if column == "feed"]
    owner_name = F.coalesce("name", F.lit("")).alias("owner_name")
    owner_names_df = owners.select(
        F.col("owner_id").alias("parent_id"), *extra_join_keys, owner_name
    )
    return join_parent(
        pages, owner_names_df, "parent_id", keep_orphans=True, within=extra_join_keys
    )


def read_response_pages(
    pages: DataFrame,
    owners: DataFrame | None = None,
    feeds: Collection[str] | None = None,
) -> Responses:
    """Parse landed pages, optionally for ``feeds``, accepting each request up to its first failure.

    With ``owners``, ``owner_name`` is the name of the requested page or account: ``''`` if unnamed
    and null if unmatched. If ``owners`` has a ``feed`` column, it is an additional join key.
    """
    pages = pages if feeds is None else _filter_pages_for_feeds(pages, feeds)
    with session_settings(pages.sparkSession, PARSER_SETTINGS):
        indexed_df = parse_pages(pages).withColumn(
            "landing", F.monotonically_increasing_id()
        )
        parsed_df = materialize(indexed_df, "parsed-pages")
    metadata_df = parsed_df.select("landing", *PAGE_KEY, "feed", "parent_id")
    failures_df = find_first_failures(parsed_df).drop("error_message")
    joined_df = lookup_join(metadata_df, failures_df, ["request_id"])
    accepted_df = (
        delete_where(joined_df, F.col("page_no") >= F.col("first_failed_page"))
        .groupBy(*PAGE_KEY, "feed", "parent_id")
        .agg(F.min("landing").alias("landing"))
    )
    return Responses(
        parsed_df,
        accepted_df if owners is None else _with_owner_names(accepted_df, owners),
    )
