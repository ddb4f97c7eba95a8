"""Read the raw JSON files that a fetcher writes to a landing folder.

The folder has three subfolders of JSON Lines files, with one line per response: its ``request_id``,
``feed``, ``parent_id``, ``page_no``, ``fetched_at`` and the unmodified ``body`` as a string.
``responses`` contains the feeds; ``pages`` and ``ad_accounts`` contain the owner listings.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.documents import text_at
from tidymill.operators.dedup import dedup_keep_first
from tidymill.operators.merge import union_by_name
from tidymill.plans.social.responses import (
    ITEM_KEY,
    RESPONSES_SCHEMA,
    read_response_pages,
)
from tidymill.sources.csv_files import read_optional
from tidymill.sources.storage import join_path, materialize
from tidymill.sources.tables import create_empty_dataframe

log = logging.getLogger(__name__)

RESPONSES_FOLDER = "responses"
# Maps each listing subfolder to the feeds whose parent IDs must appear in that listing.
FEEDS_BY_LISTING = {"pages": ["page_posts", "insights"], "ad_accounts": ["campaigns"]}


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(
        path, RESPONSES_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )


def _read_owner_listing(spark: SparkSession, path: str, feeds: list[str]) -> DataFrame:
    """Return ``owner_id, name, feed``, with no rows if the listing is missing, failed or empty."""

    def skip_listing(reason: str) -> DataFrame:
        log.warning("the listing %s %s; skipping %s", path, reason, " and ".join(feeds))
        return create_empty_dataframe(
            spark, "owner_id string, name string, feed string"
        )

    if (pages := read_optional(spark, path, _read_responses)) is None:
        return skip_listing("is missing")
    listing = read_response_pages(pages)
    if failure := listing.failures().first():
        return skip_listing(
            f"failed at page {failure.first_failed_page} ({failure.error_message})"
        )
    fields = {
        "owner_id": text_at(F.col("item"), "$.id"),
        "name": text_at(F.col("item"), "$.name"),
    }
    accepted_df = listing.keep_accepted(
        listing.items().withColumns(fields).drop("item")
    )
    owners = materialize(
        dedup_keep_first(accepted_df, ["owner_id"], ITEM_KEY), "owners"
    )
    if owners.isEmpty():
        return skip_listing("is empty")
    return owners.select(*fields, F.explode(F.lit(feeds)).alias("feed"))


def read_landed_json(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return a landing folder's response pages and its owners with their allowed feeds."""
    pages = _read_responses(spark, join_path(folder, RESPONSES_FOLDER))
    listings = (
        _read_owner_listing(spark, join_path(folder, name), FEEDS_BY_LISTING[name])
        for name in FEEDS_BY_LISTING
    )
    return pages, union_by_name(listings)
