"""Extract the five flat files from raw API response pages."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tidymill.concurrency import run_concurrently
from tidymill.plans.social import flatten
from tidymill.plans.social.responses import ITEM_KEY, Responses, read_response_pages
from tidymill.sources.csv_files import write_csv, write_records
from tidymill.sources.storage import join_path, materialize

log = logging.getLogger(__name__)


def write_failed_requests(responses: Responses, output_folder: str) -> None:
    """Write each failed request with its error message to ``failed_requests``."""
    path = join_path(output_folder, "failed_requests")
    if failed_count := write_csv(responses.failures(), path):
        log.warning(
            "%d requests failed part way; their errors are in %s", failed_count, path
        )


def flatten_social_feeds(responses: Responses) -> dict[str, DataFrame]:
    """Return a flattened DataFrame for each flat file, keyed by name.

    Contacts are sorted in response order because downstream deduplication keeps the first record.
    """
    return {
        "own_posts": flatten.flatten_posts(responses, ["own_posts"]),
        "page_posts": flatten.flatten_posts(responses, ["page_posts"]),
        "page_insights": flatten.explode_insights(responses),
        "campaigns": flatten.flatten_campaigns(responses),
        "contacts": flatten.flatten_contacts(responses).orderBy(*ITEM_KEY),
    }


def write_flat_files(
    pages: DataFrame, owners: DataFrame, output_folder: str
) -> dict[str, bool]:
    """Write each flat file as a CSV folder and return whether each was written.

    Empty outputs are skipped, except for ``own_posts``.
    """
    responses = read_response_pages(pages, owners)
    write_failed_requests(responses, output_folder)
    materialized_responses = replace(
        responses, accepted=materialize(responses.accepted, "accepted-pages")
    )
    datasets = flatten_social_feeds(materialized_responses)
    write_tasks = {
        name: partial(
            write_records,
            datasets[name],
            join_path(output_folder, name),
            columns,
            skip_empty=name != "own_posts",
        )
        for name, columns in flatten.FLAT_FILE_COLUMNS.items()
    }
    return run_concurrently(pages.sparkSession, write_tasks)
