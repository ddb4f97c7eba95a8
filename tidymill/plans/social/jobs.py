"""Entry points that extract landed API pages to flat files and transform those into reports.

A landing folder contains either JSON files (see :mod:`tidymill.plans.social.landing`) or the
Parquet tables ``feed_responses`` and ``feed_owners``. Date window bounds are at midnight UTC and
are both inclusive.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tidymill.functions.dates import format_offset_time, parse_declared_time
from tidymill.operators.columns import (
    add_missing_columns,
    select_columns,
    transform_columns,
)
from tidymill.operators.filters import DateWindow
from tidymill.plans.social.extract import write_failed_requests, write_flat_files
from tidymill.plans.social.flatten import FLAT_FILE_COLUMNS, flatten_posts
from tidymill.plans.social.landing import RESPONSES_FOLDER, read_landed_json
from tidymill.plans.social.posts import DEFAULT_WINDOW
from tidymill.plans.social.responses import (
    OWNERS_SCHEMA,
    RESPONSES_SCHEMA,
    read_response_pages,
)
from tidymill.plans.social.transforms import transform_page_posts, write_transformations
from tidymill.sources.csv_files import read_optional
from tidymill.sources.positions import with_source_order
from tidymill.sources.storage import join_path, path_exists
from tidymill.sources.tables import open_dataset_table

# No metric depends on these columns, so a flat file may omit them.
_OPTIONAL_COLUMNS = (
    "page_id",
    "account_id",
    "campaign_name",
    "daily_budget",
    "lifetime_budget",
    "stop_time",
    "ctr",
    "cpc",
)
_TIME_COLUMNS = ("created_time", "end_time", "start_time", "stop_time")


def read_landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read response pages and owners from a landing folder using their declared schemas."""
    if path_exists(spark, join_path(folder, RESPONSES_FOLDER)):
        return read_landed_json(spark, folder)
    pages = open_dataset_table(spark, folder, "feed_responses").read(RESPONSES_SCHEMA)
    return pages, open_dataset_table(spark, folder, "feed_owners").read(OWNERS_SCHEMA)


def read_flat_file(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read the declared columns of ``<name>`` or ``<name>.csv`` as strings; ``None`` if missing."""
    path = join_path(folder, name)
    raw_df = read_optional(spark, path if path_exists(spark, path) else f"{path}.csv")
    if raw_df is None:
        return None
    columns = FLAT_FILE_COLUMNS[name]
    if name == "contacts":
        return select_columns(with_source_order(raw_df), ["line_id", *columns])
    optional_columns = [column for column in columns if column in _OPTIONAL_COLUMNS]
    return select_columns(add_missing_columns(raw_df, optional_columns), columns)


def _normalize_timestamps(df: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Convert timestamps from the formats in ``layouts``, if any, to the feed format."""

    def reformat_timestamp(column: Column) -> Column:
        return format_offset_time(parse_declared_time(column, layouts))

    return transform_columns(df, _TIME_COLUMNS if layouts else (), reformat_timestamp)


def extract_feeds(spark: SparkSession, landing_folder: str, output_folder: str) -> dict:
    """Extract landed API pages into the five flat CSV files and a list of failed requests."""
    return {
        "written": write_flat_files(*read_landing(spark, landing_folder), output_folder)
    }


def transform_feeds(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    date_from: date = DEFAULT_WINDOW.start,
    date_to: date = DEFAULT_WINDOW.end,
    files: tuple[str, ...] = tuple(FLAT_FILE_COLUMNS),
    all_metrics: bool = False,
    time_layouts: tuple[str, ...] = (),
) -> dict:
    """Transform the flat CSV files into their twelve outputs, overwriting previous results.

    Missing files are skipped with a warning; any other read error fails the job. With
    ``all_metrics``, the insights pivot has a column for every metric found. Timestamps are parsed
    in the feed format unless ``time_layouts`` such as ``yyyy-MM-ddTHH:mm:ssX`` are provided.
    """
    inputs = {name: read_flat_file(spark, input_folder, name) for name in files}
    normalized_inputs = {
        name: _normalize_timestamps(df, time_layouts)
        for name, df in inputs.items()
        if df is not None
    }
    window = DateWindow(date_from, date_to)
    return write_transformations(
        spark, normalized_inputs, output_folder, window, all_metrics
    )


def run_social_flow(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    date_from: date = DEFAULT_WINDOW.start,
    date_to: date = DEFAULT_WINDOW.end,
) -> dict:
    """Extract a landing folder to flat files in ``flat``, then transform them into ``reports``."""
    flat_folder = join_path(output_folder, "flat")
    reports_folder = join_path(output_folder, "reports")
    extract_result = extract_feeds(spark, landing_folder, flat_folder)
    return extract_result | {
        "reports": transform_feeds(
            spark, flat_folder, reports_folder, date_from, date_to
        )
    }


def summarize_landed_pages(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    date_from: date = DEFAULT_WINDOW.start,
    date_to: date = DEFAULT_WINDOW.end,
) -> dict:
    """Write page posts, their summary and failed requests directly from landed API pages."""
    responses = read_response_pages(*read_landing(spark, landing_folder))
    write_failed_requests(responses, output_folder)
    posts_df = flatten_posts(responses, ["page_posts"])
    return transform_page_posts(posts_df, DateWindow(date_from, date_to)).write(
        output_folder
    )
