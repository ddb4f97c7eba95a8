"""Transformations that build the outputs for each of the five flat files."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import methodcaller

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidymill.concurrency import run_concurrently
from tidymill.operators.filters import DateWindow
from tidymill.operators.profile import count_rows_by_step
from tidymill.plans.social import campaigns, contacts, insights, posts
from tidymill.sources.csv_files import write_csv
from tidymill.sources.storage import join_path, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Transformation:
    """A pipeline that applies named ``steps`` to ``parsed`` rows and builds named ``outputs``."""

    parsed: DataFrame
    steps: dict[str, Callable[[DataFrame], DataFrame]]
    outputs: dict[str, Callable[[DataFrame], DataFrame]]

    def write(self, output_folder: str) -> dict:
        """Write each output as CSV, even if it is empty.

        The input is parsed once. Row counts are observed at each step, and only the remaining
        rows are materialized.
        """
        observations = [Observation() for _ in range(len(self.steps) + 1)]
        df = self.parsed.observe(observations[0], F.count("*").alias("rows"))
        for step, observation in zip(self.steps.values(), observations[1:]):
            df = step(df).observe(observation, F.count("*").alias("rows"))
        filtered_df = materialize(df, "kept-rows")
        row_counts = pairwise(observation.get["rows"] for observation in observations)
        step_metrics = [
            {
                "step": name,
                "rows_before": before,
                "rows_after": after,
                "rows_removed": before - after,
            }
            for name, (before, after) in zip(self.steps, row_counts)
        ]
        write_results = {
            name: write_csv(build_output(filtered_df), join_path(output_folder, name))
            for name, build_output in self.outputs.items()
        }
        return {"steps": step_metrics, "outputs": write_results}


def count_window_attrition(
    parsed_df: DataFrame, timestamp_column: str, window: DateWindow
) -> DataFrame:
    """Count rows before and after a date window filter, which also drops unparseable timestamps."""
    return count_rows_by_step(
        parsed_df, {"date_window": window.contains(F.col(timestamp_column))}
    )


def transform_own_posts(raw: DataFrame, window: DateWindow) -> Transformation:
    """Define the detail and daily summary outputs for own posts in the date window."""
    steps = {"date_window": partial(posts.posts_in_window, window=window)}
    outputs = {
        "own_posts_transform": posts.own_post_detail,
        "own_posts_daily_summary": posts.daily_post_summary,
    }
    return Transformation(posts.parse_posts(raw), steps, outputs)


def transform_page_posts(raw: DataFrame, window: DateWindow) -> Transformation:
    """Define the detail and per-page summary outputs for page posts in the date window."""
    steps = {"date_window": partial(posts.posts_in_window, window=window)}
    outputs = {
        "page_posts_transform": posts.page_post_detail,
        "page_posts_summary": posts.page_summary,
    }
    return Transformation(posts.parse_posts(raw), steps, outputs)


def transform_insights(
    raw: DataFrame, window: DateWindow, all_metrics: bool = False
) -> Transformation:
    """Define the detail, page-day pivot and daily total outputs for metrics in the date window.

    The pivot includes the standard metrics, or every metric in the data if ``all_metrics`` is set.
    """
    metrics = None if all_metrics else insights.STANDARD_METRICS
    steps = {"date_window": partial(insights.insights_in_window, window=window)}
    outputs = {
        "insights_transform": insights.insight_detail,
        "insights_pivot": partial(insights.pivot_metrics, metrics=metrics),
        "insights_daily_totals": insights.daily_metric_totals,
    }
    return Transformation(insights.parse_insights(raw), steps, outputs)


def transform_campaigns(raw: DataFrame, window: DateWindow) -> Transformation:
    """Define the detail, per-objective and per-account outputs for reportable campaigns."""
    filters = campaigns.build_campaign_filters(window)
    steps = {
        name: methodcaller("filter", predicate) for name, predicate in filters.items()
    }
    outputs = {
        "campaigns_transform": lambda df: df,
        "campaigns_by_objective": campaigns.objective_summary,
        "campaigns_by_account": campaigns.account_summary,
    }
    return Transformation(
        campaigns.add_ad_ratios(campaigns.parse_campaigns(raw)), steps, outputs
    )


def transform_contacts(raw: DataFrame) -> Transformation:
    """Define the deduplicated contact list and its single-row summary."""
    steps = {"repeated_id": contacts.contact_list}
    outputs = {
        "contacts_transform": lambda df: df,
        "contacts_summary": contacts.contacts_summary,
    }
    return Transformation(contacts.parse_contacts(raw), steps, outputs)


def write_transformations(
    spark: SparkSession,
    flat_files: Mapping[str, DataFrame],
    output_folder: str,
    window: DateWindow,
    all_metrics: bool = False,
) -> dict[str, dict]:
    """Transform the flat files concurrently, returning step metrics and write results for each."""
    transforms = {
        "own_posts": partial(transform_own_posts, window=window),
        "page_posts": partial(transform_page_posts, window=window),
        "page_insights": partial(
            transform_insights, window=window, all_metrics=all_metrics
        ),
        "campaigns": partial(transform_campaigns, window=window),
        "contacts": transform_contacts,
    }

    def run_transformation(name: str) -> dict:
        report = transforms[name](flat_files[name]).write(output_folder)
        for step in report["steps"]:
            before = step["rows_before"]
            after = step["rows_after"]
            log.info(
                "%s, %s: %d rows before, %d after", name, step["step"], before, after
            )
        return report

    return run_concurrently(
        spark, {name: partial(run_transformation, name) for name in flat_files}
    )
