"""Ad campaign parsing and performance metrics.

Summaries use the unweighted mean of the rounded per-campaign ratios, including zeros. These means
describe a typical campaign and are not ratios of the totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_mean, exact_sum
from tidymill.functions.dates import parse_timestamp_utc
from tidymill.functions.numbers import round_half_even, rounded_ratio
from tidymill.functions.text import empty_to_null, fill_text
from tidymill.operators.columns import (
    with_columns_no_pushdown,
    to_numeric_or_zero,
    apply_column_transforms,
)
from tidymill.operators.filters import DateWindow, all_of
from tidymill.plans.social.posts import DEFAULT_WINDOW

# Campaign statuses included in reports.
REPORTED_STATUSES = ("ACTIVE", "PAUSED", "COMPLETED")
RATIO_PLACES = 4
# Output column -> (numerator, denominator, multiplier).
_RATIO_DEFINITIONS = {
    "ctr_calculated": ("clicks", "impressions", 100),
    "cpc_calculated": ("spend", "clicks", 1),
    "cpm": ("spend", "impressions", 1000),
    "conversion_efficiency": ("clicks", "reach", 1),
}
_LABEL_COLUMNS = ("account_name", "campaign_name", "status", "objective")
_PASSTHROUGH_COLUMNS = ("account_id", "campaign_id", "stop_time")
_COUNT_COLUMNS = ("impressions", "clicks", "reach")
_AMOUNT_COLUMNS = ("daily_budget", "lifetime_budget", "spend", "ctr", "cpc")


def parse_campaigns(raw: DataFrame) -> DataFrame:
    """Parse start times as UTC, trim labels and cast numeric columns, with 0 for invalid values."""
    with_start_time = with_columns_no_pushdown(
        raw, {"start_time": parse_timestamp_utc(F.col("start_time"))}
    )
    text_transforms = dict.fromkeys(_LABEL_COLUMNS, fill_text) | dict.fromkeys(
        _PASSTHROUGH_COLUMNS, empty_to_null
    )
    with_counts = to_numeric_or_zero(
        apply_column_transforms(with_start_time, text_transforms),
        _COUNT_COLUMNS,
        "bigint",
    )
    return to_numeric_or_zero(with_counts, _AMOUNT_COLUMNS, "double")


def build_campaign_filters(window: DateWindow = DEFAULT_WINDOW) -> dict[str, Column]:
    """Return the named predicates a parsed campaign must satisfy to appear in reports."""
    return {
        "status": F.col("status").isin(*REPORTED_STATUSES),
        "date_window": window.contains(F.col("start_time")),
    }


def add_ad_ratios(campaigns: DataFrame) -> DataFrame:
    """Add CTR, CPC, CPM and clicks per reach, using 0 when the denominator is zero or null."""
    ratios = {
        name: F.coalesce(
            rounded_ratio(
                F.col(numerator), F.col(denominator), RATIO_PLACES, multiplier
            ),
            F.lit(0.0),
        )
        for name, (numerator, denominator, multiplier) in _RATIO_DEFINITIONS.items()
    }
    return campaigns.withColumns(ratios)


def filter_reportable_campaigns(
    parsed: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter parsed campaigns with :func:`build_campaign_filters` and add their ad ratios."""
    return add_ad_ratios(parsed.filter(all_of(build_campaign_filters(window).values())))


def _mean_ratio(column: str) -> Column:
    return exact_mean(F.col(column), RATIO_PLACES)


def objective_summary(campaigns: DataFrame) -> DataFrame:
    """Aggregate spend, counts and mean ratios by objective, rounded to two decimal places."""
    return campaigns.groupBy("objective").agg(
        F.count("campaign_id").alias("total_campaigns"),
        round_half_even(exact_sum(F.col("spend"))).alias("total_spend"),
        *[F.try_sum(name).alias(f"total_{name}") for name in _COUNT_COLUMNS],
        round_half_even(_mean_ratio("ctr_calculated")).alias("avg_ctr"),
        round_half_even(_mean_ratio("cpc_calculated")).alias("avg_cpc"),
        round_half_even(_mean_ratio("cpm")).alias("avg_cpm"),
    )


def account_summary(campaigns: DataFrame) -> DataFrame:
    """Aggregate spend, impressions, clicks and mean CTR by account name, without rounding."""
    return campaigns.groupBy("account_name").agg(
        F.count("campaign_id").alias("total_campaigns"),
        exact_sum(F.col("spend")).alias("total_spend"),
        F.try_sum("impressions").alias("total_impressions"),
        F.try_sum("clicks").alias("total_clicks"),
        _mean_ratio("ctr_calculated").alias("avg_ctr"),
    )
