"""Profiling queries across the raw tables in a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.date_layouts import profile_date_columns, preview_date_parsing
from tidymill.operators.declared_dates import DeclaredDateFormats
from tidymill.operators.filters import filter_in
from tidymill.operators.inference import infer_types
from tidymill.operators.merge import union_with_source
from tidymill.operators.profile import count_rows_by_step
from tidymill.plans.ledger.cleaning import count_ledger_rows_by_step
from tidymill.plans.sales.cleaning import count_store_rows_by_step
from tidymill.plans.social.campaigns import build_campaign_filters, parse_campaigns
from tidymill.plans.social.posts import DEFAULT_WINDOW, parse_posts
from tidymill.plans.social.transforms import count_window_attrition
from tidymill.sources.tables import read_dataset

TEXT_FILES = ("shipments", "page_insights", "campaigns")
DATED_FILES = ("shipments", "online_sales", "store_orders", "ledger_exports")
# Date formats used by the source systems that feed the vendor bills table.
BILL_LAYOUTS = DeclaredDateFormats(
    dates={
        "issued": ["d.M.yyyy", "M.d.yyyy", "yyyy-MM-dd"],
        "due": ["MMM d, yyyy", "d MMM yyyy"],
        "posted": ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"],
        "paid": ["M/d/yy", "M/d/yyyy"],
    },
    times={"received_at": ["yyyy-MM-ddTHH:mm:ssX", "yyyy-MM-ddTHH:mm:ss"]},
)


def _read_datasets(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_dataset(spark, folder, name) for name in names}


def csv_schema_inference(
    spark: SparkSession, folder: str, names: Sequence[str] = TEXT_FILES
) -> DataFrame:
    """Infer column types for all-string tables, reporting values that prevent a numeric type."""
    tables = _read_datasets(spark, folder, names)
    return union_with_source(
        {name: infer_types(df) for name, df in tables.items()}, "dataset"
    )


def bills_declared_date_layouts(
    spark: SparkSession, folder: str, layouts: DeclaredDateFormats = BILL_LAYOUTS
) -> DataFrame:
    """Parse vendor bill dates with the declared formats and count unparseable values."""
    bills_df = read_dataset(spark, folder, "vendor_bills")
    return layouts.typed(bills_df.select("line_id", *layouts.dates, *layouts.times))


def date_layout_discovery(
    spark: SparkSession, folder: str, names: Sequence[str] = DATED_FILES
) -> DataFrame:
    """Detect date columns and return the format and parsed date of each distinct value."""
    return preview_date_parsing(_read_datasets(spark, folder, names))


def date_order_evidence(
    spark: SparkSession, folder: str, names: Sequence[str] = DATED_FILES
) -> DataFrame:
    """Count the values that indicate day-first or month-first order in each detected date column."""
    return profile_date_columns(_read_datasets(spark, folder, names))


def cleaning_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped at each step of the cleaning jobs, using each job's own filters."""
    raw_tables = _read_datasets(
        spark, folder, ("store_orders", "ledger_exports", "campaigns", "posts")
    )
    page_posts_df = parse_posts(filter_in(raw_tables["posts"], "feed", ["page_posts"]))
    counts_by_job = {
        "store_orders_clean": count_store_rows_by_step(raw_tables["store_orders"]),
        "ledger_clean": count_ledger_rows_by_step(raw_tables["ledger_exports"]),
        "campaigns_transform": count_rows_by_step(
            parse_campaigns(raw_tables["campaigns"]), build_campaign_filters()
        ),
        "page_posts_transform": count_window_attrition(
            page_posts_df, "created_time", DEFAULT_WINDOW
        ),
    }
    return union_with_source(counts_by_job, "job")
