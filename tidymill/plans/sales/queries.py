"""Sales queries over a folder of ``shipments``, ``online_sales`` and ``store_orders`` tables.

:mod:`tidymill.plans.sales.jobs` runs the same cleaning logic as CSV-to-CSV jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.merge import union_with_source
from tidymill.operators.ordering import top_n_rows, sort_by_date
from tidymill.operators.profile import profile_table
from tidymill.plans.sales import cleaning, reports
from tidymill.plans.sales.customers import resolve_customer_identities
from tidymill.plans.sales.forecast import forecast_sales
from tidymill.sources.tables import read_dataset


def _load_clean_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_shipments(read_dataset(spark, folder, "shipments"))


def _load_clean_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_online_sales(read_dataset(spark, folder, "online_sales"))


def raw_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw shipments and online sales: column types, nulls and duplicate rows."""
    table_names = ("shipments", "online_sales")
    profiles = {
        name: profile_table(read_dataset(spark, folder, name)) for name in table_names
    }
    return union_with_source(profiles, "dataset")


def shipments_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned shipments sorted by date."""
    return sort_by_date(_load_clean_shipments(spark, folder), "date")


def online_sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned online sales sorted by order date."""
    return sort_by_date(_load_clean_online_sales(spark, folder), "order_date")


def store_orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned store order lines, one per row ID, with calendar and shipping columns."""
    return cleaning.clean_store_orders(read_dataset(spark, folder, "store_orders"))


def store_orders_head(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` cleaned order lines in source file order."""
    order_lines = cleaning.clean_store_lines(
        read_dataset(spark, folder, "store_orders")
    ).select(
        "line_id",
        "row_id",
        "order_id",
        "order_date",
        "customer_name",
        "product_name",
        "sales",
    )
    return top_n_rows(order_lines, count, "line_id")


def clean_sales_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate cleaned shipments and online sales before export."""
    validations = {
        "shipments": reports.validate_shipments(_load_clean_shipments(spark, folder)),
        "online_sales": reports.validate_online_sales(
            _load_clean_online_sales(spark, folder)
        ),
    }
    return union_with_source(validations, "dataset")


def sales_rejected_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw values that fail validation so they can be fixed at the source."""
    validators = {
        "shipments": cleaning.SHIPMENT_VALIDATOR,
        "online_sales": cleaning.ONLINE_VALIDATOR,
        "store_orders": cleaning.STORE_VALIDATOR,
    }
    invalid_cells = {
        name: validator.rejected_cells(read_dataset(spark, folder, name))
        for name, validator in validators.items()
    }
    return union_with_source(invalid_cells, "dataset")


def shipments_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipment rows that fail validation, unchanged."""
    return cleaning.SHIPMENT_VALIDATOR.rejected(
        read_dataset(spark, folder, "shipments")
    )


def sales_append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three cleaned sales datasets by column name."""
    return reports.union_sales(
        _load_clean_shipments(spark, folder),
        _load_clean_online_sales(spark, folder),
        store_orders_clean(spark, folder),
    )


def sales_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Aggregate online sales and profit at the given time grain."""
    return reports.sales_trend(_load_clean_online_sales(spark, folder), grain)


def sales_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate online sales, profit and quantity by region and category."""
    return reports.sales_by_region_category(_load_clean_online_sales(spark, folder))


def top_products(
    spark: SparkSession, folder: str, count: int = 10, by: str = "sales"
) -> DataFrame:
    """Return the top ``count`` online products ranked by the given metric."""
    return reports.top_products(_load_clean_online_sales(spark, folder), count, by)


def shipping_time_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate store orders, sales and days to ship by quarter and ship mode."""
    return reports.shipping_time_by_quarter(store_orders_clean(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each store customer ID to its resolved master ID."""
    return resolve_customer_identities(store_orders_clean(spark, folder))


def store_sales_forecast(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Return forecast and actual monthly store sales for ``year`` by category and region."""
    return forecast_sales(store_orders_clean(spark, folder), year)
