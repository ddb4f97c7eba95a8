"""Reports over the cleaned sales datasets. Monetary sums are exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum, sum_or_zero
from tidymill.functions.dates import period_start
from tidymill.operators.merge import union_with_source
from tidymill.operators.ordering import top_n_rows, sort_by_keys
from tidymill.operators.profile import validate_table


def validate_shipments(shipments: DataFrame) -> DataFrame:
    """Report row count, duplicates, nulls, date range and countries for cleaned shipments."""
    return validate_table(shipments, "date", "country")


def validate_online_sales(orders: DataFrame) -> DataFrame:
    """Report row count, duplicates, nulls, date range and regions for cleaned online sales."""
    return validate_table(orders, "order_date", "region")


def _sales_and_profit_aggs() -> list[Column]:
    return [
        exact_sum(F.col(name)).alias(f"total_{name}") for name in ("sales", "profit")
    ]


def _sales_profit_and_quantity_aggs() -> list[Column]:
    return [
        *_sales_and_profit_aggs(),
        sum_or_zero(F.col("quantity")).alias("total_quantity"),
    ]


def sales_trend(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate online sales and profit by day, month, quarter or year."""
    period = period_start(F.col("order_date"), grain).alias("period_start")
    return sort_by_keys(
        orders.groupBy(period).agg(*_sales_and_profit_aggs()), "period_start"
    )


def sales_by_region_category(orders: DataFrame) -> DataFrame:
    """Aggregate online sales, profit and quantity by region and category."""
    return orders.groupBy("region", "category").agg(*_sales_profit_and_quantity_aggs())


def top_products(orders: DataFrame, count: int = 10, by: str = "sales") -> DataFrame:
    """Return the top ``count`` products by ``sales``, ``profit`` or ``quantity``.

    Products without a name are excluded. Ties are broken by product name.
    """
    if by not in ("sales", "profit", "quantity"):
        raise ValueError(f"products rank by sales, profit or quantity, not {by!r}")
    # Filter on an aggregate to prevent predicate pushdown, which would clean each name twice.
    has_name = F.bool_or(F.col("product_name") != "").alias("is_named")
    products = orders.groupBy("product_name").agg(
        *_sales_profit_and_quantity_aggs(), has_name
    )
    named_products = products.filter("is_named").drop("is_named")
    return top_n_rows(named_products, count, f"-total_{by}", "product_name")


def shipping_time_by_quarter(store_orders: DataFrame) -> DataFrame:
    """Aggregate store orders, sales and days to ship by quarter and ship mode.

    Lines shipped before their order date are counted separately and excluded from shipping times.
    """
    days_to_ship = F.col("days_to_ship")
    valid_days_to_ship = F.when(days_to_ship >= 0, days_to_ship)
    return store_orders.groupBy("order_year", "order_quarter", "ship_mode").agg(
        F.count("*").alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum(F.col("sales")).alias("total_sales"),
        F.count_if(days_to_ship < 0).alias("inverted_lines"),
        F.avg(valid_days_to_ship).alias("avg_days_to_ship"),
        F.max(valid_days_to_ship).alias("max_days_to_ship"),
    )


def union_sales(
    shipments: DataFrame, online_sales: DataFrame, store_orders: DataFrame
) -> DataFrame:
    """Union the cleaned datasets using store order column names, with the source in ``dataset``."""
    column_mapping = {
        "date": "order_date",
        "product": "product_name",
        "amount": "sales",
        "boxes_shipped": "quantity",
    }
    datasets = {
        "store_orders": store_orders,
        "online_sales": online_sales,
        "shipments": shipments.withColumnsRenamed(column_mapping),
    }
    return union_with_source(datasets, "dataset")
