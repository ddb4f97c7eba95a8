"""Clean incoming store order lines and deduplicate them by row id across all batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.plans.sales.cleaning import (
    STORE_VALIDATOR,
    clean_store_lines,
    first_per_row_id,
)
from tidymill.sources.partitions import range_partition
from tidymill.streaming.base import FileStream

# The orders table is range-partitioned, with 2**ROW_ID_BITS consecutive row ids per partition.
ROW_ID_BITS = 22
_CLEAN_SCHEMA = (
    "line_id bigint, row_id bigint, order_id string, order_date date, order_year int, "
    "order_month int, order_quarter int, ship_date date, days_to_ship int, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double"
)


class StoreOrdersStream(FileStream):
    """Upserts cleaned lines into ``orders`` and appends rejected lines to ``quarantine``.

    Deduplication keeps the lowest ``line_id`` per row id regardless of arrival order.
    ``dropDuplicates`` cannot do this because it keeps the first row to arrive.
    """

    schema = (
        "line_id bigint, row_id bigint, order_id string, order_date string, ship_date string, "
        "ship_mode string, customer_id string, customer_name string, segment string, "
        "country string, city string, state string, postal_code double, region string, "
        "product_id string, category string, sub_category string, product_name string, sales double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.orders = self.table(
            "orders", _CLEAN_SCHEMA, range_partition(F.col("row_id"), ROW_ID_BITS)
        )
        self.quarantine = self.log("quarantine", self.schema, F.lit(0))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(STORE_VALIDATOR.rejected(batch), batch_id)
        self.orders.merge(clean_store_lines(batch), batch_id, first_per_row_id)

    def read(self) -> DataFrame:
        return self.orders.read()
