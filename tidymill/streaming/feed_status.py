"""Track API request status as pages arrive, showing which are usable and which need refetching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.aggregates import sum_or_zero
from tidymill.functions.documents import PARSER_SETTINGS
from tidymill.operators.filters import is_true
from tidymill.operators.joins import lookup_join
from tidymill.plans.social.responses import (
    RESPONSES_SCHEMA,
    find_first_failures,
    parse_pages,
)
from tidymill.sources.partitions import range_partition, collect_partition_values
from tidymill.streaming.base import FileStream

# Both tables are range-partitioned, with 2**REQUEST_ID_BITS consecutive request ids per partition.
REQUEST_ID_BITS = 20
_PAGES_SCHEMA = (
    "request_id bigint, page_no int, fetched_at timestamp_ntz, failed boolean, "
    "error_message string, items int"
)
_STATUS_SCHEMA = (
    "request_id bigint, pages_landed bigint, first_failed_page int, error_message string, "
    "pages_accepted bigint, items_accepted bigint, last_fetched_at timestamp_ntz"
)


def aggregate_request_status(pages_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated page parse results into one status row per request."""
    is_accepted = ~is_true(F.col("page_no") >= F.col("first_failed_page"))
    return (
        lookup_join(
            pages_df.drop("error_message"),
            find_first_failures(pages_df),
            ["request_id"],
        )
        .groupBy("request_id", "first_failed_page", "error_message")
        .agg(
            F.count("*").alias("pages_landed"),
            F.count_if(is_accepted).alias("pages_accepted"),
            sum_or_zero(F.when(is_accepted, F.col("items"))).alias("items_accepted"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


class FeedStatusStream(FileStream):
    """Maintains per-page parse results in ``pages`` and per-request summaries in ``status``.

    A late-arriving failed page invalidates previously accepted pages with higher page numbers, so
    status is not additive. Each batch recomputes it for the affected requests from the parse
    results stored in their partitions, without reparsing any response body.
    """

    schema = RESPONSES_SCHEMA
    settings = PARSER_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partition = range_partition(F.col("request_id"), REQUEST_ID_BITS)
        self.pages = self.log("pages", _PAGES_SCHEMA, partition)
        self.status = self.table("status", _STATUS_SCHEMA, partition)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_pages(stream_df.drop("feed", "parent_id"))
        return parsed_df.withColumn(
            "items", F.coalesce(F.array_size("items"), F.lit(0))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def compute_update() -> tuple[DataFrame, list[int]]:
            partitions = collect_partition_values(batch, self.pages.partition)
            stored_df = self.pages.read(partitions).select(*batch.columns)
            keys_df = batch.select("request_id").distinct()
            pages_df = lookup_join(
                stored_df, keys_df, ["request_id"], "left_semi"
            ).distinct()
            unchanged_df = self.status.read(partitions).join(
                keys_df, "request_id", "left_anti"
            )
            return (
                unchanged_df.unionByName(aggregate_request_status(pages_df)),
                partitions,
            )

        self.pages.append(batch, batch_id)
        self.status.update(batch_id, compute_update)

    def read(self) -> DataFrame:
        return self.status.read()
