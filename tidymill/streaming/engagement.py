"""Streaming aggregation of daily engagement per page from incoming post files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators.dedup import dedup_keep_first
from tidymill.operators.filters import DateWindow, filter_in
from tidymill.plans.social import posts
from tidymill.sources.partitions import month_partition
from tidymill.streaming.base import FileStream

_TOTALS_SCHEMA = (
    "page_name string, date date, total_posts bigint, total_likes bigint, total_comments bigint, "
    "total_shares bigint, avg_interactions double"
)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per page and day, ranked by post count since it only increases."""
    return dedup_keep_first(totals, ["page_name", "date"], [F.desc("total_posts")])


class EngagementStream(FileStream):
    """Aggregates engagement per page and day and upserts the changes into the ``totals`` table.

    State is limited to a few counters per page and day within the date window, so it is bounded
    without a watermark. Late-arriving posts always count toward their event date.
    """

    schema = posts.POSTS_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: DateWindow = posts.DEFAULT_WINDOW,
    ):
        super().__init__(spark, folder)
        self.window = window
        self.totals = self.table(
            "totals", _TOTALS_SCHEMA, month_partition(F.col("date"))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = posts.parse_posts(filter_in(stream_df, "feed", ["page_posts"]))
        return posts.page_summary(posts.posts_in_window(parsed_df, self.window), "date")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Force evaluation so Spark commits the aggregation state; merge skips the read on replay.
        batch.count()
        self.totals.merge(batch, batch_id, _get_latest_totals)

    def read(self) -> DataFrame:
        return self.totals.read()
