"""Entry points for running a stream and exporting its results."""

from typing import Literal

from pyspark.sql import SparkSession

from tidymill.sources.csv_files import write_csv
from tidymill.sources.guards import require_disjoint_paths
from tidymill.sources.tables import open_table
from tidymill.streaming.admissions import AdmissionsStream
from tidymill.streaming.engagement import EngagementStream
from tidymill.streaming.feed_status import FeedStatusStream
from tidymill.streaming.ledger import LedgerStream
from tidymill.streaming.store_orders import StoreOrdersStream

STREAMS = {
    "admissions": AdmissionsStream,
    "engagement": EngagementStream,
    "feed-status": FeedStatusStream,
    "ledger": LedgerStream,
    "store-orders": StoreOrdersStream,
}
StreamName = Literal[
    "admissions", "engagement", "feed-status", "ledger", "store-orders"
]


def run_stream(
    spark: SparkSession,
    name: StreamName,
    inbox: str,
    state_folder: str,
    file_format: Literal["parquet", "csv", "json"] = "parquet",
    files_per_batch: int = 1000,
    interval: str | None = None,
    opening_table: str | None = None,
) -> dict:
    """Process new files in ``inbox``, and keep polling if a trigger ``interval`` is given.

    The ledger stream can be initialized from a copy of ``opening_table``. To resume a stopped
    stream, rerun it with the same state folder.
    """
    stream = STREAMS[name](spark, state_folder)
    if opening_table:
        if not isinstance(stream, LedgerStream):
            raise ValueError("only the ledger stream starts from a table")
        stream.start_from(open_table(spark, opening_table).read())
    stream.run(inbox, file_format, files_per_batch, interval)
    return {"stream": name, "state_folder": state_folder}


def export_stream(
    spark: SparkSession, name: StreamName, state_folder: str, output_path: str
) -> dict:
    """Write a stream's current result as CSV."""
    require_disjoint_paths(spark, state_folder, output_path)
    return {"rows": write_csv(STREAMS[name](spark, state_folder).read(), output_path)}
