"""Streaming upserts into the warehouse ledger from incoming export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators.columns import nullify_empty_strings
from tidymill.operators.merge import union_by_name, keep_latest_versions
from tidymill.plans.ledger.cleaning import FILE_COLUMNS, clean_ledger
from tidymill.plans.ledger.loading import (
    MERGE_KEYS,
    LINE_SCHEMA,
    ledger_month,
    find_affected_months,
)
from tidymill.sources.partitions import PARTITION
from tidymill.sources.storage import join_path, path_exists
from tidymill.sources.tables import FolderTable, create_empty_dataframe
from tidymill.streaming.base import FileStream

_POSITION_SCHEMA = "line_id bigint, export_no int"
# Rows from the initial load have no export number; this sentinel ranks them below every export.
_MIN_EXPORT_SENTINEL = -(2**32)


class LedgerStream(FileStream):
    """Upserts cleaned lines by transaction number into the ``ledger`` table, partitioned by month.

    Precedence is determined by export number, not arrival order. All lines of an export are kept
    even when split across batches, and a late-arriving older export never overwrites newer data. A
    transaction can have any number of lines, so they are stored in tables, not in the state store.
    """

    schema = ", ".join([_POSITION_SCHEMA, *[f"{name} string" for name in FILE_COLUMNS]])

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = self.table(
            "ledger", f"{_POSITION_SCHEMA}, {LINE_SCHEMA}", ledger_month()
        )

    def start_from(self, initial_df: DataFrame) -> None:
        """Initialize the ledger from ``initial_df`` unless the stream already has a checkpoint."""
        has_checkpoint = path_exists(self.spark, join_path(self.folder, "checkpoint"))
        if not has_checkpoint and not initial_df.isEmpty():
            empty_df = create_empty_dataframe(self.spark, self.ledger.schema)
            aligned_df = union_by_name([empty_df, initial_df.select(*FILE_COLUMNS)])
            table = FolderTable(self.spark, self.ledger.path)
            table.refill(aligned_df.withColumn(PARTITION, ledger_month()))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return nullify_empty_strings(clean_ledger(stream_df))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def compute_update() -> tuple[DataFrame, list[int]]:
            months = find_affected_months(self.ledger.read(), batch)
            version = F.coalesce("export_no", F.lit(_MIN_EXPORT_SENTINEL))
            combined_df = (
                self.ledger.read(months)
                .unionByName(batch)
                .withColumn("version", version)
            )
            return (
                keep_latest_versions(
                    combined_df, MERGE_KEYS, "version", stored=True
                ).drop("version"),
                months,
            )

        self.ledger.update(batch_id, compute_update)

    def read(self) -> DataFrame:
        return self.ledger.read()
