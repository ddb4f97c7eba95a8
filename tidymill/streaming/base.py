"""Base class for streams that read from an input directory and resume from a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tidymill.session import session_settings
from tidymill.sources.csv_files import CSV_OPTIONS, get_line_break_mode
from tidymill.sources.guards import require_disjoint_paths
from tidymill.sources.storage import join_path
from tidymill.streaming.sinks import BatchLog, KeyedTable


class FileStream(ABC):
    """A file-source stream that stores its checkpoint and output tables in a shared ``folder``."""

    # Schema of the input files.
    schema: str
    output_mode = "append"
    # Spark settings applied only to the streaming query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: str, partition: Column) -> KeyedTable:
        """Return an output table whose rows can be replaced by later batches."""
        return KeyedTable(self.spark, join_path(self.folder, name), schema, partition)

    def log(self, name: str, schema: str, partition: Column) -> BatchLog:
        """Return an append-only output table."""
        return BatchLog(self.spark, join_path(self.folder, name), schema, partition)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the rows that can change the output tables."""
        return batch

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables. The same batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def _store_cached(self, batch: DataFrame, batch_id: int) -> None:
        """Condense and store a batch, caching it to avoid recomputation for each output table."""
        batch = self.condense(batch).persist()
        try:
            self.store(batch, batch_id)
        finally:
            batch.unpersist()

    def run(
        self,
        inbox: str,
        file_format: str = "parquet",
        files_per_batch: int = 1000,
        interval: str | None = None,
    ) -> None:
        """Process all new files in the ``inbox`` directory, then return.

        If a trigger ``interval`` such as ``'1 minute'`` is given, keep polling for files instead.
        """
        require_disjoint_paths(self.spark, inbox, self.folder)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if file_format == "csv":
            # Files cannot be checked for multiline records in advance, so splitting them is opt-in.
            multiline = get_line_break_mode(self.spark) != "refuse"
            strict_options = {
                "enforceSchema": False,
                "columnPruning": False,
                "mode": "FAILFAST",
            }
            reader = reader.options(
                **CSV_OPTIONS, **strict_options, multiLine=multiline
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, self.settings):
            query = (
                self.transform(reader.load(inbox, file_format, self.schema))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", join_path(self.folder, "checkpoint"))
                .trigger(**trigger)
                .foreachBatch(self._store_cached)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
