"""Idempotent Parquet sinks for streams. Replaying a batch leaves the result unchanged."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.session import session_settings
from tidymill.sources import storage
from tidymill.sources.partitions import (
    PARTITION,
    SHUFFLE_WRITE_CONFIG,
    collect_partition_values,
)
from tidymill.sources.tables import FolderTable, create_empty_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A current-state table in which each batch overwrites the affected partitions.

    New partitions are first written to a sibling staging directory with a marker file for the batch
    id. A replayed batch finds its marker and only recopies the staged data, so it never merges into
    a table that already contains its rows or was partially overwritten by an interrupted run.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Empty if the table does not exist yet."""
        table = FolderTable(self.spark, self.path)
        if not table.exists():
            return create_empty_dataframe(self.spark, self.schema)
        return table.read(self.schema, partitions)

    def update(
        self, batch_id: int, update_fn: Callable[[], tuple[DataFrame, list[int]]]
    ) -> None:
        """Apply a batch. ``update_fn`` returns replacement rows and the partitions to overwrite."""
        staging = FolderTable(self.spark, storage.sibling_path(self.path, "staged"))
        manifest_path = storage.join_path(staging.path, "_partitions")
        marker_path = storage.join_path(staging.path, f"_batch-{batch_id}")
        if not storage.path_exists(self.spark, marker_path):
            df, partitions = update_fn()
            writer = df.withColumn(PARTITION, self.partition).write.options(
                **storage.COMPACT
            )
            writer.parquet(staging.path, mode="overwrite")
            storage.write_bytes(
                self.spark, manifest_path, json.dumps(partitions).encode()
            )
            storage.write_bytes(self.spark, marker_path, b"")
        if partitions := json.loads(storage.read_bytes(self.spark, manifest_path)):
            df = self.spark.read.schema(f"{self.schema}, {PARTITION} bigint").parquet(
                staging.path
            )
            FolderTable(self.spark, self.path).refill(df, partitions)

    def merge(
        self,
        batch: DataFrame,
        batch_id: int,
        dedup_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch using ``dedup_fn``. Rows with the same key must share a partition."""

        def compute_update() -> tuple[DataFrame, list[int]]:
            partitions = collect_partition_values(batch, self.partition)
            return dedup_fn(self.read(partitions).unionByName(batch)), partitions

        self.update(batch_id, compute_update)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by ``partition`` and then by ``batch_id``."""

    spark: SparkSession
    path: str
    schema: str
    partition: Column

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in other partitions."""
        dir_names = (
            None
            if partitions is None
            else {f"{PARTITION}={value}" for value in partitions}
        )
        paths = [
            storage.join_path(self.path, name)
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(PARTITION) and (dir_names is None or name in dir_names)
        ]
        schema = f"{self.schema}, {PARTITION} bigint, batch_id bigint"
        if not paths:
            return create_empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any rows from a previous attempt at the same batch."""
        output_df = batch.withColumns(
            {PARTITION: self.partition, "batch_id": F.lit(batch_id)}
        )
        writer = output_df.hint("rebalance", PARTITION).write.partitionBy(
            PARTITION, "batch_id"
        )
        with session_settings(batch.sparkSession, SHUFFLE_WRITE_CONFIG):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
