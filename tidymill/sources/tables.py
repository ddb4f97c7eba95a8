"""Tables backed by the Spark catalog, or by Parquet folders when there is no metastore."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.operators.columns import column, quote_identifier, select_columns
from tidymill.session import session_settings
from tidymill.sources.guards import require_safe_overwrite
from tidymill.sources.partitions import (
    DIRECT_WRITE_CONFIG,
    MIN_ROWS_PER_FILE,
    PARTITION,
    SHUFFLE_WRITE_CONFIG,
    estimate_rows_per_file,
)
from tidymill.sources.storage import (
    join_path,
    list_names,
    path_exists,
    qualify_path,
    create_scratch_folder,
)

_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog, such as ``finance.ledger``."""

    spark: SparkSession
    name: str

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        """Return whether the table exists, without checking that it is readable."""
        return self.spark.catalog.tableExists(self.name)

    def read(self, schema: str | None = None) -> DataFrame:
        """Return all rows, conformed to ``schema`` if one is given."""
        df = self.spark.table(self.name)
        return df.to(StructType.fromDDL(schema)) if schema else df

    def query(self, sql: str) -> DataFrame:
        """Run a query, wrapped in parentheses so that DDL and DML statements are rejected."""
        return self.spark.sql(f"({sql}\n)")

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``."""
        rows.write.saveAsTable(self.name, format="parquet", mode="overwrite")

    def is_partitioned(self) -> bool:
        """Return ``False``: partitions are owner-managed and cannot be overwritten individually."""
        return False

    def refill(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite all rows, preserving an existing table's location, partitioning and grants.

        New columns are added to the table schema.
        """
        if partitions is not None:
            raise ValueError(f"{self} can only be replaced as a whole")
        rows = rows.drop(PARTITION)
        existing_cols = {
            name.lower() for name in (self.read() if self.exists() else rows).columns
        }
        fields = rows.schema.toNullable()
        if new_fields := [
            field for field in fields if field.name.lower() not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        # A dynamic overwrite would leave stale data in partitions that have no new rows.
        with session_settings(rows.sparkSession, {_OVERWRITE_MODE_SETTING: "static"}):
            self._insert(rows, overwrite=True)

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        self._insert(rows, overwrite=False)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        # Create the table before writing so that a failure cannot leave orphaned files.
        if not self.exists():
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=rows.schema
            )
        select_columns(rows, self.read().columns).write.insertInto(self.name, overwrite)

    def location(self) -> str:
        """Return the table's default data path under its database location."""
        *_, database, name = [
            self.spark.catalog.currentDatabase(),
            *self.name.rsplit(".", 1),
        ]
        return join_path(
            self.spark.catalog.getDatabase(database).locationUri, name.strip("`")
        )

    def sibling(self, suffix: str) -> CatalogTable:
        """Return the table in the same database with ``suffix`` appended to this table's name."""
        closing_quote = "`" if self.name.endswith("`") else ""
        return CatalogTable(
            self.spark, self.name.removesuffix(closing_quote) + suffix + closing_quote
        )


@dataclass(frozen=True)
class FolderTable:
    """A table stored as a Parquet folder. Its SQL name is the folder name without the extension."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether the folder exists, without checking that it is readable."""
        return path_exists(self.spark, self.path)

    def is_partitioned(self) -> bool:
        """Return whether the table has partitions that can be overwritten individually."""
        return any(
            name.startswith(f"{PARTITION}=")
            for name in list_names(self.spark, self.path)
        )

    def read(
        self, schema: str | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions, or the whole table by default.

        Reading a folder with no data files requires an explicit ``schema``.
        """
        schema = schema and f"{schema}, {PARTITION} bigint"
        df = self.spark.read.load(self.path, format="parquet", schema=schema)
        if partitions is not None:
            df = df.filter(F.col(PARTITION).isin(*partitions))
        return df.drop(PARTITION)

    def query(self, sql: str) -> DataFrame:
        """Run a query with the folder exposed as a CTE; nothing is registered in the catalog."""
        cte_name = quote_identifier(PurePosixPath(self.path).stem)
        columns = f"* EXCEPT ({PARTITION})" if self.is_partitioned() else "*"
        cte_sql = f"SELECT {columns} FROM parquet.{quote_identifier(self.path)}"
        return self.spark.sql(f"WITH {cte_name} AS ({cte_sql}) ({sql}\n)")

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``."""
        require_safe_overwrite(rows, self.path)
        rows.write.parquet(self.path, mode="overwrite")

    def refill(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, leaving the rest unchanged.

        The output is partitioned by ``partition_key`` if that column is present. Rows are shuffled
        only if a scan of that column shows that the write would otherwise produce small files.
        """
        rows_per_file = (
            estimate_rows_per_file(rows) if PARTITION in rows.columns else None
        )
        if rows_per_file is None or (partitions is None and not rows_per_file):
            self.replace(rows.drop(PARTITION))
            return
        require_safe_overwrite(rows, self.path)
        observation = Observation()
        output_df, settings = rows, DIRECT_WRITE_CONFIG
        if rows_per_file < MIN_ROWS_PER_FILE:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = rows.hint("rebalance", PARTITION)
            settings = SHUFFLE_WRITE_CONFIG
        writer = output_df.observe(
            observation, F.collect_set(PARTITION).alias("filled")
        ).write
        writer.option(
            "partitionOverwriteMode", "static" if partitions is None else "dynamic"
        )
        with session_settings(rows.sparkSession, settings):
            writer.parquet(self.path, mode="overwrite", partitionBy=PARTITION)
        for empty_partition in set(partitions or ()) - set(observation.get["filled"]):
            partition_path = join_path(self.path, f"{PARTITION}={empty_partition}")
            rows.drop(PARTITION).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )

    def append(self, rows: DataFrame, **options: str) -> None:
        """Append rows, creating the table if needed."""
        rows.write.options(**options).parquet(self.path, mode="append")

    def location(self) -> str:
        """Return the table's data path."""
        return self.path.rstrip("/")

    def sibling(self, suffix: str) -> FolderTable:
        """Return the table at this table's path with ``suffix`` appended."""
        return FolderTable(self.spark, self.path.rstrip("/") + suffix)


Table = CatalogTable | FolderTable


def open_table(spark: SparkSession, name: str) -> Table:
    """Resolve ``name`` to a Parquet folder if it contains ``/``, otherwise to a catalog table."""
    if "/" in name:
        return FolderTable(spark, qualify_path(spark, name))
    return CatalogTable(spark, name)


def open_dataset_table(spark: SparkSession, folder: str, name: str) -> FolderTable:
    """Return a table from a dataset folder, which stores each table as ``<name>.parquet``."""
    return FolderTable(spark, join_path(folder, f"{name}.parquet"))


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a dataset folder."""
    return open_dataset_table(spark, folder, name).read()


def scratch_table(spark: SparkSession, name: str) -> FolderTable:
    """Return a handle to a not yet created scratch table, deleted when the application exits."""
    return FolderTable(spark, join_path(create_scratch_folder(spark, name), name))


def scan_table(table: Table, sql: str | None = None) -> DataFrame:
    """Return the whole table, or the result of running ``sql`` against it."""
    return table.query(sql.strip().rstrip(";")) if sql else table.read()


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with no rows that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(null_cols).limit(0)


def read_or_empty(table: Table, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. Raise if it is unreadable."""
    return (
        table.read() if table.exists() else create_empty_dataframe(table.spark, schema)
    )


def read_existing_keys(table: Table, key_schema: str) -> DataFrame:
    """Return the key columns of every row, or an empty DataFrame if the table is missing."""
    return select_columns(
        read_or_empty(table, key_schema), StructType.fromDDL(key_schema).names
    )


def require_outputs_differ_from_source(source: Table, *outputs: Table) -> None:
    """Raise if any output is the source table or shares data files with it."""
    source_files = set(source.read().inputFiles())
    for output in outputs:
        shares_files = output.exists() and source_files.intersection(
            _list_table_files(output)
        )
        if output == source or shares_files:
            raise ValueError(f"{output} is the source table, which must stay untouched")


def _list_table_files(table: Table) -> list[str]:
    if isinstance(table, FolderTable):
        return table.spark.read.format("binaryFile").load(table.path).inputFiles()
    return table.read().inputFiles()


def clone_table(source: Table, target: Table) -> DataFrame:
    """Replace ``target`` with the schema and data of ``source`` and return the copied rows."""
    target.replace(source.read())
    return target.read()


def load_typed_table(rows: DataFrame, table: Table, schema: str) -> DataFrame:
    """Cast ``rows`` to ``schema`` by position, create or replace ``table`` and return its rows."""
    fields = StructType.fromDDL(schema)
    if len(rows.columns) != len(fields):
        raise ValueError(
            f"{table} declares {len(fields)} columns, got {len(rows.columns)}"
        )
    typed_cols = [
        column(name).cast(field.dataType).alias(field.name)
        for name, field in zip(rows.columns, fields)
    ]
    table.replace(rows.select(typed_cols))
    return table.read()
