"""Ledger queries over a folder containing the ``ledger_exports`` and ``ledger_target`` tables.

The folder is never modified: loads and exports write to scratch space and return the written data.
:mod:`tidymill.plans.ledger.jobs` runs the same steps from CSV files into a persistent table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators import merge
from tidymill.plans.ledger import cleaning, reports
from tidymill.plans.ledger.history import build_version_history
from tidymill.plans.ledger.jobs import export_ledger
from tidymill.plans.ledger.loading import MERGE_KEYS, TARGET_SCHEMA, load_ledger
from tidymill.plans.ledger.suggestions import suggest_categories
from tidymill.sources.csv_files import list_snapshots, read_csv_typed
from tidymill.sources.storage import ScratchTables, create_scratch_folder
from tidymill.sources.tables import (
    clone_table,
    open_dataset_table,
    read_existing_keys,
    read_dataset,
    read_or_empty,
    scratch_table,
)

RUN_TIME = datetime(2026, 1, 15, 6)
RECENT_LINES_SQL = (
    "SELECT * FROM ledger_target WHERE transaction_date >= DATE '2024-01-01'"
)


def _read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "ledger_exports")


def _read_target(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(
        open_dataset_table(spark, folder, "ledger_target"), TARGET_SCHEMA
    )


def _read_target_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_existing_keys(
        open_dataset_table(spark, folder, "ledger_target"), "num string"
    )


def ledger_read_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines as strings, with missing-value markers converted to null."""
    return cleaning.normalize_missing_values(_read_raw(spark, folder))


def ledger_preclean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines with repeated headers removed and merged category cells filled."""
    return cleaning.preclean_ledger(_read_raw(spark, folder))


def ledger_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete lines with parsed dates and amounts and normalized labels."""
    return cleaning.clean_ledger(_read_raw(spark, folder))


def ledger_clean_dedup_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the lines, deduplicate by transaction and export, and split accounts."""
    return cleaning.clean_ledger(
        _read_raw(spark, folder), drop_repeats=True, split_accounts=True
    )


def ledger_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that still contain nulls after cleaning, highest null count first."""
    return reports.ledger_null_audit(ledger_clean(spark, folder))


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the cleaning run: row counts, date span, total amount and distinct label counts."""
    return reports.ledger_summary(cleaning.parse_lines(_read_raw(spark, folder)))


def ledger_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each export's amounts at every level of the account hierarchy."""
    return reports.account_rollup(ledger_clean(spark, folder))


def ledger_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the running balance to detect missing, duplicated or misparsed lines."""
    return reports.balance_breaks(ledger_clean(spark, folder))


def ledger_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Store each export's HLL sketches and estimate distinct counts per export and overall."""
    sketch_table = scratch_table(spark, "ledger_sketches")
    sketch_table.replace(reports.build_export_sketches(ledger_clean(spark, folder)))
    return reports.estimate_distinct_by_export(sketch_table.read())


def ledger_frequent_values(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent values, such as a placeholder merge key that would replace unrelated rows."""
    return reports.dominant_values(ledger_clean(spark, folder), min_share)


def ledger_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest categories for uncategorized lines and, for validation, for the latest export."""
    return suggest_categories(_read_raw(spark, folder))


def ledger_upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upsert counts for a dry-run load of all cleaned lines."""
    return merge.compute_upsert_counts(
        _read_target_keys(spark, folder), ledger_clean(spark, folder), MERGE_KEYS
    )


def ledger_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List transactions a load would replace, insert or keep, with target and batch amounts."""
    return merge.key_changes(
        _read_target(spark, folder), ledger_clean(spark, folder), MERGE_KEYS, "amount"
    )


def ledger_resent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the transaction numbers present in both the target table and the exports."""
    return merge.intersect_keys(
        _read_target_keys(spark, folder), ledger_clean(spark, folder), MERGE_KEYS
    )


def ledger_rows_to_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines that would replace transactions in the target table."""
    return merge.rows_to_update(
        ledger_clean(spark, folder), _read_target_keys(spark, folder), MERGE_KEYS
    )


def ledger_rows_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines of transactions not yet in the target table."""
    return merge.rows_to_insert(
        ledger_clean(spark, folder), _read_target_keys(spark, folder), MERGE_KEYS
    )


def ledger_rows_to_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target rows that a load would leave unchanged."""
    return merge.get_unmatched_target_rows(
        _read_target(spark, folder), ledger_clean(spark, folder), MERGE_KEYS
    )


def ledger_first_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run an initial load of all cleaned lines into a new table and return its contents."""
    table = scratch_table(spark, "ledger")
    load_ledger(ledger_clean(spark, folder), table, run_time)
    return table.read(TARGET_SCHEMA)


def ledger_upsert(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert all cleaned lines into a clone of the target table and return its contents."""
    table = scratch_table(spark, "ledger")
    clone_table(open_dataset_table(spark, folder, "ledger_target"), table)
    load_ledger(ledger_clean(spark, folder), table, run_time)
    return table.read(TARGET_SCHEMA)


def ledger_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each transaction to a history table and return its contents."""
    history = scratch_table(spark, "ledger_history")
    with ScratchTables(spark) as scratch:
        lines = scratch.store(ledger_clean(spark, folder), "clean-lines")
        history.replace(build_version_history(_read_target(spark, folder), lines))
    return history.read()


def ledger_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly statement by category after applying all exports to the ledger."""
    lines = ledger_clean(spark, folder)
    return reports.monthly_statement(
        merge.upsert_in_order(
            _read_target(spark, folder), lines, MERGE_KEYS, "export_no"
        )
    )


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full table as CSV and read the export back."""
    table = open_dataset_table(spark, folder, "ledger_target")
    export = export_ledger(
        spark, table.path, create_scratch_folder(spark, "exports"), "ledger"
    )
    return read_csv_typed(spark, export["path"], TARGET_SCHEMA)


def ledger_query_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the full table, then its recent lines, and read back the union of both."""
    table = open_dataset_table(spark, folder, "ledger_target")
    export_folder = create_scratch_folder(spark, "exports")
    for sql in (None, RECENT_LINES_SQL):
        export_ledger(spark, table.path, export_folder, "ledger", sql, overwrite=False)
    snapshots = {
        snapshot_no: read_csv_typed(spark, path, TARGET_SCHEMA)
        for snapshot_no, path in list_snapshots(spark, export_folder, "ledger").items()
    }
    return merge.union_with_source(snapshots, "snapshot")
