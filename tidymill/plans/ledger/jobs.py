"""Entry points for the ledger pipeline: pre-clean, clean, load, backlog replay and export.

A table is a catalog name or a Parquet folder. Run times are UTC and default to now.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.columns import add_missing_columns, cast_to_schema
from tidymill.operators.merge import key_changes, upsert, compute_upsert_counts
from tidymill.plans.ledger import cleaning, loading, reports
from tidymill.plans.ledger.files import read_exports
from tidymill.plans.ledger.history import ledger_as_of, build_version_history
from tidymill.plans.ledger.suggestions import suggest_categories, suggestion_accuracy
from tidymill.sources import staging
from tidymill.sources.csv_files import (
    export_snapshot,
    read_csv_strings,
    write_csv,
    write_reports,
)
from tidymill.sources.guards import require_disjoint_paths
from tidymill.sources.storage import COMPACT, materialize
from tidymill.sources.tables import (
    Table,
    open_table,
    read_or_empty,
    require_outputs_differ_from_source,
    scan_table,
)


def _resolve_run_time(run_time: datetime | None) -> datetime:
    return run_time or datetime.now(timezone.utc).replace(microsecond=0)


def _open_table_for_read(spark: SparkSession, name: str) -> Table:
    table = open_table(spark, name)
    staging.require_no_pending_load(table)
    return table


def _write_in_line_order(lines: DataFrame, path: str) -> int:
    return write_csv(lines.orderBy("export_no", "line_id"), path)


def preclean_ledger_files(
    spark: SparkSession, input_path: str, output_path: str
) -> dict:
    """Remove repeated headers, fill merged category cells and write CSV for the cleaning job."""
    require_disjoint_paths(spark, input_path, output_path)
    lines = cleaning.preclean_ledger(read_exports(spark, input_path))
    return {"rows": _write_in_line_order(lines, output_path)}


def clean_ledger_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    markers: tuple[str, ...] = cleaning.MISSING_MARKERS,
    drop_repeats: bool = False,
    split_accounts: bool = False,
    date_layouts: tuple[str, ...] = (),
) -> dict:
    """Clean accounting exports and write them to a CSV folder, preserving line and column order.

    Returns the run summary, including counts of unparsed dates, dropped lines and remaining nulls.
    Dates are parsed month-first unless ``date_layouts`` such as ``d.M.yyyy`` are given.
    """
    require_disjoint_paths(spark, input_path, output_path)
    raw = read_exports(spark, input_path)
    cleaned = cleaning.clean_ledger(
        raw, markers, drop_repeats, split_accounts, date_layouts
    )
    lines = materialize(cleaned, "clean-lines", **COMPACT)
    rows_written = _write_in_line_order(lines, output_path)
    parsed = cleaning.parse_lines(raw, markers, date_layouts)
    summary = reports.ledger_summary(parsed).first().asDict()
    null_counts = dict(
        reports.ledger_null_audit(lines).select("column_name", "null_count").collect()
    )
    return summary | {"rows_written": rows_written, "nulls": null_counts}


def audit_ledger_batch(
    spark: SparkSession, input_path: str, table: str, output_folder: str
) -> dict:
    """Write pre-load audit reports for the exports without modifying any table.

    The reports cover running balance mismatches, totals per account, frequent values, and the
    transactions that the load would replace, insert or leave unchanged.
    """
    raw = add_missing_columns(read_exports(spark, input_path), cleaning.FILE_COLUMNS)
    lines = cleaning.clean_ledger(raw)
    current = read_or_empty(_open_table_for_read(spark, table), loading.TARGET_SCHEMA)
    audit_reports = {
        "balance_breaks": reports.balance_breaks(lines),
        "account_rollup": reports.account_rollup(lines),
        "dominant_values": reports.dominant_values(lines),
        "key_changes": key_changes(current, lines, loading.MERGE_KEYS, "amount"),
    }
    return write_reports(spark, audit_reports, output_folder)


def load_ledger_batch(
    spark: SparkSession,
    batch_path: str,
    table: str,
    keys: tuple[str, ...] = loading.MERGE_KEYS,
    run_time: datetime | None = None,
    dry_run: bool = False,
) -> dict:
    """Upsert a cleaned CSV batch into the warehouse table, creating the table if needed.

    New columns are added to the table schema. With ``dry_run``, return the upsert counts without
    modifying any table.
    """
    lines = read_csv_strings(spark, batch_path)
    if not dry_run:
        return loading.load_ledger(
            lines, open_table(spark, table), _resolve_run_time(run_time), keys
        )
    current = read_or_empty(_open_table_for_read(spark, table), loading.TARGET_SCHEMA)
    return (
        compute_upsert_counts(current, cast_to_schema(lines, current.schema), keys)
        .first()
        .asDict()
    )


def replay_ledger_backlog(
    spark: SparkSession,
    export_folder: str,
    table: str,
    output_path: str,
    run_time: datetime | None = None,
    exports_per_load: int = 50,
) -> dict:
    """Clean and load pending exports in order, then export the table as CSV.

    File names must include the export number. The job is safe to rerun after an interruption.
    """
    require_disjoint_paths(spark, export_folder, output_path)
    target = open_table(spark, table)
    staging.recover_pending_load(target)
    already_loaded = staging.get_loaded_batches(target)
    raw = read_exports(spark, export_folder, require_numbers=True, skip=already_loaded)
    lines = materialize(cleaning.clean_ledger(raw), "ledger-backlog")
    newly_loaded = loading.replay_exports(
        lines, target, _resolve_run_time(run_time), exports_per_load
    )
    row_count = write_csv(read_or_empty(target, loading.TARGET_SCHEMA), output_path)
    return {"exports_loaded": newly_loaded, "final_rows": row_count}


def write_ledger_history(
    spark: SparkSession, export_folder: str, opening_table: str, history_table: str
) -> dict:
    """Write each transaction's version history, including versions the exports would overwrite.

    ``opening_table`` is the ledger before those exports and is not modified. A rerun overwrites the
    history table.
    """
    opening = _open_table_for_read(spark, opening_table)
    history = open_table(spark, history_table)
    if opening.exists():
        require_outputs_differ_from_source(opening, history)
    raw = read_exports(spark, export_folder, require_numbers=True)
    lines = cleaning.clean_ledger(add_missing_columns(raw, cleaning.FILE_COLUMNS))
    history.replace(
        build_version_history(read_or_empty(opening, loading.TARGET_SCHEMA), lines)
    )
    return {"rows": history.read().count()}


def export_ledger_as_of(
    spark: SparkSession, history_table: str, export_no: int, output_path: str
) -> dict:
    """Reconstruct the ledger as of a given export from the history table and write it as CSV."""
    ledger = ledger_as_of(open_table(spark, history_table).read(), export_no)
    return {"rows": write_csv(ledger, output_path)}


def export_ledger(
    spark: SparkSession,
    table: str,
    folder: str,
    name: str,
    sql: str | None = None,
    overwrite: bool = True,
) -> dict:
    """Export the table, or the result of a query on it, as CSV under ``name`` in ``folder``.

    With ``overwrite``, the previous export of that name is replaced; otherwise each run adds a
    numbered snapshot.
    """
    df = scan_table(_open_table_for_read(spark, table), sql)
    return export_snapshot(df, folder, name, overwrite)._asdict()


def write_ledger_statement(spark: SparkSession, table: str, output_path: str) -> dict:
    """Write the monthly profit-and-loss statement by category, with year-to-date totals."""
    statement = reports.monthly_statement(_open_table_for_read(spark, table).read())
    return {
        "rows": write_csv(statement.orderBy("category", "month_start"), output_path)
    }


def estimate_ledger_distincts(spark: SparkSession, input_path: str, table: str) -> dict:
    """Upsert per-export HLL sketches into a table and estimate overall distinct counts.

    Exports from earlier runs are included through their stored sketches and are not reread.
    """
    sketch_table = open_table(spark, table)
    lines = cleaning.clean_ledger(read_exports(spark, input_path, require_numbers=True))
    aligned = add_missing_columns(lines, cleaning.FILE_COLUMNS)
    sketches = materialize(reports.build_export_sketches(aligned), "ledger-sketches")
    staging.recover_pending_load(sketch_table)
    merged = (
        upsert(sketch_table.read(), sketches, ["export_no"])
        if sketch_table.exists()
        else sketches
    )
    staging.replace_table(merged, sketch_table)
    overall = reports.estimate_distinct_by_export(sketch_table.read()).filter(
        "export_no IS NULL"
    )
    return overall.drop("export_no").first().asDict()


def suggest_ledger_categories(
    spark: SparkSession, input_path: str, output_path: str
) -> dict:
    """Write category suggestions for the exports and report their held-out accuracy."""
    require_disjoint_paths(spark, input_path, output_path)
    raw = add_missing_columns(read_exports(spark, input_path), cleaning.FILE_COLUMNS)
    suggestions = materialize(suggest_categories(raw), "suggestions")
    enriched = suggestions.join(raw.drop("export_no", "category"), "line_id")
    row_count = _write_in_line_order(enriched, output_path)
    return {"rows": row_count} | suggestion_accuracy(suggestions).first().asDict()
