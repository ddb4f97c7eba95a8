"""Entry points for profiling and ingesting new files and tables."""

from pyspark.sql import SparkSession

from tidymill.operators.date_layouts import parse_inferred_dates
from tidymill.operators.declared_dates import DeclaredDateFormats
from tidymill.operators.inference import apply_inferred_types, infer_types
from tidymill.operators.profile import (
    get_date_range,
    count_duplicates,
    profile_shape,
    profile_table,
)
from tidymill.sources.csv_files import (
    read_csv_inferred,
    read_csv_records,
    read_csv_strings,
    split_overlong_records,
)
from tidymill.sources.positions import with_record_numbers, with_source_order
from tidymill.sources.storage import materialize
from tidymill.sources.tables import open_table

SAMPLE_ROWS = 3


def profile_input(
    spark: SparkSession,
    input_path: str,
    is_table: bool = False,
    encoding: str = "UTF-8",
) -> dict:
    """Profile a table or CSV files with headers: row count, types, nulls, duplicates and a sample."""
    if is_table:
        df = open_table(spark, input_path).read()
    else:
        df = read_csv_inferred(spark, input_path, encoding=encoding)
    stats = profile_table(df).collect()
    return {
        "rows": stats[0].row_count,
        "duplicate_rows": stats[0].duplicate_rows,
        "columns": {
            c.column_name: {"type": c.data_type, "nulls": c.null_count} for c in stats
        },
        "sample": [row.asDict() for row in df.take(SAMPLE_ROWS)],
    }


def infer_csv_types(
    spark: SparkSession, input_path: str, encoding: str = "UTF-8"
) -> dict:
    """Report each CSV column's inferred type and the values that prevent a numeric type."""
    types_df = infer_types(read_csv_strings(spark, input_path, encoding=encoding))
    return {"columns": [row.asDict() for row in types_df.orderBy("position").collect()]}


def import_csv(
    spark: SparkSession,
    input_path: str,
    table: str,
    encoding: str = "UTF-8",
    strict: bool = False,
    discover_dates: bool = True,
) -> dict:
    """Load schemaless CSV files into a table, inferring numeric and date columns.

    ``record_no`` preserves source order. Records with extra fields are written as raw text to
    ``<table>_rejected``; with ``strict`` they fail the job before it writes any output. A rerun
    overwrites both tables.
    """
    raw_df = read_csv_records(spark, input_path, encoding=encoding)
    if conflicts := {"record_no", "raw_record"} & set(raw_df.columns):
        raise ValueError(
            f"{input_path} has columns that the import needs itself: {sorted(conflicts)}"
        )
    staged_df = materialize(with_source_order(raw_df, "_position"), "records")
    valid_df, overlong_df = split_overlong_records(
        with_record_numbers(staged_df, "_position", "record_no")
    )
    if strict and (record := overlong_df.first()):
        raise ValueError(
            f"record {record.record_no} has surplus cells: {record.raw_record!r}"
        )
    typed_df = apply_inferred_types(valid_df)
    target = open_table(spark, table)
    rejected = target.sibling("_rejected")
    target.replace(parse_inferred_dates(typed_df) if discover_dates else typed_df)
    rejected.replace(overlong_df.select("record_no", "raw_record"))
    shape = profile_shape(target.read()).collect()
    return {
        "records_read": staged_df.count(),
        "rows": shape[0].row_count,
        "rejected_records": rejected.read().count(),
        "duplicate_rows": count_duplicates(target.read().drop("record_no")).first()[0],
        "columns": {column.column_name: column.data_type for column in shape},
    }


def parse_declared_dates(
    spark: SparkSession,
    input_path: str,
    table: str,
    dates: dict | None = None,
    times: dict | None = None,
    encoding: str = "UTF-8",
) -> dict:
    """Load CSV files into a table, parsing date and timestamp columns with declared formats.

    ``dates`` and ``times`` map columns to formats tried in order, e.g. ``{"due": ["MMM d, yyyy"]}``.
    Returns each declared column's date range and count of non-blank values that match no format.
    """
    formats = DeclaredDateFormats(dates or {}, times or {})
    if not (columns := [*formats.dates, *formats.times]):
        raise ValueError("declare the layouts of at least one column")
    raw_df = materialize(
        read_csv_strings(spark, input_path, columns, encoding=encoding), "cells"
    )
    target = open_table(spark, table)
    target.replace(formats.typed(raw_df))
    unparsed_counts = formats.unread_counts(raw_df).first()
    return {
        name: get_date_range(target.read(), name).first().asDict()
        | {"unread_cells": unparsed_counts[name]}
        for name in columns
    }
