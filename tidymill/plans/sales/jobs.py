"""Entry points for the CSV-to-CSV sales cleaning and reporting jobs.

Each cleaning job quarantines invalid rows, unchanged, in ``<output>_rejected`` and the raw text of
records with extra fields in ``<output>_malformed``; both count as rejected. With ``strict``, either
kind fails the job before any output is written. Dates are parsed day-first unless ``date_layouts``
is provided. Input files are parsed once and materialized to scratch storage so that any number of
tasks can clean them in parallel.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.columns import select_columns
from tidymill.operators.ordering import top_n_rows, sort_by_keys, sort_by_date
from tidymill.operators.screening import Screen
from tidymill.plans.sales import cleaning, reports
from tidymill.plans.sales.customers import resolve_customer_identities
from tidymill.plans.sales.forecast import compute_forecast_errors, forecast_sales
from tidymill.sources.csv_files import (
    LATIN_1,
    OVERLONG_COLUMN,
    read_csv_records,
    read_csv_strings,
    read_csv_typed,
    split_overlong_records,
    write_csv,
    write_reports,
)
from tidymill.sources.guards import require_disjoint_paths
from tidymill.sources.positions import with_source_order
from tidymill.sources.storage import sibling_path, materialize


class MalformedDataError(ValueError):
    """Raised in strict mode for unparseable values or records, before any output is written."""


def _quarantine_invalid_records(
    records: DataFrame, validator: Screen, output_path: str, strict: bool
) -> tuple[DataFrame, int]:
    """Materialize the records and write the invalid ones to quarantine.

    Return all records without extra fields (even if invalid) and the number quarantined.
    """
    raw, overlong = split_overlong_records(materialize(records, "sales-records"))
    if strict:
        invalid_cells = top_n_rows(
            validator.rejected_cells(raw), 5, "-cell_count", "column_name", "raw_value"
        )
        top_errors = [
            f"{row.column_name}={row.raw_value!r} ({row.cell_count})"
            for row in invalid_cells.collect()
        ]
        if top_errors:
            raise MalformedDataError(
                f"unreadable cells, commonest first: {', '.join(top_errors)}"
            )
        if record := overlong.first():
            raise MalformedDataError(
                f"a record has surplus cells: {record.raw_record!r}"
            )
    rejected_count = write_csv(
        validator.rejected(raw.drop("line_id")), sibling_path(output_path, "rejected")
    )
    malformed_count = write_csv(
        overlong.select("raw_record"), sibling_path(output_path, "malformed")
    )
    return raw, rejected_count + malformed_count


def _write_with_validation_report(
    cleaned: DataFrame, validation: DataFrame, date_column: str, path: str
) -> dict:
    validation_path = sibling_path(path, "validation")
    write_csv(sort_by_keys(validation, "measure", "item"), validation_path)
    row_count = write_csv(sort_by_date(cleaned, date_column), path)
    return {"rows": row_count, "validation": validation_path}


def clean_shipments_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    date_layouts: tuple[str, ...] = (),
) -> dict:
    """Clean shipment CSV files and write a date-sorted CSV folder and a validation report.

    With ``strict``, unparseable values or extra fields fail the job before any output is written.
    """
    require_disjoint_paths(spark, input_path, output_path)
    validator = cleaning.SHIPMENT_VALIDATOR.with_date_layouts(date_layouts, "date")
    records = read_csv_records(spark, input_path, cleaning.SHIPMENT_COLUMNS)
    raw, rejected_count = _quarantine_invalid_records(
        records, validator, output_path, strict
    )
    cleaned = materialize(cleaning.clean_shipments(raw, validator), "shipments")
    report = _write_with_validation_report(
        cleaned, reports.validate_shipments(cleaned), "date", output_path
    )
    return report | {"rejected_rows": rejected_count}


def clean_online_sales_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    date_layouts: tuple[str, ...] = (),
) -> dict:
    """Clean online sales CSV files and write a date-sorted CSV folder and a validation report.

    With ``strict``, unparseable values or extra fields fail the job before any output is written.
    """
    require_disjoint_paths(spark, input_path, output_path)
    validator = cleaning.ONLINE_VALIDATOR.with_date_layouts(date_layouts, "order_date")
    records = read_csv_records(spark, input_path, cleaning.ONLINE_COLUMNS)
    raw, rejected_count = _quarantine_invalid_records(
        records, validator, output_path, strict
    )
    cleaned = materialize(cleaning.clean_online_sales(raw, validator), "online-sales")
    validation = reports.validate_online_sales(cleaned)
    report = _write_with_validation_report(
        cleaned, validation, "order_date", output_path
    )
    return report | {"rejected_rows": rejected_count}


def write_sales_dashboard(
    spark: SparkSession,
    clean_path: str,
    output_folder: str,
    grain: Literal["day", "month", "quarter", "year"] = "month",
    top: int = 10,
    rank_by: Literal["sales", "profit", "quantity"] = "sales",
) -> dict:
    """Write the trend, region/category and top-product reports from cleaned online sales."""
    orders = read_csv_typed(spark, clean_path, cleaning.CLEAN_ONLINE_SCHEMA)
    dashboard_reports = {
        "sales_trend": reports.sales_trend(orders, grain),
        "sales_by_region_category": reports.sales_by_region_category(orders),
        "top_products": reports.top_products(orders, top, rank_by),
    }
    return write_reports(spark, dashboard_reports, output_folder)


def _select_store_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    renamed = with_source_order(df).withColumnRenamed("sub-category", "sub_category")
    return select_columns(renamed, ["line_id", *cleaning.STORE_COLUMNS, *extra_columns])


def read_store_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read raw Latin-1 store order files, recording source row order in ``line_id``."""
    return materialize(
        _select_store_columns(read_csv_strings(spark, path, encoding=LATIN_1)),
        "store-lines",
    )


def clean_store_orders_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    date_layouts: tuple[str, ...] = (),
) -> dict:
    """Clean Latin-1 store order files and write UTF-8 CSV with the original headers.

    With ``strict``, unparseable values or extra fields fail the job before any output is written.
    """
    require_disjoint_paths(spark, input_path, output_path)
    validator = cleaning.STORE_VALIDATOR.with_date_layouts(
        date_layouts, "order_date", "ship_date"
    )
    records = _select_store_columns(
        read_csv_records(spark, input_path, encoding=LATIN_1), OVERLONG_COLUMN
    )
    raw, rejected_count = _quarantine_invalid_records(
        records, validator, output_path, strict
    )
    sorted_lines = (
        cleaning.clean_store_lines(raw, validator).orderBy("line_id").drop("line_id")
    )
    output = sorted_lines.withColumnsRenamed(cleaning.STORE_HEADERS)
    row_count = write_csv(output, output_path)
    return {
        "rows": row_count,
        "rejected_rows": rejected_count,
        "columns": output.columns,
    }


def group_store_customers(
    spark: SparkSession, input_path: str, output_path: str
) -> dict:
    """Write the master ID of every customer in the raw store order files."""
    require_disjoint_paths(spark, input_path, output_path)
    orders = cleaning.clean_store_orders(read_store_orders(spark, input_path))
    return {"customers": write_csv(resolve_customer_identities(orders), output_path)}


def forecast_store_sales(
    spark: SparkSession, input_path: str, output_path: str, year: int
) -> dict:
    """Write a year's monthly forecast; return the row count and forecast and baseline errors."""
    require_disjoint_paths(spark, input_path, output_path)
    orders = cleaning.clean_store_orders(read_store_orders(spark, input_path))
    forecast = forecast_sales(orders, year)
    row_count = write_csv(
        sort_by_keys(forecast, "category", "region", "month_start"), output_path
    )
    return {"rows": row_count} | compute_forecast_errors(forecast).first().asDict()
