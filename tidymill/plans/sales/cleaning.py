"""Clean the three sales datasets.

Parsing is strict: a row with a non-empty but unparseable date or number is rejected, because
guessing would silently change the totals. Empty strings, NaN and infinities are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import date_parts, days_between, parse_date_dayfirst
from tidymill.functions.numbers import (
    parse_count,
    parse_currency,
    parse_double,
    postal_code_text,
    round_half_even,
)
from tidymill.functions.text import normalize_label, strip_title
from tidymill.operators.columns import (
    nullify_empty_strings,
    nullify_non_finite,
    select_columns,
    transform_columns,
)
from tidymill.operators.dedup import dedup_keep_first
from tidymill.operators.filters import all_not_null, all_of
from tidymill.operators.profile import count_rows_by_step
from tidymill.operators.screening import Screen

SHIPMENT_COLUMNS = (
    "sales_person",
    "country",
    "product",
    "date",
    "amount",
    "boxes_shipped",
)
SHIPMENT_VALIDATOR = Screen(
    {
        "date": parse_date_dayfirst,
        "amount": parse_currency,
        "boxes_shipped": parse_count,
    }
)

ONLINE_COLUMNS = (
    "order_date",
    "product_name",
    "category",
    "region",
    "quantity",
    "sales",
    "profit",
)
CLEAN_ONLINE_SCHEMA = (
    "order_date date, product_name string, category string, region string, quantity bigint, "
    "sales double, profit double"
)
ONLINE_VALIDATOR = Screen(
    {
        "order_date": parse_date_dayfirst,
        "quantity": parse_count,
        "sales": parse_double,
        "profit": parse_double,
    }
)

# Maps the cleaned store columns, in output order, to the store's file headers.
STORE_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "order_year": "Order Year",
    "order_month": "Order Month",
    "order_quarter": "Order Quarter",
    "ship_date": "Ship Date",
    "days_to_ship": "Days to Ship",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales": "Sales",
}
_STORE_DERIVED = ("order_year", "order_month", "order_quarter", "days_to_ship")
STORE_COLUMNS = tuple(name for name in STORE_HEADERS if name not in _STORE_DERIVED)
STORE_VALIDATOR = Screen(
    {
        "row_id": parse_count,
        "order_date": parse_date_dayfirst,
        "ship_date": parse_date_dayfirst,
        "postal_code": parse_double,
        "sales": parse_double,
    }
)
_STORE_REQUIRED = ("order_id", "customer_id", "sales")
_STORE_LABELS = (
    "ship_mode",
    "customer_name",
    "segment",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
    "product_name",
)


def _parse_valid_rows(
    raw: DataFrame, columns: Sequence[str], validator: Screen
) -> DataFrame:
    return nullify_non_finite(
        nullify_empty_strings(validator.accepted(select_columns(raw, columns)))
    )


def clean_shipments(
    raw: DataFrame, validator: Screen = SHIPMENT_VALIDATOR
) -> DataFrame:
    """Return valid shipments with normalized labels and parsed dates, amounts and box counts."""
    valid_rows = _parse_valid_rows(raw, SHIPMENT_COLUMNS, validator)
    return transform_columns(
        valid_rows, ["sales_person", "country", "product"], normalize_label
    )


def clean_online_sales(
    raw: DataFrame, validator: Screen = ONLINE_VALIDATOR
) -> DataFrame:
    """Parse valid online orders, normalize their labels and round amounts to the cent."""
    valid_rows = _parse_valid_rows(raw, ONLINE_COLUMNS, validator)
    normalized = transform_columns(
        valid_rows, ["product_name", "category", "region"], normalize_label
    )
    return transform_columns(normalized, ["sales", "profit"], round_half_even)


def _parse_store_lines(
    raw: DataFrame, validator: Screen = STORE_VALIDATOR
) -> DataFrame:
    parsed = validator.typed(select_columns(raw, ["line_id", *STORE_COLUMNS]))
    return nullify_non_finite(nullify_empty_strings(parsed))


def _build_store_filter_rules() -> dict[str, Column]:
    return {
        "unreadable_date": F.col("readable"),
        "missing_required": all_not_null(_STORE_REQUIRED),
    }


def first_per_row_id(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the first line in file order; null IDs compare equal."""
    return dedup_keep_first(lines, ["row_id"], ["line_id"])


def clean_store_lines(raw: DataFrame, validator: Screen = STORE_VALIDATOR) -> DataFrame:
    """Clean the store's order lines, preserving the file position column ``line_id``.

    Unparseable and incomplete lines are dropped before deduplication, so an invalid first
    occurrence of a row ID never displaces a later, corrected one.
    """
    valid_lines = _parse_store_lines(raw, validator).filter(
        all_of(_build_store_filter_rules().values())
    )
    normalized = transform_columns(
        first_per_row_id(valid_lines), _STORE_LABELS, strip_title
    )
    order_date = F.col("order_date")
    derived_columns = {
        f"order_{part}": value for part, value in date_parts(order_date).items()
    } | {
        "days_to_ship": days_between(order_date, F.col("ship_date")),
        "postal_code": postal_code_text(F.col("postal_code")),
        "sales": round_half_even(F.col("sales")),
    }
    return normalized.withColumns(derived_columns).select("line_id", *STORE_HEADERS)


def clean_store_orders(raw: DataFrame) -> DataFrame:
    """Return the output of :func:`clean_store_lines` without the ``line_id`` column."""
    return clean_store_lines(raw).drop("line_id")


def count_store_rows_by_step(raw: DataFrame) -> DataFrame:
    """Count the lines that each step of :func:`clean_store_lines` removes."""
    return count_rows_by_step(
        _parse_store_lines(raw),
        _build_store_filter_rules(),
        ("repeated_row_id", ["row_id"]),
    )
