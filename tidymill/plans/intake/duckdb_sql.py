"""DuckDB SQL reference implementations of the intake queries across the raw tables."""

from tidymill.functions.duckdb_sql import filled, number, union_all
from tidymill.plans.ledger.duckdb_sql import LEDGER_CLEAN, PARSED_LINES
from tidymill.plans.sales.cleaning import SHIPMENT_COLUMNS
from tidymill.plans.sales.duckdb_sql import (
    COMPLETE_STORE_LINES,
    PARSED_STORE_LINES,
    STORE_LINES,
)
from tidymill.plans.social.duckdb_sql import (
    CAMPAIGNS_TRANSFORM,
    PAGE_POSTS,
    REPORTED_STATUS,
)
from tidymill.plans.social.flatten import FLAT_FILE_COLUMNS

_TEXT_FILES = {
    "shipments": SHIPMENT_COLUMNS,
    "page_insights": FLAT_FILE_COLUMNS["page_insights"],
    "campaigns": FLAT_FILE_COLUMNS["campaigns"],
}
_VALUE_KIND_EXPR = f"""CASE WHEN cell = '' THEN 'missing'
    WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        THEN 'whole'
    WHEN {number("cell")} IS NOT NULL THEN 'decimal' ELSE 'text' END"""

CSV_SCHEMA_INFERENCE = union_all(
    f"""SELECT '{table}' AS dataset, '{name}' AS column_name, {position} AS position,
        count(*) FILTER (kind = 'missing') AS missing_cells,
        count(*) FILTER (kind = 'whole') AS whole_cells,
        count(*) FILTER (kind = 'decimal') AS decimal_cells,
        count(*) FILTER (kind = 'text') AS text_cells,
        CASE WHEN text_cells > 0 OR missing_cells = count(*) THEN 'string'
            WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM (SELECT {_VALUE_KIND_EXPR} AS kind FROM (SELECT {filled(name)} AS cell FROM {table}))"""
    for table, columns in _TEXT_FILES.items()
    for position, name in enumerate(columns, 1)
)

# For each job, its input rows and the rows remaining after each cleaning step.
_STEPS = {
    "store_orders_clean": {
        "start": "store_orders",
        "unreadable_date": f"({PARSED_STORE_LINES})",
        "missing_required": f"({COMPLETE_STORE_LINES})",
        "repeated_row_id": f"({STORE_LINES})",
    },
    "ledger_clean": {
        "start": "ledger_exports",
        "no_date_and_type": f"""({PARSED_LINES})
            WHERE transaction_date IS NOT NULL OR transaction_type IS NOT NULL""",
        "no_category": f"({LEDGER_CLEAN})",
    },
    "campaigns_transform": {
        "start": "campaigns",
        "status": f"campaigns WHERE {REPORTED_STATUS}",
        "date_window": f"({CAMPAIGNS_TRANSFORM})",
    },
    "page_posts_transform": {
        "start": "posts WHERE feed = 'page_posts'",
        "date_window": f"({PAGE_POSTS})",
    },
}

CLEANING_ATTRITION = union_all(
    f"""SELECT '{job}' AS job, {step_no} AS step_no, '{step}' AS step, *,
        rows_before - rows_after AS rows_removed
    FROM (SELECT (SELECT count(*) FROM {input_sql}) AS rows_before,
        (SELECT count(*) FROM {steps[step]}) AS rows_after)"""
    for job, steps in _STEPS.items()
    for step_no, (input_sql, step) in enumerate(zip(steps.values(), list(steps)[1:]), 1)
)


def _parse_first_matching_format(column_name: str, *layouts: tuple[str, str]) -> str:
    """Build SQL that parses a column with the first matching (regex, ``strptime`` formats) pair."""
    value_expr = (
        f"regexp_replace({filled(column_name)}, '(^|[./ ])0000', 'no such year')"
    )
    parse_exprs = [
        f"if(regexp_full_match({value_expr}, '{pattern}'), try_strptime({value_expr}, {formats}), NULL)"
        for pattern, formats in layouts
    ]
    return f"coalesce({', '.join(parse_exprs)})"


_DOTTED = r"\d\d?\.\d\d?\.\d{4}"
_ISO = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_DATE_FORMAT = _ISO, "'%Y-%m-%d'"
_BILL_DATE_FORMATS = {
    "issued": [(_DOTTED, "['%d.%m.%Y', '%m.%d.%Y']"), _ISO_DATE_FORMAT],
    "due": [
        (r"\pL+ \d\d?, \d{4}", "['%b %d, %Y', '%B %d, %Y']"),
        (r"\d\d? \pL+ \d{4}", "['%d %b %Y', '%d %B %Y']"),
    ],
    "posted": [(f"{_ISO} {_TIME_PATTERN}", "'%Y-%m-%d %H:%M:%S'"), _ISO_DATE_FORMAT],
    "paid": [(r"\d\d?/\d\d?/\d{4}", "'%m/%d/%Y'")],
}
_BILL_DATE_EXPRS = ", ".join(
    f"{_parse_first_matching_format(name, *layouts)}::DATE AS {name}"
    for name, layouts in _BILL_DATE_FORMATS.items()
)
_RECEIVED_AT_EXPR = _parse_first_matching_format(
    "received_at", (rf"{_ISO}T{_TIME_PATTERN}[+-]\d\d:?\d\d", "'%Y-%m-%dT%H:%M:%S%z'")
)
_BILL_DATETIME_COLUMNS = [*_BILL_DATE_FORMATS, "received_at"]
BILLS_DECLARED_DATE_LAYOUTS = rf"""
SELECT * EXCLUDE (cells),
    (cells - {" - ".join(f"({name} IS NOT NULL)::INT" for name in _BILL_DATETIME_COLUMNS)}) AS unread_cells
FROM (
    SELECT line_id, {_BILL_DATE_EXPRS}, make_timestamp(epoch_us({_RECEIVED_AT_EXPR})) AS received_at,
        {" + ".join(f"(length({filled(name)}) > 0)::INT" for name in _BILL_DATETIME_COLUMNS)} AS cells
    FROM (
        SELECT * REPLACE (
            regexp_replace({filled("paid")}, '/(\d\d)$', '/20\1') AS paid,
            regexp_replace({filled("received_at")}, '(T........)Z?$', '\1+00:00') AS received_at)
        FROM vendor_bills
    )
)
"""
