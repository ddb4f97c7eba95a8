"""Cleaning transforms for accounting exports.

Each raw row has the file's eleven string columns, the file's ``export_no`` and a ``line_id`` that
increases in file order. Unparseable dates and amounts become null. Cleaning needs no shuffle.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_date_lenient, parse_declared_date
from tidymill.functions.numbers import parse_accounting
from tidymill.functions.text import (
    blank_to_null,
    clean_nullable_text,
    split_account,
    strip_text,
    strip_title,
    upper_text,
)
from tidymill.operators.columns import nullify_markers, apply_column_transforms
from tidymill.operators.dedup import dedup_keep_first
from tidymill.operators.filters import all_of, any_not_null, delete_where
from tidymill.operators.profile import count_rows_by_step
from tidymill.operators.sequence import forward_fill

POSITION_COLUMNS = ("line_id", "export_no")
FILE_COLUMNS = (
    "category",
    "transaction_date",
    "transaction_type",
    "num",
    "name",
    "territory",
    "class_full_name",
    "memo_description",
    "item_split_account",
    "amount",
    "balance",
)
REQUIRED_COLUMNS = ("category", "transaction_date", "transaction_type")
# Both columns are null in section heading and total rows.
TRANSACTION_COLUMNS = ("transaction_type", "transaction_date")

# Placeholders for missing values, entered by hand or generated by spreadsheets.
MISSING_MARKERS = (
    "",
    " ",
    "  ",
    "   ",
    "-",
    "N/A",
    "n/a",
    "NA",
    "NULL",
    "null",
    "None",
    "none",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NaN",
    "nan",
)

_PARSERS = {
    "category": blank_to_null,
    "transaction_date": parse_date_lenient,
    "transaction_type": blank_to_null,
    "amount": parse_accounting,
    "balance": parse_accounting,
}
# Normalizer for each text column. ``num`` is a key and is left unchanged.
_TEXT_NORMALIZERS = {
    "category": strip_title,
    "transaction_type": strip_title,
    "name": strip_title,
    "territory": partial(clean_nullable_text, case=upper_text),
    "class_full_name": strip_title,
    "memo_description": clean_nullable_text,
    "item_split_account": clean_nullable_text,
}


def normalize_missing_values(
    raw_df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null, leaving all other strings unchanged."""
    return nullify_markers(raw_df, markers)


def preclean_ledger(
    raw_df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Drop repeated header rows and forward-fill categories from merged spreadsheet cells."""
    is_header = all_of(
        F.replace(F.lower(strip_text(F.col(name))), F.lit(" "), F.lit("_")) == name
        for name in ("transaction_date", "transaction_type")
    )
    df = delete_where(normalize_missing_values(raw_df, markers), is_header)
    return forward_fill(df, ["export_no"], "line_id", "category")


def parse_lines(
    raw_df: DataFrame,
    markers: Collection[str] = MISSING_MARKERS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse dates and amounts. Dates are month-first unless ``date_formats`` is given."""
    overrides = {"transaction_date": partial(parse_declared_date, layouts=date_formats)}
    parsers = _PARSERS | overrides if date_formats else _PARSERS
    return apply_column_transforms(normalize_missing_values(raw_df, markers), parsers)


def build_filter_rules() -> dict[str, Column]:
    """Map each drop reason to the predicate a parsed row must satisfy to be kept.

    The first rule removes section headings and totals, which have neither a date nor a type.
    """
    return {
        "no_date_and_type": any_not_null(TRANSACTION_COLUMNS),
        "no_category": F.col("category").isNotNull(),
    }


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Trim text columns and normalize label casing."""
    return apply_column_transforms(df, _TEXT_NORMALIZERS)


def _dedup_transactions(df: DataFrame) -> DataFrame:
    fallback_key = F.when(F.col("num").isNull(), F.col("line_id"))
    return dedup_keep_first(df, ["num", "export_no", fallback_key], ["line_id"])


def _with_account_levels(df: DataFrame) -> DataFrame:
    top_level, subaccount = split_account(F.col("item_split_account"))
    insert_at = df.columns.index("item_split_account") + 1
    levels = [top_level.alias("acct_level1"), subaccount.alias("acct_level2")]
    return df.select(*df.columns[:insert_at], *levels, *df.columns[insert_at:])


def clean_ledger(
    raw_df: DataFrame,
    markers: Collection[str] = MISSING_MARKERS,
    drop_repeats: bool = False,
    split_accounts: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return valid rows with parsed values and normalized labels, skipping missing columns.

    ``drop_repeats`` deduplicates by transaction number within each export, keeping the first row
    and all rows with a null number. ``split_accounts`` adds top-level and subaccount columns.
    """
    df = parse_lines(raw_df, markers, date_formats).filter(
        all_of(build_filter_rules().values())
    )
    if drop_repeats and "num" in df.columns:
        df = _dedup_transactions(df)
    df = normalize_text_columns(df)
    if split_accounts and "item_split_account" in df.columns:
        df = _with_account_levels(df)
    return df


def count_ledger_rows_by_step(raw_df: DataFrame) -> DataFrame:
    """Count the rows dropped at each step of :func:`clean_ledger`."""
    return count_rows_by_step(parse_lines(raw_df), build_filter_rules())
