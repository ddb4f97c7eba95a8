"""Cleaning, validation and standardization of the raw admissions table for reporting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import days_between, parse_date_format
from tidymill.functions.numbers import repair_sign, round_half_even
from tidymill.functions.text import capitalize_first, initcap_trim, upper_text
from tidymill.operators.columns import with_columns_no_pushdown, apply_column_transforms
from tidymill.operators.dedup import dedup_rows
from tidymill.operators.filters import (
    ColumnBounds,
    find_date_inversions,
    find_out_of_range,
)

ADMISSIONS_SCHEMA = (
    "name string, age int, gender string, blood_type string, medical_condition string, "
    "date_of_admission string, doctor string, hospital string, insurance_provider string, "
    "billing_amount double, room_number int, admission_type string, discharge_date string, "
    "medication string, test_results string"
)
VALID_AGE_RANGE = ColumnBounds("age", low=0, high=120)
RANGE_RULES = {
    "bad_age": VALID_AGE_RANGE,
    "bad_billing": ColumnBounds("billing_amount", low=0),
}

_LABEL_COLUMNS = ("gender", "medical_condition", "admission_type", "test_results")
_DATE_COLUMNS = ("date_of_admission", "discharge_date")
# Inclusive lower and upper bounds of each dashboard age bracket.
_AGE_BRACKETS = ((1, 20), (21, 30), (31, 40), (41, 50), (51, 60), (61, 70), (71, 80))


def age_bracket(age: Column) -> Column:
    """Bin ages into ``1-20``, then decades to ``71-80``. Any other age, even null or 0, is ``80+``."""
    brackets = [
        F.when(age.between(low, high), f"{low}-{high}") for low, high in _AGE_BRACKETS
    ]
    return F.coalesce(*brackets, F.lit("80+"))


def _repair_billing(amount: Column) -> Column:
    return repair_sign(round_half_even(amount))


def repair_admissions(deduped_df: DataFrame) -> DataFrame:
    """Uppercase names, and round billing amounts to cents and make them positive."""
    return apply_column_transforms(
        deduped_df, {"name": upper_text, "billing_amount": _repair_billing}
    )


def clean_admissions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, then repair. Rows that become identical only after repair are all kept."""
    return repair_admissions(dedup_rows(raw_df))


def standardize_admissions(clean_df: DataFrame) -> DataFrame:
    """Normalize labels, parse dates, and add length of stay and age bracket to clean admissions.

    A report may pass only the columns it needs; steps that depend on missing columns are skipped.
    """
    transforms = dict.fromkeys(_LABEL_COLUMNS, initcap_trim) | dict.fromkeys(
        _DATE_COLUMNS, parse_date_format
    )
    admissions = apply_column_transforms(clean_df, transforms)
    if set(_DATE_COLUMNS) <= set(clean_df.columns):
        admissions = admissions.withColumn(
            "admission_days", days_between(*map(F.col, _DATE_COLUMNS))
        )
    if "age" in clean_df.columns:
        admissions = admissions.withColumn("age_bracket", age_bracket(F.col("age")))
    return admissions


def date_inversions(raw_df: DataFrame) -> DataFrame:
    """Return standardized admissions whose discharge date precedes their admission date.

    Duplicates have the same dates, so it is safe to filter first and clean only the invalid rows.
    """
    parsed_dates = {
        f"_{name}": parse_date_format(F.col(name)) for name in _DATE_COLUMNS
    }
    invalid_df = find_date_inversions(
        with_columns_no_pushdown(raw_df, parsed_dates), *parsed_dates
    ).drop(*parsed_dates)
    return standardize_admissions(clean_admissions(invalid_df))


def out_of_range(
    raw_df: DataFrame, rules: Mapping[str, ColumnBounds] = RANGE_RULES
) -> DataFrame:
    """Return deduplicated admissions that violate a range rule, before repairs mask a wrong sign.

    Duplicates have the same values, so only the invalid rows need to be deduplicated.
    """
    return dedup_rows(find_out_of_range(raw_df, rules))


def preview_repairs(deduped_df: DataFrame) -> DataFrame:
    """Return raw names, dates and billing amounts alongside their proposed repairs."""
    billing = F.col("billing_amount")
    return deduped_df.select(
        "name",
        capitalize_first(F.col("name")).alias("name_capitalized"),
        "date_of_admission",
        parse_date_format(F.col("date_of_admission")).alias("admitted_on"),
        "discharge_date",
        parse_date_format(F.col("discharge_date")).alias("discharged_on"),
        billing,
        round_half_even(billing).alias("billing_rounded"),
        _repair_billing(billing).alias("billing_repaired"),
    )
