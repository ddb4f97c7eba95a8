"""Admissions queries over a folder containing the raw ``admissions`` table.

Each query starts from the raw rows. In contrast, :mod:`tidymill.plans.admissions.jobs` materializes
the clean and standardized tables once so that all reports can share them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.columns import cast_column
from tidymill.operators.dedup import dedup_rows, list_duplicates, dedup_and_select
from tidymill.operators.filters import ColumnBounds, Selection
from tidymill.operators.profile import null_counts
from tidymill.plans.admissions import cards, cleaning, reports
from tidymill.plans.admissions.risk import predict_abnormal_risk
from tidymill.sources.tables import read_dataset

# The dashboard's saved slicer selections.
SAVED_SELECTIONS = {
    "acute": {"admission_type": ["Emergency", "Urgent"]},
    "focus": {
        "medical_condition": ["Heart Failure", "Anemia"],
        "admission_type": ["Elective"],
        "insurance_provider": ["medivarn", "ZandorCare"],
    },
    "unlisted": {"medical_condition": ["Unlisted"]},
}


def _read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "admissions")


def _read_standardized(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return standardized admissions with only the given raw columns and those derived from them."""
    deduped_df = dedup_and_select(_read_raw(spark, folder), columns)
    return cleaning.standardize_admissions(cleaning.repair_admissions(deduped_df))


def admissions_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows and the nulls in the four critical columns."""
    critical_columns = ["name", "age", "medical_condition", "billing_amount"]
    counts_df = null_counts(_read_raw(spark, folder), critical_columns)
    return counts_df.toDF(
        "total_rows", "null_name", "null_age", "null_condition", "null_billing"
    )


def admissions_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """List the duplicate rows that cleaning will remove, numbered from 2 within each group."""
    return cast_column(list_duplicates(_read_raw(spark, folder)), "row_num", "int")


def admissions_out_of_range(
    spark: SparkSession,
    folder: str,
    rules: Mapping[str, ColumnBounds] = cleaning.RANGE_RULES,
) -> DataFrame:
    """Find admissions with an invalid age or negative billing, before repairs mask the sign."""
    return cleaning.out_of_range(_read_raw(spark, folder), rules)


def admissions_repair_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw names, dates and billing alongside proposed repairs; no table is modified."""
    return cleaning.preview_repairs(dedup_rows(_read_raw(spark, folder)))


def admissions_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated admissions with uppercase names and repaired billing amounts."""
    return cleaning.clean_admissions(_read_raw(spark, folder))


def admissions_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean admissions, standardized for reporting."""
    return cleaning.standardize_admissions(admissions_clean(spark, folder))


def admissions_date_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Find admissions whose discharge date precedes their admission date."""
    return cleaning.date_inversions(_read_raw(spark, folder))


def admissions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count admissions per year."""
    return reports.admissions_by_year(
        _read_standardized(spark, folder, "date_of_admission")
    )


def billing_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean billing amount per condition."""
    admissions = _read_standardized(
        spark, folder, "medical_condition", "billing_amount"
    )
    return reports.billing_by_condition(admissions)


def billing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of billing per condition."""
    admissions = _read_standardized(
        spark, folder, "medical_condition", "billing_amount"
    )
    return reports.billing_quantiles(admissions)


def abnormal_rate_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of abnormal test results per condition."""
    admissions = _read_standardized(spark, folder, "medical_condition", "test_results")
    return reports.abnormal_rate_by_condition(admissions)


def outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fractions of abnormal, normal and inconclusive test results."""
    return reports.outcome_rates(_read_standardized(spark, folder, "test_results"))


def patients_by_age_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Count admissions per age bracket."""
    return reports.patients_by_age_bracket(_read_standardized(spark, folder, "age"))


def admissions_by_type_and_age(spark: SparkSession, folder: str) -> DataFrame:
    """Count admissions by admission type and age bracket."""
    admissions = _read_standardized(spark, folder, "admission_type", "age")
    return reports.admissions_by_type_and_age(admissions)


def admissions_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count admissions by gender."""
    return reports.admissions_by_gender(_read_standardized(spark, folder, "gender"))


def insurer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each insurer's admission count and percentage of all admissions."""
    return reports.insurer_share(
        _read_standardized(spark, folder, "insurance_provider")
    )


def admission_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Break each condition down by admission type."""
    admissions = _read_standardized(
        spark, folder, "medical_condition", "admission_type"
    )
    return reports.admission_type_share(admissions)


def condition_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank conditions by patient count."""
    return reports.rank_conditions(
        _read_standardized(spark, folder, "medical_condition")
    )


def admission_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four dashboard KPIs."""
    return cards.admission_kpis(admissions_standardize(spark, folder))


def admission_kpis_sliced(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute the KPIs for each selection of conditions, admission types and insurers."""
    return cards.kpis_by_selection(admissions_standardize(spark, folder), selections)


def admissions_slicer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the KPI cube over the slicers, with each set to either one value or all values."""
    return cards.slicer_totals(admissions_standardize(spark, folder))


def abnormal_result_risk(
    spark: SparkSession, folder: str, held_out_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Train the abnormal-result risk model and score the held-out recent admissions."""
    return predict_abnormal_risk(admissions_standardize(spark, folder), held_out_from)
