"""Entry points for the admissions jobs. Tables are given as catalog names or Parquet folders."""

from datetime import date

from pyspark.sql import SparkSession

from tidymill.operators.dedup import dedup_rows, list_duplicates
from tidymill.operators.filters import ColumnBounds, apply_slicers
from tidymill.operators.profile import null_counts
from tidymill.plans.admissions import cards, cleaning, reports
from tidymill.plans.admissions.risk import predict_abnormal_risk, compute_auc
from tidymill.sources.csv_files import write_csv, write_reports
from tidymill.sources.tables import (
    load_typed_table,
    open_table,
    require_outputs_differ_from_source,
)

DASHBOARD_REPORTS = {
    "kpis": cards.admission_kpis,
    "slicer_totals": cards.slicer_totals,
    "outcome_rates": reports.outcome_rates,
    "admissions_by_year": reports.admissions_by_year,
    "admissions_by_gender": reports.admissions_by_gender,
    "admissions_by_type_and_age": reports.admissions_by_type_and_age,
    "patients_by_age_bracket": reports.patients_by_age_bracket,
    "billing_by_condition": reports.billing_by_condition,
    "billing_quantiles": reports.billing_quantiles,
    "abnormal_rate_by_condition": reports.abnormal_rate_by_condition,
    "admission_type_share": reports.admission_type_share,
    "insurer_share": reports.insurer_share,
    "condition_ranking": reports.rank_conditions,
}


def check_admissions_table(
    spark: SparkSession,
    source: str,
    output_folder: str,
    max_age: int = cleaning.VALID_AGE_RANGE.high,
) -> dict:
    """Write data quality reports and a repair preview for the raw table; no table is modified."""
    raw_df = open_table(spark, source).read()
    rules = cleaning.RANGE_RULES | {"bad_age": ColumnBounds("age", low=0, high=max_age)}
    report_dfs = {
        "null_counts": null_counts(raw_df),
        "duplicates": list_duplicates(raw_df),
        "out_of_range": cleaning.out_of_range(raw_df, rules),
        "date_inversions": cleaning.date_inversions(raw_df),
        "repair_preview": cleaning.preview_repairs(dedup_rows(raw_df)),
    }
    return write_reports(spark, report_dfs, output_folder)


def clean_admissions_table(spark: SparkSession, source: str, target: str) -> dict:
    """Build the clean admissions table from the raw table, which is left unchanged.

    The raw rows are first loaded into ``<target>_staging`` with the declared schema. A rerun
    overwrites both the staging and target tables.
    """
    raw_table = open_table(spark, source)
    clean_table = open_table(spark, target)
    staging_table = clean_table.sibling("_staging")
    require_outputs_differ_from_source(raw_table, staging_table, clean_table)
    staged_df = load_typed_table(
        raw_table.read(), staging_table, cleaning.ADMISSIONS_SCHEMA
    )
    clean_table.replace(cleaning.clean_admissions(staged_df))
    return {"raw_rows": staged_df.count(), "clean_rows": clean_table.read().count()}


def standardize_admissions_table(spark: SparkSession, source: str, target: str) -> dict:
    """Build the standardized reporting table from the clean table, overwriting it on a rerun."""
    clean_table = open_table(spark, source)
    standardized_table = open_table(spark, target)
    require_outputs_differ_from_source(clean_table, standardized_table)
    standardized_table.replace(cleaning.standardize_admissions(clean_table.read()))
    return {"rows": standardized_table.read().count()}


def write_admissions_dashboard(
    spark: SparkSession,
    table: str,
    output_folder: str,
    conditions: tuple[str, ...] = (),
    admission_types: tuple[str, ...] = (),
    insurers: tuple[str, ...] = (),
) -> dict:
    """Write all dashboard reports from the standardized table as CSV, with optional slicer filters."""
    selection = dict(zip(cards.SLICERS, (conditions, admission_types, insurers)))
    admissions = apply_slicers(open_table(spark, table).read(), selection)
    report_dfs = {
        name: build_report(admissions)
        for name, build_report in DASHBOARD_REPORTS.items()
    }
    return write_reports(spark, report_dfs, output_folder)


def score_abnormal_risk(
    spark: SparkSession, table: str, output_path: str, held_out_from: date
) -> dict:
    """Write the predicted risk of each held-out profile and return the profile count and AUC."""
    predictions_df = predict_abnormal_risk(
        open_table(spark, table).read(), held_out_from
    )
    return {"profiles": write_csv(predictions_df, output_path)} | compute_auc(
        predictions_df
    ).first().asDict()
