"""Dashboard reports computed from standardized admissions.

The grain is one row per admission, so a patient admitted twice counts twice. Null and ``''`` each
form their own group. To filter any report, pass its input through ``apply_slicers`` first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_mean
from tidymill.functions.numbers import percent_half_up, round_half_even
from tidymill.operators.ordering import sort_by_keys, rank_by_count
from tidymill.operators.shares import count_by, percent_by_group, percent_within_parent
from tidymill.operators.sketches import quantiles_by
from tidymill.plans.admissions.cards import ABNORMAL

OUTCOMES = (ABNORMAL, "Normal", "Inconclusive")


def admissions_by_year(admissions: DataFrame) -> DataFrame:
    """Count admissions per year, in ascending year order with null dates first."""
    year = F.year("date_of_admission").alias("admission_year")
    return sort_by_keys(
        count_by(admissions, year, name="total_admissions"), "admission_year"
    )


def billing_by_condition(admissions: DataFrame) -> DataFrame:
    """Return mean billing (rounded to cents) and patient count per condition, highest mean first."""
    means_df = admissions.groupBy("medical_condition").agg(
        round_half_even(exact_mean(F.col("billing_amount"))).alias("avg_billing"),
        F.count("*").alias("total_patients"),
    )
    return sort_by_keys(means_df, "-avg_billing", "medical_condition")


def billing_quantiles(admissions: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of billing per condition."""
    quantiles_df = quantiles_by(
        admissions, "medical_condition", "billing_amount", (25, 50, 75, 99)
    )
    return quantiles_df.withColumnRenamed("value_count", "billed_rows")


def abnormal_rate_by_condition(admissions: DataFrame) -> DataFrame:
    """Return the percentage of abnormal test results per condition, highest first."""
    patient_count = F.count("*")
    abnormal_count = F.count_if(F.col("test_results") == ABNORMAL)
    rates_df = admissions.groupBy("medical_condition").agg(
        patient_count.alias("total_patients"),
        abnormal_count.alias("abnormal_count"),
        percent_half_up(abnormal_count, patient_count).alias("abnormal_rate_pct"),
    )
    return sort_by_keys(rates_df, "-abnormal_rate_pct", "medical_condition")


def outcome_rates(admissions: DataFrame) -> DataFrame:
    """Return one row with each test outcome as a fraction of all admissions."""
    counts = {
        f"{outcome.lower()}_rate": F.count_if(F.col("test_results") == outcome)
        for outcome in OUTCOMES
    }
    return admissions.agg(
        *[F.try_divide(n, F.count("*")).alias(name) for name, n in counts.items()]
    )


def patients_by_age_bracket(admissions: DataFrame) -> DataFrame:
    """Count admissions per age bracket."""
    return sort_by_keys(
        count_by(admissions, "age_bracket", name="total_patients"), "age_bracket"
    )


def admissions_by_type_and_age(admissions: DataFrame) -> DataFrame:
    """Count admissions per admission type and age bracket."""
    return count_by(
        admissions, "admission_type", "age_bracket", name="total_admissions"
    )


def admissions_by_gender(admissions: DataFrame) -> DataFrame:
    """Count admissions per gender."""
    return count_by(admissions, "gender", name="total_admissions")


def insurer_share(admissions: DataFrame) -> DataFrame:
    """Return each insurer's admission count and percentage of all admissions, largest first."""
    shares_df = percent_by_group(
        admissions, "insurance_provider", "total_patients", "share_pct"
    )
    return sort_by_keys(shares_df, "-total_patients", "insurance_provider")


def admission_type_share(admissions: DataFrame) -> DataFrame:
    """Break each condition down by admission type, with percentages within the condition."""
    keys = ("medical_condition", "admission_type")
    return sort_by_keys(
        percent_within_parent(admissions, *keys, "total", "pct_within_condition"), *keys
    )


def rank_conditions(admissions: DataFrame) -> DataFrame:
    """Rank conditions by patient count."""
    counts_df = count_by(admissions, "medical_condition", name="total_patients")
    ranked_df = rank_by_count(counts_df, "total_patients", "condition_rank")
    return sort_by_keys(ranked_df, "condition_rank", "medical_condition")
