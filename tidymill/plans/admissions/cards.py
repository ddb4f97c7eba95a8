"""The four dashboard KPIs: admissions, mean billing, mean length of stay and abnormal test rate.

KPIs are derived from additive measures (sums and counts), which unlike means can be re-aggregated.
One aggregate can therefore serve every slicer combination, and a stream can update it incrementally.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum, sum_or_zero
from tidymill.functions.folding import fold_text
from tidymill.operators.filters import Selection, matches_selection
from tidymill.operators.profile import aggregate_to_rows

ABNORMAL = "Abnormal"
# Maps each dashboard slicer column to the flag that marks it as unfiltered.
SLICERS = {
    "medical_condition": "all_conditions",
    "admission_type": "all_types",
    "insurance_provider": "all_insurers",
}
_ADDITIVE_MEASURES = (
    "admissions",
    "billed",
    "billing",
    "stays",
    "stay_days",
    "abnormal",
)


def aggregate_measures(
    admissions: DataFrame, *keys: str, weight: Column | int = 1
) -> DataFrame:
    """Aggregate standardized admissions per group. A ``weight`` of -1 retracts a row."""
    billing = F.col("billing_amount")
    days = F.col("admission_days")
    weight = F.lit(weight)
    measures = {
        "admissions": weight,
        "billed": F.when(billing.isNotNull(), weight),
        "billing": billing * weight,
        "stays": F.when(days.isNotNull(), weight),
        "stay_days": days * weight,
        "abnormal": F.when(F.col("test_results") == ABNORMAL, weight),
    }
    return merge_aggregates(admissions.withColumns(measures), *keys)


def _sum_measures(predicate: Column | None = None) -> dict[str, Column]:
    def sum_measure(name: str) -> Column:
        value = F.col(name) if predicate is None else F.when(predicate, F.col(name))
        return exact_sum(value) if name == "billing" else sum_or_zero(value)

    return {name: sum_measure(name).alias(name) for name in _ADDITIVE_MEASURES}


def merge_aggregates(measures_df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by summing their measures per group."""
    return measures_df.groupBy(*keys).agg(*_sum_measures().values())


def derive_kpis(measures_df: DataFrame) -> DataFrame:
    """Replace the additive measures with the four unrounded KPIs. A mean of no values is null."""
    kpis = {
        "total_admissions": F.col("admissions"),
        "avg_billing": F.try_divide("billing", "billed"),
        "avg_admission_days": F.try_divide("stay_days", "stays"),
        "abnormal_rate": F.try_divide("abnormal", "admissions"),
    }
    return measures_df.withColumns(kpis).drop(*_ADDITIVE_MEASURES)


def admission_kpis(admissions: DataFrame) -> DataFrame:
    """Return exactly one row with the KPIs over all standardized admissions."""
    return derive_kpis(aggregate_measures(admissions))


def kpis_by_selection(
    admissions: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the KPIs for each named selection in one pass, including those that match no rows."""
    slicer_columns = sorted(
        {name for selection in selections.values() for name in selection}
    )
    match_flags = F.array(*map(matches_selection, selections.values()))
    measures_df = aggregate_measures(admissions, *slicer_columns).withColumn(
        "passes", match_flags
    )
    rows = [
        {"selection": name} | _sum_measures(F.col("passes")[index])
        for index, name in enumerate(selections)
    ]
    return derive_kpis(aggregate_to_rows(measures_df, rows))


def slicer_totals(admissions: DataFrame) -> DataFrame:
    """Compute the KPI cube over the slicers, with each set to either one value or all values.

    An unfiltered slicer is null with its flag set, which distinguishes it from a real null. Insurers
    that differ only in case or accents are merged under their smallest spelling. This merge and the
    cube both run on pre-aggregated measures, so the admissions are aggregated once, not eight times.
    """
    insurer = F.col("insurance_provider")
    canonical_name = F.min(insurer).over(Window.partitionBy(fold_text(insurer)))
    measures_df = aggregate_measures(admissions, *SLICERS).withColumn(
        "insurance_provider", canonical_name
    )
    flags = [(F.grouping(name) == 1).alias(flag) for name, flag in SLICERS.items()]
    return derive_kpis(
        measures_df.cube(*SLICERS).agg(*flags, *_sum_measures().values())
    )
