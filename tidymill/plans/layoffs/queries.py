"""Queries over the raw ``layoffs`` table in a dataset folder.

:mod:`tidymill.plans.layoffs.jobs` runs the same cleaning from a source table to a target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators.filters import filter_equals_ci, filter_prefix_ci
from tidymill.operators.profile import list_distinct_values
from tidymill.operators.spelling import cluster_spellings
from tidymill.plans.layoffs import cleaning
from tidymill.sources.tables import open_dataset_table, read_dataset, scratch_table

# Known industries by company; these override the source values.
COMPANY_INDUSTRIES = {
    "Lodgequil": "Travel",
    "Motravund": "Transportation",
    "Vapelorn": "Consumer",
}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "layoffs")


def _clean(raw: DataFrame) -> DataFrame:
    return cleaning.clean_layoffs(raw, company_industries=COMPANY_INDUSTRIES)


def layoffs_stage_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw layoffs in scratch space and return them with duplicate rows numbered."""
    source = open_dataset_table(spark, folder, "layoffs")
    return cleaning.stage_with_row_numbers(source, scratch_table(spark, "layoffs"))


def layoffs_distinct_values(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("location", "industry", "country"),
) -> DataFrame:
    """List the distinct raw values of categorical columns to find variants to canonicalize."""
    return list_distinct_values(_raw(spark, folder), columns)


def layoffs_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated layoffs with canonical labels and parsed dates."""
    return _clean(_raw(spark, folder))


def layoffs_company_lookup(
    spark: SparkSession,
    folder: str,
    column: str = "company",
    values: Sequence[str] = ("lodgequil", "MOTRAVUND", "Vapelörn"),
) -> DataFrame:
    """Return the cleaned records for the given companies, ignoring case and accents."""
    raw_df = _raw(spark, folder)
    return cleaning.search_layoffs(
        raw_df, column, filter_equals_ci, *values, clean=_clean
    )


def layoffs_prefix_search(
    spark: SparkSession, folder: str, column: str = "company", prefix: str = "zindrél"
) -> DataFrame:
    """Return the cleaned records whose ``column`` starts with ``prefix``."""
    raw_df = _raw(spark, folder)
    return cleaning.search_layoffs(
        raw_df, column, filter_prefix_ci, prefix, clean=_clean
    )


def layoffs_missing_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose industry is still missing after cleaning."""
    return cleaning.find_missing_industry(_raw(spark, folder), _clean)


def layoffs_industry_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing industries from the same company's other records."""
    return cleaning.backfill_industries(layoffs_clean(spark, folder))


def company_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster company names by fuzzy matching and propose a canonical name for each cluster."""
    return cluster_spellings(_raw(spark, folder), "company")
