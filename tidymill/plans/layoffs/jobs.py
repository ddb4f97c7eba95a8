"""Entry points for the layoffs tables. Tables are given as catalog names or Parquet folders."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidymill.operators.filters import filter_equals_ci, filter_prefix_ci, find_missing
from tidymill.operators.spelling import cluster_spellings
from tidymill.plans.layoffs.cleaning import (
    PREFIX_RULES,
    backfill_industries,
    clean_layoffs,
    stage_with_row_numbers,
)
from tidymill.sources.csv_files import write_csv
from tidymill.sources.tables import (
    clone_table,
    open_table,
    require_outputs_differ_from_source,
)


def stage_layoffs_table(spark: SparkSession, source: str, staging: str) -> dict:
    """Copy raw layoffs into staging tables and number duplicate rows for inspection."""
    numbered_df = stage_with_row_numbers(
        open_table(spark, source), open_table(spark, staging)
    )
    duplicate_count = F.count_if(F.col("row_num") > 1).alias("surplus_copies")
    return numbered_df.agg(F.count("*").alias("rows"), duplicate_count).first().asDict()


def clean_layoffs_table(
    spark: SparkSession,
    source: str,
    target: str,
    prefix_rules: dict = PREFIX_RULES,
    company_industries: dict | None = None,
    backfill: bool = False,
) -> dict:
    """Build the cleaned layoffs table without modifying the raw table.

    The raw table is first copied to ``<target>_staging``; a rerun overwrites staging and target.
    With ``backfill``, missing industries are imputed from the same company's other records.
    """
    source_table = open_table(spark, source)
    target_table = open_table(spark, target)
    staging_table = target_table.sibling("_staging")
    require_outputs_differ_from_source(source_table, staging_table, target_table)
    staged_df = clone_table(source_table, staging_table)
    cleaned_df = clean_layoffs(staged_df, prefix_rules, company_industries)
    target_table.replace(backfill_industries(cleaned_df) if backfill else cleaned_df)
    return {"raw_rows": staged_df.count(), "clean_rows": target_table.read().count()}


def search_layoffs_table(
    spark: SparkSession,
    table: str,
    output_path: str,
    column: str = "company",
    equals: tuple[str, ...] = (),
    prefix: str | None = None,
    missing: bool = False,
) -> dict:
    """Filter ``column`` by equality, prefix or missing value and write the matching rows to CSV.

    Matching is case- and accent-insensitive.
    """
    df = open_table(spark, table).read()
    if equals:
        df = filter_equals_ci(df, column, *equals)
    if prefix is not None:
        df = filter_prefix_ci(df, column, prefix)
    if missing:
        df = find_missing(df, column)
    return {"rows": write_csv(df, output_path)}


def cluster_company_names(spark: SparkSession, table: str, output_path: str) -> dict:
    """Write each company name variant and its proposed canonical name to CSV."""
    clusters_df = cluster_spellings(open_table(spark, table).read(), "company")
    return {"names": write_csv(clusters_df, output_path)}
