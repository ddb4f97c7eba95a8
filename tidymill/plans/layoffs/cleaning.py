"""Cleaning transforms for the raw layoffs table. All matching is case- and accent-insensitive."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_date_format
from tidymill.functions.text import trim_spaces
from tidymill.operators.columns import with_columns_no_pushdown, apply_column_transforms
from tidymill.operators.dedup import dedup_rows, number_duplicates
from tidymill.operators.filters import find_missing
from tidymill.operators.repairs import (
    impute_with_group_mode,
    canonicalize_prefix,
    override_by_key,
)
from tidymill.sources.storage import materialize
from tidymill.sources.tables import (
    Table,
    clone_table,
    load_typed_table,
    require_outputs_differ_from_source,
)

LAYOFFS_SCHEMA = (
    "company string, location string, industry string, total_laid_off int, "
    "percentage_laid_off string, date string, stage string, country string, "
    "funds_raised_millions int"
)

# For each column, maps a prefix to the canonical value that replaces its variants.
PREFIX_RULES = {
    "industry": {"crypto": "Crypto"},
    "country": {"United States": "United States"},
}


def clean_layoffs(
    raw: DataFrame,
    prefix_rules: Mapping[str, Mapping[str, str]] = PREFIX_RULES,
    company_industries: Mapping[str, str] | DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, trim company names, parse dates, canonicalize labels and override industries.

    Deduplication runs first, so records that differ only in company name padding are both kept.
    """
    df = apply_column_transforms(
        dedup_rows(raw), {"company": trim_spaces, "date": parse_date_format}
    )
    for column, rules in prefix_rules.items():
        df = canonicalize_prefix(df, column, rules)
    if company_industries is None:
        return df
    return override_by_key(df, "company", "industry", company_industries)


def search_layoffs(
    raw: DataFrame,
    column: str,
    filter_fn: Callable[..., DataFrame],
    *terms: str,
    clean: Callable[[DataFrame], DataFrame] = clean_layoffs,
) -> DataFrame:
    """Search a column of the cleaned records with a case- and accent-insensitive filter.

    Duplicates share the same company, so company filters are pushed down before cleaning.
    """
    if column == "company":
        trimmed_df = raw.withColumn("_trimmed", trim_spaces(F.col("company")))
        return clean(filter_fn(trimmed_df, "_trimmed", *terms).drop("_trimmed"))
    return filter_fn(clean(raw), column, *terms)


def find_missing_industry(
    raw: DataFrame, clean: Callable[[DataFrame], DataFrame] = clean_layoffs
) -> DataFrame:
    """Return cleaned records with no industry. Pre-filtering is safe: cleaning never clears one."""
    cleaned_df = with_columns_no_pushdown(
        clean(find_missing(raw, "industry")), {"industry": F.col("industry")}
    )
    return find_missing(cleaned_df, "industry")


def backfill_industries(clean: DataFrame) -> DataFrame:
    """Impute missing industries with the company's mode and flag them in ``industry_filled``."""
    return impute_with_group_mode(materialize(clean, "layoffs"), "company", "industry")


def stage_with_row_numbers(source: Table, staging: Table) -> DataFrame:
    """Copy the raw table to ``staging``, then to ``<staging>_numbered`` with ``row_num`` added.

    Returns the numbered table, where ``row_num > 1`` marks the duplicates that cleaning drops. A
    rerun overwrites both tables.
    """
    numbered_table = staging.sibling("_numbered")
    require_outputs_differ_from_source(source, staging, numbered_table)
    numbered_df = number_duplicates(clone_table(source, staging))
    return load_typed_table(
        numbered_df, numbered_table, f"{LAYOFFS_SCHEMA}, row_num int"
    )
