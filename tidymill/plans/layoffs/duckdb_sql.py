"""DuckDB SQL equivalents of the layoffs queries, run against the raw table."""

from tidymill.functions.duckdb_sql import (
    filled,
    fold_case_and_accents,
    number_duplicates,
    union_all,
    parse_us_date,
)
from tidymill.plans.layoffs.cleaning import LAYOFFS_SCHEMA

LAYOFFS_STAGE_NUMBERED = number_duplicates("layoffs", LAYOFFS_SCHEMA)

LAYOFFS_DISTINCT_VALUES = union_all(
    f"""SELECT '{name}' AS column_name, min({name}) AS value, count(DISTINCT {name}) AS spellings,
        count(*) AS row_count
    FROM layoffs GROUP BY {fold_case_and_accents(name)}"""
    for name in ("location", "industry", "country")
)

LAYOFFS_CLEAN = f"""
SELECT * EXCLUDE (row_num) REPLACE (
    trim(company, ' ') AS company,
    CASE {fold_case_and_accents("trim(company, ' ')")}
        WHEN 'lodgequil' THEN 'Travel'
        WHEN 'motravund' THEN 'Transportation'
        WHEN 'vapelorn' THEN 'Consumer'
        ELSE if({fold_case_and_accents("industry")} LIKE 'crypto%', 'Crypto', industry) END AS industry,
    {parse_us_date("date")} AS date,
    if({fold_case_and_accents("country")} LIKE 'united states%', 'United States', country) AS country
)
FROM ({LAYOFFS_STAGE_NUMBERED}) WHERE row_num = 1
"""

LAYOFFS_COMPANY_LOOKUP = f"""
SELECT * FROM ({LAYOFFS_CLEAN}) WHERE {fold_case_and_accents("company")} IN ('lodgequil', 'motravund', 'vapelorn')
"""

LAYOFFS_PREFIX_SEARCH = f"SELECT * FROM ({LAYOFFS_CLEAN}) WHERE {fold_case_and_accents('company')} LIKE 'zindrel%'"

LAYOFFS_MISSING_INDUSTRY = (
    f"SELECT * FROM ({LAYOFFS_CLEAN}) WHERE coalesce(industry, '') = ''"
)

LAYOFFS_INDUSTRY_BACKFILL = f"""
WITH records AS ({LAYOFFS_CLEAN}),
votes AS (
    SELECT {fold_case_and_accents("company")} AS donor, min(industry) AS donated, count(*) AS donors
    FROM records WHERE company <> '' AND {filled("industry")} <> ''
    GROUP BY 1, {fold_case_and_accents("industry")}
),
winners AS (SELECT DISTINCT ON (donor) donor, donated FROM votes ORDER BY donors DESC, donated)
SELECT records.* REPLACE (coalesce(donated, industry) AS industry),
    donated IS NOT NULL AS industry_filled
FROM records LEFT JOIN winners ON donor = if(coalesce(industry, '') = '', {fold_case_and_accents("company")}, NULL)
"""

COMPANY_NAME_CLUSTERS = f"""
WITH RECURSIVE spellings AS (
    SELECT {fold_case_and_accents(filled("company"))} AS name, count(*) AS mentions
    FROM layoffs GROUP BY 1 HAVING name <> ''
),
links AS (
    SELECT a.name AS one, b.name AS other
    FROM spellings a JOIN spellings b ON length(b.name) - length(a.name) BETWEEN -1 AND 1
    WHERE least(length(a.name), length(b.name)) >= 6 AND levenshtein(a.name, b.name) = 1
),
reached(origin, name) AS (
    SELECT name, name FROM spellings
    UNION
    SELECT origin, other FROM reached JOIN links ON one = name
)
SELECT origin AS name, max(mentions) FILTER (origin = spellings.name) AS mentions,
    first(spellings.name ORDER BY spellings.mentions DESC, spellings.name) AS canonical_name,
    count(*) AS cluster_size
FROM reached JOIN spellings USING (name) GROUP BY origin
"""
