"""DuckDB SQL reference implementations of the admissions queries over the raw table."""

from tidymill.functions.duckdb_sql import (
    fold_case_and_accents,
    initcap,
    money_sum,
    number_duplicates,
    percent,
    rounded,
    parse_us_date,
)
from tidymill.plans.admissions.cleaning import ADMISSIONS_SCHEMA

_NUMBERED = number_duplicates("admissions", ADMISSIONS_SCHEMA)
_DEDUPLICATED = f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED}) WHERE row_num = 1"

ADMISSIONS_NULL_COUNTS = """
SELECT count(*) AS total_rows, count(*) - count(name) AS null_name,
    count(*) - count(age) AS null_age, count(*) - count(medical_condition) AS null_condition,
    count(*) - count(billing_amount) AS null_billing
FROM admissions
"""

ADMISSIONS_DUPLICATES = f"SELECT * FROM ({_NUMBERED}) WHERE row_num > 1"

ADMISSIONS_OUT_OF_RANGE = f"""
SELECT *, coalesce(age NOT BETWEEN 0 AND 120, false) AS bad_age,
    coalesce(billing_amount < 0, false) AS bad_billing
FROM ({_DEDUPLICATED}) WHERE bad_age OR bad_billing
"""

ADMISSIONS_REPAIR_PREVIEW = f"""
SELECT name, upper(name[1]) || name[2:] AS name_capitalized,
    date_of_admission, {parse_us_date("date_of_admission")} AS admitted_on,
    discharge_date, {parse_us_date("discharge_date")} AS discharged_on,
    billing_amount, {rounded("billing_amount")} AS billing_rounded,
    abs({rounded("billing_amount")}) AS billing_repaired
FROM ({_DEDUPLICATED})
"""

ADMISSIONS_CLEAN = f"""
SELECT * REPLACE (upper(name) AS name, abs({rounded("billing_amount")}) AS billing_amount)
FROM ({_DEDUPLICATED})
"""

ADMISSIONS_STANDARDIZE = f"""
SELECT *, (discharge_date - date_of_admission)::INT AS admission_days,
    CASE WHEN age BETWEEN 1 AND 20 THEN '1-20'
        WHEN age BETWEEN 21 AND 80 THEN ((age - 1) // 10) || '1-' || ((age + 9) // 10) || '0'
        ELSE '80+' END AS age_bracket
FROM (
    SELECT * REPLACE (
        {initcap("gender")} AS gender, {initcap("medical_condition")} AS medical_condition,
        {initcap("admission_type")} AS admission_type, {initcap("test_results")} AS test_results,
        {parse_us_date("date_of_admission")} AS date_of_admission,
        {parse_us_date("discharge_date")} AS discharge_date
    )
    FROM ({ADMISSIONS_CLEAN})
)
"""

_STANDARDIZED = f"({ADMISSIONS_STANDARDIZE})"
_ABNORMAL_COUNT = "count(*) FILTER (test_results = 'Abnormal')"
KPI_AGGREGATES = f"""count(*) AS total_admissions, avg(billing_amount) AS avg_billing,
    avg(admission_days) AS avg_admission_days, {_ABNORMAL_COUNT} / nullif(count(*), 0) AS abnormal_rate"""

ADMISSIONS_DATE_INVERSIONS = f"SELECT * FROM {_STANDARDIZED} WHERE admission_days < 0"

ADMISSIONS_BY_YEAR = f"""
SELECT year(date_of_admission)::INT AS admission_year, count(*) AS total_admissions
FROM {_STANDARDIZED} GROUP BY 1
"""

BILLING_BY_CONDITION = f"""
SELECT medical_condition,
    {rounded(money_sum("billing_amount") + " / nullif(count(billing_amount), 0)")} AS avg_billing,
    count(*) AS total_patients
FROM {_STANDARDIZED} GROUP BY 1
"""

ABNORMAL_RATE_BY_CONDITION = f"""
SELECT medical_condition, count(*) AS total_patients, {_ABNORMAL_COUNT} AS abnormal_count,
    {percent(_ABNORMAL_COUNT, "count(*)")} AS abnormal_rate_pct
FROM {_STANDARDIZED} GROUP BY 1
"""

OUTCOME_RATES = f"""
SELECT {_ABNORMAL_COUNT} / nullif(count(*), 0) AS abnormal_rate,
    count(*) FILTER (test_results = 'Normal') / nullif(count(*), 0) AS normal_rate,
    count(*) FILTER (test_results = 'Inconclusive') / nullif(count(*), 0) AS inconclusive_rate
FROM {_STANDARDIZED}
"""

PATIENTS_BY_AGE_BRACKET = (
    f"SELECT age_bracket, count(*) AS total_patients FROM {_STANDARDIZED} GROUP BY 1"
)

ADMISSIONS_BY_TYPE_AND_AGE = f"""
SELECT admission_type, age_bracket, count(*) AS total_admissions FROM {_STANDARDIZED} GROUP BY 1, 2
"""

ADMISSIONS_BY_GENDER = (
    f"SELECT gender, count(*) AS total_admissions FROM {_STANDARDIZED} GROUP BY 1"
)

INSURER_SHARE = f"""
SELECT min(insurer) AS insurance_provider, count(*) AS total_patients,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS share_pct
FROM (SELECT insurance_provider AS insurer FROM {_STANDARDIZED}) GROUP BY {fold_case_and_accents("insurer")}
"""

ADMISSION_TYPE_SHARE = f"""
SELECT medical_condition, admission_type, count(*) AS total,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY medical_condition)")}
        AS pct_within_condition
FROM {_STANDARDIZED} GROUP BY 1, 2
"""

CONDITION_RANKING = f"""
SELECT medical_condition, count(*) AS total_patients,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS condition_rank
FROM {_STANDARDIZED} GROUP BY 1
"""

ADMISSION_KPIS = f"SELECT {KPI_AGGREGATES} FROM {_STANDARDIZED}"

ADMISSION_KPIS_SLICED = f"""
WITH standardized AS {_STANDARDIZED}
SELECT 'acute' AS selection, {KPI_AGGREGATES} FROM standardized
WHERE {fold_case_and_accents("admission_type")} IN ('emergency', 'urgent')
UNION ALL
SELECT 'focus', {KPI_AGGREGATES} FROM standardized
WHERE {fold_case_and_accents("medical_condition")} IN ('heart failure', 'anemia')
    AND {fold_case_and_accents("admission_type")} = 'elective'
    AND {fold_case_and_accents("insurance_provider")} IN ('medivarn', 'zandorcare')
UNION ALL
SELECT 'unlisted', {KPI_AGGREGATES} FROM standardized WHERE {fold_case_and_accents("medical_condition")} = 'unlisted'
"""

ADMISSIONS_SLICER_TOTALS = f"""
SELECT medical_condition, admission_type, insurer AS insurance_provider,
    grouping(medical_condition) = 1 AS all_conditions, grouping(admission_type) = 1 AS all_types,
    grouping(insurer) = 1 AS all_insurers, {KPI_AGGREGATES}
FROM (
    SELECT *, min(insurance_provider) OVER (PARTITION BY {fold_case_and_accents("insurance_provider")}) AS insurer
    FROM {_STANDARDIZED}
)
GROUP BY CUBE (medical_condition, admission_type, insurer) HAVING count(*) > 0
"""
