"""DuckDB SQL equivalents of the ledger queries, run against the raw tables."""

from tidymill.functions.duckdb_sql import (
    filled,
    money_sum,
    month_first,
    number,
    rounded,
    strip,
    title,
    union_all,
)
from tidymill.plans.ledger.cleaning import FILE_COLUMNS, MISSING_MARKERS

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_TEXT_COLUMNS = [
    name
    for name in FILE_COLUMNS
    if name not in ("transaction_date", "amount", "balance")
]
_RUN_TIME = "TIMESTAMP '2026-01-15 06:00:00' AS run_timestamp"
EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)


def _parse_money(expr: str) -> str:
    return rounded(number(f"translate({expr}, '(),$', '-')"))


def _has_key(relation: str, outer_alias: str) -> str:
    return f"EXISTS (FROM {relation} AS other WHERE other.num IS NOT DISTINCT FROM {outer_alias}.num)"


def select_with_batch_metadata(query: str, window_spec: str = "") -> str:
    """Build a SELECT that adds load metadata to ``query``; ``window_spec`` defines each batch."""
    date_range = f"min(transaction_date) OVER ({window_spec}) || ' to ' || max(transaction_date) OVER ({window_spec})"
    return f"SELECT * REPLACE ({EMPTY_AS_NULL}), {date_range} AS export_date, {_RUN_TIME} FROM ({query})"


_MARKERS_AS_NULL = ", ".join(
    f"if({name} IN ({_MARKERS}), NULL, {name}) AS {name}" for name in FILE_COLUMNS
)
LEDGER_READ_NULL_TOKENS = (
    f"SELECT line_id, export_no, {_MARKERS_AS_NULL} FROM ledger_exports"
)

LEDGER_PRECLEAN = f"""
SELECT * EXCLUDE (own, carried) REPLACE (carried AS category),
    own IS NULL AND carried IS NOT NULL AS category_filled
FROM (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY export_no ORDER BY line_id) AS carried
    FROM (SELECT *, if({filled("category")} = '', NULL, category) AS own
          FROM ({LEDGER_READ_NULL_TOKENS}))
    WHERE replace(lower({filled("transaction_date")}), ' ', '_') <> 'transaction_date'
        OR replace(lower({filled("transaction_type")}), ' ', '_') <> 'transaction_type'
)
"""

PARSED_LINES = f"""
SELECT line_id, export_no, nullif({title("category")}, '') AS category,
    {month_first("transaction_date")} AS transaction_date,
    nullif({title("transaction_type")}, '') AS transaction_type, num, {title("name")} AS name,
    upper({strip("territory")}) AS territory, {title("class_full_name")} AS class_full_name,
    nullif({strip("memo_description")}, '') AS memo_description,
    nullif({strip("item_split_account")}, '') AS item_split_account,
    {_parse_money("amount")} AS amount, {_parse_money("balance")} AS balance
FROM ({LEDGER_READ_NULL_TOKENS})
"""

LEDGER_CLEAN = f"""
SELECT * FROM ({PARSED_LINES})
WHERE category IS NOT NULL AND (transaction_date IS NOT NULL OR transaction_type IS NOT NULL)
"""

_REST_OF_ACCOUNT = "regexp_extract(item_split_account, '(?s):(.*)', 1)"
ACCOUNT_LEVELS = f"""nullif({strip("split_part(item_split_account, ':', 1)")}, '') AS acct_level1,
    nullif({strip(_REST_OF_ACCOUNT)}, '') AS acct_level2"""
LEDGER_CLEAN_DEDUP_SPLIT = f"""
SELECT * EXCLUDE (amount, balance), {ACCOUNT_LEVELS}, amount, balance
FROM ({LEDGER_CLEAN})
QUALIFY num IS NULL OR line_id = min(line_id) OVER (PARTITION BY export_no, num)
"""

_NULL_COUNTS = union_all(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM lines"
    for name in FILE_COLUMNS
)
LEDGER_NULL_AUDIT = f"""
WITH lines AS ({LEDGER_CLEAN})
SELECT *, (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS position
FROM ({_NULL_COUNTS}) WHERE null_count > 0
"""

LEDGER_SUMMARY = f"""
SELECT (SELECT count(*) FROM ledger_exports) AS rows_loaded,
    (SELECT count(*) - count(transaction_date) FROM ({PARSED_LINES})) AS unparsed_dates,
    (SELECT count(*) FROM ledger_exports) - count(*) AS rows_dropped, count(*) AS rows_kept,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    {money_sum("amount")} AS total_amount, count(DISTINCT category) AS unique_categories,
    count(DISTINCT item_split_account) AS unique_accounts,
    count(DISTINCT territory) AS unique_territories
FROM ({LEDGER_CLEAN})
"""

LEDGER_ACCOUNT_ROLLUP = f"""
SELECT export_no, array_to_string(levels[:depth], ':') AS account, depth::INT AS depth,
    count(*) AS line_count, {money_sum("amount")} AS total_amount,
    {money_sum("if(depth = len(levels), amount, NULL)")} AS own_amount
FROM (
    SELECT *, generate_subscripts(levels, 1) AS depth
    FROM (
        SELECT export_no, amount, list_filter(
            list_transform(string_split(item_split_account, ':'), lambda part: {strip("part")}),
            lambda part: part <> '') AS levels
        FROM ({LEDGER_CLEAN})
    )
)
GROUP BY 1, 2, 3
"""

LEDGER_BALANCE_BREAKS = f"""
SELECT *, (balance::DECIMAL(30, 2) - previous_balance::DECIMAL(30, 2)
    - amount::DECIMAL(30, 2))::DOUBLE AS difference
FROM (
    SELECT line_id, export_no, category, num,
        lag(balance) OVER (PARTITION BY export_no, category ORDER BY line_id) AS previous_balance,
        amount, balance
    FROM ({LEDGER_CLEAN})
)
WHERE difference <> 0 AND balance <> amount
"""

LEDGER_RESENT_KEYS = (
    f"SELECT num FROM ledger_target INTERSECT SELECT num FROM ({LEDGER_CLEAN})"
)

LEDGER_ROWS_TO_UPDATE = f"""
SELECT * FROM ({LEDGER_CLEAN}) AS line WHERE {_has_key("ledger_target", "line")}
"""

LEDGER_ROWS_TO_INSERT = f"""
SELECT * FROM ({LEDGER_CLEAN}) AS line WHERE NOT {_has_key("ledger_target", "line")}
"""

LEDGER_ROWS_TO_KEEP = f"""
SELECT * FROM ledger_target WHERE NOT {_has_key(f"({LEDGER_CLEAN})", "ledger_target")}
"""

LEDGER_UPSERT_COUNTS = f"""
SELECT *, rows_kept + batch_rows AS final_rows
FROM (
    SELECT (SELECT count(*) FROM ledger_target) AS existing_rows,
        (SELECT count(*) FROM ({LEDGER_CLEAN})) AS batch_rows,
        (SELECT count(*) FROM ({LEDGER_ROWS_TO_UPDATE})) AS rows_to_update,
        (SELECT count(*) FROM ({LEDGER_ROWS_TO_INSERT})) AS rows_to_insert,
        (SELECT count(*) FROM ({LEDGER_ROWS_TO_KEEP})) AS rows_kept
)
"""

_PER_KEY_AGGREGATES = f"num, count(*) AS lines, {money_sum('amount')} AS total"
LEDGER_KEY_CHANGES = f"""
SELECT coalesce(held.num, sent.num) AS num,
    CASE WHEN sent.lines IS NULL THEN 'keep' WHEN held.lines IS NULL THEN 'insert'
        ELSE 'update' END AS action,
    coalesce(held.lines, 0) AS target_rows, coalesce(sent.lines, 0) AS batch_rows,
    coalesce(held.total, 0) AS target_amount, coalesce(sent.total, 0) AS batch_amount
FROM (SELECT {_PER_KEY_AGGREGATES} FROM ledger_target GROUP BY 1) AS held
FULL JOIN (SELECT {_PER_KEY_AGGREGATES} FROM ({LEDGER_CLEAN}) GROUP BY 1) AS sent
    ON held.num IS NOT DISTINCT FROM sent.num
"""

LEDGER_FIRST_LOAD = f"SELECT * EXCLUDE (line_id, export_no) FROM ({select_with_batch_metadata(LEDGER_CLEAN)})"

LEDGER_UPSERT = union_all([LEDGER_ROWS_TO_KEEP, LEDGER_FIRST_LOAD])

# The target table after replaying all exports in order, with each loaded row's source position.
REPLAYED_LEDGER = f"""
(FROM ({select_with_batch_metadata(LEDGER_CLEAN, "PARTITION BY export_no")})
 QUALIFY export_no = max(export_no) OVER (PARTITION BY num))
UNION ALL BY NAME ({LEDGER_ROWS_TO_KEEP})
"""

LEDGER_VERSION_HISTORY = f"""
SELECT *, (dense_rank() OVER (PARTITION BY num ORDER BY export_no NULLS FIRST))::INT AS version_no,
    min(export_no) OVER (PARTITION BY num ORDER BY export_no NULLS FIRST
        GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS replaced_by
FROM (
    SELECT * REPLACE ({EMPTY_AS_NULL}) FROM ({LEDGER_CLEAN})
    UNION ALL BY NAME SELECT * EXCLUDE (export_date, run_timestamp) FROM ledger_target
)
"""

LEDGER_MONTHLY_STATEMENT = f"""
SELECT *, (sum(total_amount::DECIMAL(30, 2)) OVER (
    PARTITION BY category, year(month_start) ORDER BY month_start))::DOUBLE AS year_to_date
FROM (
    SELECT category, date_trunc('month', transaction_date)::DATE AS month_start,
        count(*) AS line_count, {money_sum("amount")} AS total_amount
    FROM ({REPLAYED_LEDGER}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
"""

LEDGER_EXPORT = f"""
SELECT * REPLACE ({EMPTY_AS_NULL}, nullif(export_date, '') AS export_date,
    date_trunc('second', run_timestamp) AS run_timestamp)
FROM ledger_target
"""

LEDGER_QUERY_SNAPSHOT = f"""
SELECT 1 AS snapshot, * FROM ({LEDGER_EXPORT})
UNION ALL
SELECT 2, * FROM ({LEDGER_EXPORT}) WHERE transaction_date >= DATE '2024-01-01'
"""
