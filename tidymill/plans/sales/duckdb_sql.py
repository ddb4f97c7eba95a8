"""DuckDB SQL equivalents of the sales queries, run against the raw tables."""

from tidymill.functions.duckdb_sql import (
    day_first,
    finite,
    label,
    money_sum,
    number,
    rounded,
    title,
    union_all,
    whole,
)

_PARSE_EXPRS = {
    "shipments": {
        "date": day_first("date"),
        "amount": rounded(number("translate(amount, '$,', '')")),
        "boxes_shipped": whole("boxes_shipped"),
    },
    "online_sales": {"order_date": day_first("order_date")},
    "store_orders": {
        "order_date": day_first("order_date"),
        "ship_date": day_first("ship_date"),
    },
}
_RAW_TYPES = {
    "shipments": dict.fromkeys(
        ("sales_person", "country", "product", "date", "amount", "boxes_shipped"),
        "string",
    ),
    "online_sales": dict.fromkeys(
        ("order_date", "product_name", "category", "region"), "string"
    )
    | {"quantity": "bigint", "sales": "double", "profit": "double"},
}


def _valid_rows_sql(table: str) -> str:
    parse_exprs = _PARSE_EXPRS[table].items()
    valid_predicate = " AND ".join(
        f"(coalesce({name}, '') = '' OR {sql} IS NOT NULL)" for name, sql in parse_exprs
    )
    replacements = ", ".join(f"{sql} AS {name}" for name, sql in parse_exprs)
    return f"SELECT * REPLACE ({replacements}) FROM (SELECT * FROM {table} WHERE {valid_predicate})"


def _profile_sql(table: str) -> str:
    dtypes = _RAW_TYPES[table].items()
    select_list = ", ".join(
        f"{finite(name)} AS {name}" if t == "double" else name for name, t in dtypes
    )
    return f"WITH cells AS (SELECT {select_list} FROM {table}) " + union_all(
        f"""SELECT '{table}' AS dataset, '{name}' AS column_name, {position} AS position,
            '{dtype}' AS data_type, count(*) - count({name}) AS null_count, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cells)) AS duplicate_rows
        FROM cells"""
        for position, (name, dtype) in enumerate(dtypes, 1)
    )


def _validation_sql(table: str, cleaned_sql: str, date_col: str, label_col: str) -> str:
    measures = union_all(
        [
            "SELECT 'rows' AS measure, NULL::VARCHAR AS item, count(*) AS n FROM cleaned",
            "SELECT 'duplicates', NULL, count(*) FROM "
            "(FROM cleaned EXCEPT ALL SELECT DISTINCT * FROM cleaned)",
            f"SELECT 'first_date', min({date_col})::VARCHAR, NULL FROM cleaned",
            f"SELECT 'last_date', max({date_col})::VARCHAR, NULL FROM cleaned",
            f"SELECT 'label', {label_col}, count(*) FROM cleaned WHERE {label_col} IS NOT NULL GROUP BY 2",
            *[
                f"SELECT 'nulls', '{c}', count(*) - count({c}) FROM cleaned"
                for c in _RAW_TYPES[table]
            ],
        ]
    )
    return f"WITH cleaned AS ({cleaned_sql}) SELECT '{table}' AS dataset, * FROM ({measures})"


RAW_SALES_PROFILE = union_all(map(_profile_sql, _RAW_TYPES))

SHIPMENTS_CLEAN = f"""
SELECT {label("sales_person")} AS sales_person, {label("country")} AS country,
    {label("product")} AS product, date, amount, boxes_shipped
FROM ({_valid_rows_sql("shipments")})
"""

ONLINE_SALES_CLEAN = f"""
SELECT order_date, {label("product_name")} AS product_name, {label("category")} AS category,
    {label("region")} AS region, quantity, {rounded(finite("sales"))} AS sales,
    {rounded(finite("profit"))} AS profit
FROM ({_valid_rows_sql("online_sales")})
"""


def _title_case_sql(*names: str) -> str:
    return ", ".join(title(f"nullif({name}, '')") + f" AS {name}" for name in names)


PARSED_STORE_LINES = _valid_rows_sql("store_orders")

COMPLETE_STORE_LINES = f"""
FROM ({PARSED_STORE_LINES}) WHERE isfinite(sales) AND order_id <> '' AND customer_id <> ''
"""

STORE_LINES = f"""
SELECT line_id, row_id, order_id, order_date, year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month, quarter(order_date)::INT AS order_quarter, ship_date,
    (ship_date - order_date)::INT AS days_to_ship, {_title_case_sql("ship_mode")}, customer_id,
    {_title_case_sql("customer_name", "segment")}, nullif(country, '') AS country,
    {_title_case_sql("city", "state")},
    coalesce(trunc({finite("postal_code")})::BIGINT, 0)::VARCHAR AS postal_code,
    {_title_case_sql("region")}, nullif(product_id, '') AS product_id,
    {_title_case_sql("category", "sub_category", "product_name")}, {rounded("sales")} AS sales
FROM ({COMPLETE_STORE_LINES}) QUALIFY line_id = min(line_id) OVER (PARTITION BY row_id)
"""

STORE_ORDERS_CLEAN = f"SELECT * EXCLUDE (line_id) FROM ({STORE_LINES})"

STORE_ORDERS_HEAD = f"""
SELECT (row_number() OVER (ORDER BY line_id))::INT AS position, line_id, row_id, order_id,
    order_date, customer_name, product_name, sales
FROM ({STORE_LINES}) ORDER BY line_id LIMIT 5
"""

CLEAN_SALES_VALIDATION = union_all(
    [
        _validation_sql("shipments", SHIPMENTS_CLEAN, "date", "country"),
        _validation_sql("online_sales", ONLINE_SALES_CLEAN, "order_date", "region"),
    ]
)

SALES_REJECTED_CELLS = union_all(
    f"""SELECT '{table}' AS dataset, '{name}' AS column_name, {name} AS raw_value,
        count(*) AS cell_count
    FROM {table} WHERE {name} <> '' AND {parse_expr} IS NULL GROUP BY {name}"""
    for table, columns in _PARSE_EXPRS.items()
    for name, parse_expr in columns.items()
)

SHIPMENTS_QUARANTINE = "SELECT * FROM shipments WHERE " + " OR ".join(
    f"({name} <> '' AND {parse_expr} IS NULL)"
    for name, parse_expr in _PARSE_EXPRS["shipments"].items()
)

SALES_APPEND_BY_NAME = f"""
SELECT 'store_orders' AS dataset, * FROM ({STORE_ORDERS_CLEAN})
UNION ALL BY NAME
SELECT 'online_sales' AS dataset, * FROM ({ONLINE_SALES_CLEAN})
UNION ALL BY NAME
SELECT 'shipments' AS dataset, sales_person, country, product AS product_name, date AS order_date,
    amount AS sales, boxes_shipped AS quantity
FROM ({SHIPMENTS_CLEAN})
"""

_MONEY_TOTALS = (
    f"{money_sum('sales')} AS total_sales, {money_sum('profit')} AS total_profit"
)
_TOTALS = f"{_MONEY_TOTALS}, coalesce(sum(quantity), 0)::BIGINT AS total_quantity"

SALES_TREND = f"""
SELECT date_trunc('month', order_date)::DATE AS period_start, {_MONEY_TOTALS}
FROM ({ONLINE_SALES_CLEAN}) GROUP BY 1
"""

SALES_BY_REGION_CATEGORY = f"""
SELECT region, category, {_TOTALS} FROM ({ONLINE_SALES_CLEAN}) GROUP BY region, category
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY total_sales DESC, product_name))::INT AS position, *
FROM (SELECT product_name, {_TOTALS} FROM ({ONLINE_SALES_CLEAN}) GROUP BY 1)
WHERE product_name <> ''
ORDER BY 1 LIMIT 10
"""

SHIPPING_TIME_BY_QUARTER = f"""
SELECT order_year, order_quarter, ship_mode, count(*) AS order_lines,
    count(DISTINCT order_id) AS orders, {money_sum("sales")} AS total_sales,
    count(*) FILTER (days_to_ship < 0) AS inverted_lines,
    avg(days_to_ship) FILTER (days_to_ship >= 0) AS avg_days_to_ship,
    max(days_to_ship) FILTER (days_to_ship >= 0) AS max_days_to_ship
FROM ({STORE_LINES}) GROUP BY 1, 2, 3
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE lines AS ({STORE_LINES}),
addresses AS (
    SELECT DISTINCT customer_id, customer_name, postal_code FROM lines
    WHERE customer_name <> '' AND postal_code <> '0'
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM addresses a JOIN addresses b USING (customer_name, postal_code)
),
reached(customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM lines
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
),
bought AS (SELECT customer_id AS member, {money_sum("sales")} AS sales FROM lines GROUP BY 1)
SELECT customer_id, min(member) AS master_id, count(*) AS group_size,
    {money_sum("sales")} AS group_sales
FROM reached JOIN bought USING (member) GROUP BY 1
"""
