"""Ledger audit reports and statements. Monetary amounts are summed exactly to the cent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum, sum_or_zero
from tidymill.functions.numbers import round_half_even
from tidymill.functions.text import account_levels
from tidymill.operators.columns import add_missing_columns
from tidymill.operators.filters import all_of, drop_if_any_null
from tidymill.operators.profile import audit_nulls, unparsed_date_count
from tidymill.operators.sequence import with_lag
from tidymill.operators.sketches import (
    build_hll_sketches,
    find_frequent_values,
    estimate_distinct_count,
)
from tidymill.plans.ledger.cleaning import (
    FILE_COLUMNS,
    build_filter_rules,
    normalize_text_columns,
)

# Maps the name of each distinct-count estimate to its source column.
_SKETCH_COLUMNS = {
    "nums": "num",
    "names": "name",
    "accounts": "item_split_account",
    "territories": "territory",
}


def ledger_null_audit(lines: DataFrame) -> DataFrame:
    """List the file columns that still contain nulls after cleaning, highest null count first."""
    return audit_nulls(lines, [name for name in FILE_COLUMNS if name in lines.columns])


def ledger_summary(parsed: DataFrame) -> DataFrame:
    """Build a one-row cleaning summary in a single pass over the parsed, unfiltered lines."""
    flagged = parsed.withColumn("is_kept", all_of(build_filter_rules().values()))
    lines = normalize_text_columns(add_missing_columns(flagged, FILE_COLUMNS))

    def null_if_dropped(name: str) -> Column:
        return F.when(F.col("is_kept"), F.col(name))

    return lines.agg(
        F.count("*").alias("rows_loaded"),
        unparsed_date_count(F.col("transaction_date")).alias("unparsed_dates"),
        F.count_if(~F.col("is_kept")).alias("rows_dropped"),
        F.count_if("is_kept").alias("rows_kept"),
        F.min(null_if_dropped("transaction_date")).alias("first_date"),
        F.max(null_if_dropped("transaction_date")).alias("last_date"),
        exact_sum(null_if_dropped("amount").cast("double")).alias("total_amount"),
        F.count_distinct(null_if_dropped("category")).alias("unique_categories"),
        F.count_distinct(null_if_dropped("item_split_account")).alias(
            "unique_accounts"
        ),
        F.count_distinct(null_if_dropped("territory")).alias("unique_territories"),
    )


def monthly_statement(ledger: DataFrame) -> DataFrame:
    """Return monthly line counts, totals and YTD totals by category, excluding undated lines."""
    monthly_totals = (
        drop_if_any_null(ledger, ["transaction_date"])
        .groupBy("category", F.trunc("transaction_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            round_half_even(exact_sum(F.col("amount"))).alias("total_amount"),
        )
    )
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    ytd_total = round_half_even(F.sum("total_amount").over(ytd_window))
    return monthly_totals.withColumn("year_to_date", ytd_total)


def account_rollup(lines: DataFrame) -> DataFrame:
    """Sum each export's amounts at every level of the account hierarchy.

    Lines are pre-aggregated by account, so only the totals are exploded to the ancestor levels.
    """
    amount = F.col("amount")
    levels = F.col("levels")
    depth = F.col("depth")
    account_totals = lines.groupBy("export_no", "item_split_account").agg(
        F.count("*").alias("lines"), exact_sum(amount).alias("amount")
    )
    exploded = (
        account_totals.withColumn("levels", account_levels(F.col("item_split_account")))
        .select("*", F.posexplode_outer(levels).alias("index", "level"))
        .withColumn("depth", F.col("index") + 1)
        .filter(depth > 0)
    )
    account = F.array_join(F.slice(levels, 1, depth), ":").alias("account")
    return exploded.groupBy("export_no", account, depth).agg(
        F.sum("lines").alias("line_count"),
        exact_sum(amount).alias("total_amount"),
        exact_sum(F.when(depth == F.size(levels), amount)).alias("own_amount"),
    )


def balance_breaks(lines: DataFrame) -> DataFrame:
    """Return the lines whose running balance does not reconcile with the previous line.

    Balances are checked within each export and category. A line passes if its balance equals the
    previous balance plus its amount, or just its amount, as at the start of a section. Lines where
    any of these three values is null cannot be checked.
    """
    balances = lines.select(
        "line_id", "export_no", "category", "num", "amount", "balance"
    )
    lagged = with_lag(
        balances,
        ["export_no", "category"],
        "line_id",
        F.col("balance"),
        "previous_balance",
    )
    money_columns = ("previous_balance", "amount", "balance")
    previous, amount, balance = (F.rint(F.col(name) * 100) for name in money_columns)
    diff_cents = balance - previous - amount
    return lagged.filter((diff_cents != 0) & (balance != amount)).select(
        "line_id",
        "export_no",
        "category",
        "num",
        *money_columns,
        (diff_cents / 100).alias("difference"),
    )


def dominant_values(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find frequent values, such as a placeholder merge key that would replace unrelated rows."""
    columns = ["num", "name", "territory", "memo_description", "item_split_account"]
    return find_frequent_values(lines, columns, min_share)


def build_export_sketches(lines: DataFrame) -> DataFrame:
    """Build one compact row of HLL sketches per export, which can be stored and merged later."""
    return build_hll_sketches(lines, "export_no", _SKETCH_COLUMNS)


def estimate_distinct_by_export(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per export, plus an overall row with a null ``export_no``."""
    agg_exprs = [
        sum_or_zero(F.col("row_count")).alias("row_count"),
        *[
            estimate_distinct_count(F.col(name)).alias(f"approx_{name}")
            for name in _SKETCH_COLUMNS
        ],
    ]
    per_export = sketches.groupBy("export_no").agg(*agg_exprs)
    return per_export.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
