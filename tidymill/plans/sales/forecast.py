"""Forecast one year of monthly store sales by category and region.

A single series has too few orders per month to estimate seasonality, so the forecast is top-down:

1. Estimate store-wide year-over-year growth from months with sales in both years.
2. Scale historical sales to the forecast year and weight them by recency (the ``evidence`` column).
3. Use the weighted mean for each calendar month as the store-level forecast.
4. Allocate that forecast to each series in proportion to its share of weighted sales.

All steps after the first aggregation operate on monthly totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import exact_sum
from tidymill.functions.numbers import round_half_even
from tidymill.operators.filters import drop_if_any_null
from tidymill.sources.storage import materialize

SERIES_KEYS = ["category", "region"]
# Weight of each year relative to the following year.
YEARLY_DECAY = 0.7


def _recency_weight() -> Column:
    return F.pow(F.lit(YEARLY_DECAY), "years_back")


def _aggregate_store_totals(monthly: DataFrame, column: str) -> DataFrame:
    return monthly.groupBy("years_back", "month").agg(
        exact_sum(F.col(column)).alias(column)
    )


def _estimate_yearly_growth(history: DataFrame) -> float:
    """Return the store's recency-weighted year-over-year sales growth factor."""
    store_totals = _aggregate_store_totals(history, "sales")
    prior_year = store_totals.select(
        (F.col("years_back") - 1).alias("years_back"),
        "month",
        F.col("sales").alias("before"),
    )
    weighted_sums = [
        exact_sum(_recency_weight() * F.col(name)) for name in ("sales", "before")
    ]
    current_sales, prior_sales = (
        store_totals.join(prior_year, ["years_back", "month"])
        .agg(*weighted_sums)
        .first()
    )
    return (
        round(current_sales / prior_sales, 4)
        if min(current_sales, prior_sales) > 0
        else 1.0
    )


def _forecast_store_sales(weighted_history: DataFrame) -> tuple[list[float], float]:
    """Return the twelve monthly store-level forecasts and the total weighted sales.

    Months with no sales history default to the mean of the other months.
    """
    by_month = _aggregate_store_totals(weighted_history, "evidence").groupBy("month")
    monthly_totals = sorted(
        by_month.agg(exact_sum(F.col("evidence")), F.sum(_recency_weight())).collect()
    )
    weighted_means = {
        month: round(total / weight, 2)
        for month, total, weight in monthly_totals
        if weight
    }
    overall_mean = sum(weighted_means.values()) / max(len(weighted_means), 1)
    forecast = [weighted_means.get(month, overall_mean) for month in range(1, 13)]
    return forecast, float(sum(total for _, total, _ in monthly_totals))


def _aggregate_monthly_sales(store_orders: DataFrame, year: int) -> DataFrame:
    """Sum sales by series, ``month`` and ``years_back`` (0 for the forecast year)."""
    period_columns = {
        "years_back": year - F.col("order_year"),
        "month": F.col("order_month"),
    }
    totals = (
        store_orders.withColumns(period_columns)
        .groupBy(*SERIES_KEYS, *period_columns)
        .agg(exact_sum(F.col("sales")).alias("sales"))
    )
    return drop_if_any_null(
        materialize(totals, "monthly-sales"), [*SERIES_KEYS, *period_columns]
    )


def forecast_sales(store_orders: DataFrame, year: int) -> DataFrame:
    """Forecast monthly sales for ``year`` from orders in earlier years.

    The result includes ``forecast_sales``, ``actual_sales`` and ``baseline_sales``, a naive
    benchmark equal to one twelfth of the series' prior-year sales.
    """
    years_back = F.col("years_back")
    month = F.col("month")
    sales = F.col("sales")
    monthly = _aggregate_monthly_sales(store_orders, year)
    history = monthly.filter(years_back > 0)
    actuals = monthly.filter(years_back == 0)

    weighted_sales = sales * F.pow(
        F.lit(_estimate_yearly_growth(history) * YEARLY_DECAY), years_back
    )
    weighted_history = history.withColumn("evidence", round_half_even(weighted_sales))
    store_forecast, total_weighted_sales = _forecast_store_sales(weighted_history)
    series = weighted_history.groupBy(*SERIES_KEYS).agg(
        F.try_divide(exact_sum(F.col("evidence")), F.lit(total_weighted_sales)).alias(
            "share"
        ),
        (exact_sum(F.when(years_back == 1, sales)) / 12).alias("baseline_sales"),
    )

    series_months = series.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    forecast = round_half_even(
        F.col("share") * F.element_at(F.lit(store_forecast), month)
    )
    return series_months.join(actuals, [*SERIES_KEYS, "month"], "left").select(
        *SERIES_KEYS,
        F.make_date(F.lit(year), month, F.lit(1)).alias("month_start"),
        F.coalesce(sales, F.lit(0.0)).alias("actual_sales"),
        "baseline_sales",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""

    def sum_absolute_error(prefix: str) -> Column:
        absolute_error = F.abs(F.col(f"{prefix}_sales") - F.col("actual_sales"))
        return round_half_even(exact_sum(absolute_error)).alias(f"{prefix}_error")

    return forecast.agg(sum_absolute_error("forecast"), sum_absolute_error("baseline"))
