"""Detect and parse date columns in files with no declared date format.

``3/4/2022`` alone has an ambiguous day/month order, but ``25/4/2022`` in the same column resolves
it. The order is inferred by a vote over all values, so the result does not depend on row order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import sum_or_zero
from tidymill.functions.dates import layout_shape
from tidymill.functions.text import has_text, padded_pattern, strip_text
from tidymill.operators.columns import column, columns_of_type, unpivot_columns
from tidymill.operators.merge import union_with_source

# Formats with an unambiguous day/month order.
UNAMBIGUOUS_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)
# Formats used to parse a column, keyed by its inferred day/month order.
FORMATS_BY_ORDER = {
    "day_first": ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy", *UNAMBIGUOUS_FORMATS),
    "month_first": ("M/d/yyyy", "M-d-yyyy", "M.d.yyyy", *UNAMBIGUOUS_FORMATS),
    "undecided": UNAMBIGUOUS_FORMATS,
}
MIN_DATE_FRACTION = 0.5

# Three fields, the last one numeric: a cheap prefilter that rejects nearly all non-date text.
_THREE_FIELD_PATTERN = padded_pattern(r"\w++[-/. ]\w++,?+[-/. ]\d++")
_ANY_DATE_PATTERN = padded_pattern(
    "|".join(map(layout_shape, FORMATS_BY_ORDER["day_first"]))
)


def _detect_format(text: Column, order: str) -> Column:
    """Return the first date format whose pattern matches the text, or null if none does."""
    patterns = {
        fmt: padded_pattern(layout_shape(fmt)) for fmt in FORMATS_BY_ORDER[order]
    }
    return F.coalesce(
        *[F.when(text.rlike(pattern), fmt) for fmt, pattern in patterns.items()]
    )


def _parse_with_format(text: Column, fmt: Column) -> Column:
    return F.call_function("try_to_date", strip_text(text), fmt)


def _unpivot_non_blank(df: DataFrame, names: list[str]) -> DataFrame:
    unpivoted = unpivot_columns(df, {name: column(name) for name in names})
    return unpivoted.filter(has_text(F.col("raw_value")))


def profile_date_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each string column in which most non-blank values are dates.

    ``day_first_cells`` and ``month_first_cells`` count values that parse only in that order. The
    larger count determines ``day_month_order``; a tie gives ``undecided``. ``ambiguous_cells``
    counts values whose date depends on the order, and ``unreadable_cells`` those that fail to parse.
    """
    text = F.col("raw_value")
    unpivoted = {
        dataset: _unpivot_non_blank(df, columns_of_type(df, "string"))
        for dataset, df in datasets.items()
    }
    # Group non-date text under null, so the number of distinct dates bounds shuffle and parse cost.
    candidate = F.when(
        text.rlike(_THREE_FIELD_PATTERN) & text.rlike(_ANY_DATE_PATTERN), text
    ).alias("raw_value")
    orders = ("day_first", "month_first")
    value_counts = (
        union_with_source(unpivoted, "dataset")
        .groupBy("dataset", "column_name", candidate)
        .count()
        .withColumns(
            {
                order: _parse_with_format(text, _detect_format(text, order))
                for order in orders
            }
        )
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    day_first, month_first = map(F.col, orders)
    profile = value_counts.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("filled_cells"),
        count_where(day_first.isNotNull() & month_first.isNull()).alias(
            "day_first_cells"
        ),
        count_where(month_first.isNotNull() & day_first.isNull()).alias(
            "month_first_cells"
        ),
        count_where(day_first != month_first).alias("ambiguous_cells"),
        count_where(day_first.isNull() & month_first.isNull()).alias(
            "unreadable_cells"
        ),
    )
    margin = F.col("day_first_cells") - F.col("month_first_cells")
    inferred_order = (
        F.when(margin > 0, "day_first")
        .when(margin < 0, "month_first")
        .otherwise("undecided")
    )
    is_date_column = F.col("unreadable_cells") < F.col("filled_cells") * (
        1 - MIN_DATE_FRACTION
    )
    return profile.filter(is_date_column).withColumn("day_month_order", inferred_order)


def _infer_date_orders(datasets: Mapping[str, DataFrame]) -> dict[str, dict[str, str]]:
    """Map each dataset's date columns to their inferred day/month order."""
    orders = {dataset: {} for dataset in datasets}
    for row in profile_date_columns(datasets).collect():
        orders[row.dataset][row.column_name] = row.day_month_order
    return orders


def parse_inferred_dates(df: DataFrame) -> DataFrame:
    """Add a ``<name>_parsed`` date column for each string column that contains dates.

    Values that contradict their column's inferred order parse to null, as do order-dependent values
    in an undecided column. Nothing is guessed, and the original column is kept for review.
    """
    orders = _infer_date_orders({"file": df})["file"]
    parsed = [
        _parse_with_format(
            column(name), _detect_format(column(name), orders[name])
        ).alias(f"{name}_parsed")
        for name in df.columns
        if name in orders
    ]
    return df.select("*", *parsed)


def preview_date_parsing(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Show how :func:`parse_inferred_dates` parses each distinct value in each date column.

    ``layout`` is null if no format matches; ``parsed_date`` is also null for invalid dates.
    """
    unpivoted = {}
    for dataset, orders in _infer_date_orders(datasets).items():
        cases = [
            F.when(F.col("column_name") == name, order)
            for name, order in orders.items()
        ]
        inferred_order = F.coalesce(*cases, F.lit(None).cast("string"))
        dates = _unpivot_non_blank(datasets[dataset], list(orders))
        unpivoted[dataset] = dates.withColumn("day_month_order", inferred_order)
    text = F.col("raw_value")
    formats = [
        F.when(F.col("day_month_order") == date_order, _detect_format(text, date_order))
        for date_order in FORMATS_BY_ORDER
    ]
    return (
        union_with_source(unpivoted, "dataset")
        .groupBy("dataset", "column_name", "day_month_order", "raw_value")
        .agg(F.count("*").alias("cell_count"))
        .withColumn("layout", F.coalesce(*formats))
        .withColumn("parsed_date", _parse_with_format(text, F.col("layout")))
    )
