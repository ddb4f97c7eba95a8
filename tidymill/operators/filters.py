"""Row filters and predicates."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import utc_literal
from tidymill.functions.folding import equals_any, starts_with
from tidymill.operators.columns import column

# Allowed values per column. An empty collection leaves the column unfiltered.
Selection = Mapping[str, Collection[str]]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


@dataclass(frozen=True)
class DateWindow:
    """An inclusive UTC time range. A date means the start of that day, even as the end bound."""

    start: date | datetime
    end: date | datetime

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timezone-naive UTC timestamp falls within the window."""
        return timestamp.between(utc_literal(self.start), utc_literal(self.end))


@dataclass(frozen=True)
class ColumnBounds:
    """Inclusive bounds on a column's values; ``None`` leaves that side unbounded."""

    name: str
    low: float | None = None
    high: float | None = None

    def violated(self) -> Column:
        """Check whether the value is out of bounds. Nulls are not violations."""
        value = column(self.name)
        return is_true((value < F.lit(self.low)) | (value > F.lit(self.high)))


def filter_date_range(frame: DataFrame, name: str, window: DateWindow) -> DataFrame:
    """Keep rows whose timestamp falls within the window, dropping null timestamps."""
    return frame.filter(window.contains(column(name)))


def filter_in(frame: DataFrame, name: str, values: Collection) -> DataFrame:
    """Keep rows where the column exactly matches any of ``values``."""
    return frame.filter(column(name).isin(*values))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(column(name).isNotNull() for name in columns)


def any_not_null(columns: Iterable[str]) -> Column:
    """Check whether at least one of the columns is non-null."""
    return any_of(column(name).isNotNull() for name in columns)


def drop_if_any_null(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null."""
    return frame.filter(all_not_null(columns))


def drop_if_all_null(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which all of the columns are null."""
    return frame.filter(any_not_null(columns))


def delete_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Remove rows matching ``condition``. As in SQL ``DELETE``, a null condition keeps the row."""
    return frame.filter(~is_true(condition))


def filter_equals_ci(frame: DataFrame, name: str, *values: str) -> DataFrame:
    """Keep rows where the column equals any of ``values``, ignoring case and accents."""
    return frame.filter(equals_any(column(name), values))


def filter_prefix_ci(frame: DataFrame, name: str, prefix: str) -> DataFrame:
    """Keep rows where the column starts with the literal ``prefix``, ignoring case and accents."""
    return frame.filter(starts_with(column(name), prefix))


def is_missing(text: Column) -> Column:
    """Check whether a string is null or exactly ``''``."""
    return text.isNull() | (text == "")


def find_missing(frame: DataFrame, name: str) -> DataFrame:
    """Return rows where the column is null or exactly ``''``."""
    return frame.filter(is_missing(column(name)))


def find_date_inversions(frame: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return rows whose end date precedes their start date. Equal or null dates are not flagged."""
    return frame.filter(column(end_col) < column(start_col))


def find_out_of_range(frame: DataFrame, rules: Mapping[str, ColumnBounds]) -> DataFrame:
    """Return rows that violate any rule, adding a boolean flag column named after each rule."""
    flagged_df = frame.withColumns(
        {flag: bounds.violated() for flag, bounds in rules.items()}
    )
    return flagged_df.filter(any_of(map(column, rules)))


def matches_selection(selection: Selection) -> Column:
    """Check whether a row matches every non-empty value list, ignoring case and accents."""
    active_filters = {name: values for name, values in selection.items() if values}
    return all_of(
        equals_any(column(name), values) for name, values in active_filters.items()
    )


def apply_slicers(frame: DataFrame, selection: Selection) -> DataFrame:
    """Filter a report's input by the dashboard slicer selection."""
    return frame.filter(matches_selection(selection))
