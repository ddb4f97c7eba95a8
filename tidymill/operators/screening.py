"""Strict parsing: rows with a non-empty value that fails to parse are rejected, not repaired."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_declared_date
from tidymill.operators.columns import (
    ColumnTransform,
    column,
    with_columns_no_pushdown,
    select_columns,
    unpivot_columns,
)
from tidymill.operators.filters import any_of, is_missing


@dataclass(frozen=True)
class Screen:
    """Parses and validates a file's typed columns. Each parser returns null for invalid input.

    Non-string columns are already typed and pass through unchanged.
    """

    parsers: Mapping[str, ColumnTransform]

    def with_date_layouts(self, layouts: Sequence[str], *columns: str) -> "Screen":
        """Return a copy that parses ``columns`` with the given date formats, or self if none."""
        date_parsers = dict.fromkeys(
            columns, partial(parse_declared_date, layouts=layouts)
        )
        return Screen({**self.parsers, **date_parsers}) if layouts else self

    def _parse(self, raw_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Add ``_parsed_<name>`` columns and build a parse-failure predicate for each."""
        columns = [
            name
            for name, dtype in raw_df.dtypes
            if name in self.parsers and dtype == "string"
        ]
        if not columns:
            return raw_df, {}
        parsed_cols = {
            f"_parsed_{name}": self.parsers[name](column(name)) for name in columns
        }
        parse_failures = {
            name: column(f"_parsed_{name}").isNull() & ~is_missing(column(name))
            for name in columns
        }
        return with_columns_no_pushdown(raw_df, parsed_cols), parse_failures

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Return all rows with parsed columns; ``readable`` is false if any failed to parse."""
        parsed_df, parse_failures = self._parse(raw_df)
        output_cols = [
            (
                column(f"_parsed_{name}").alias(name)
                if name in parse_failures
                else column(name)
            )
            for name in raw_df.columns
        ]
        return parsed_df.select(
            *output_cols, (~any_of(parse_failures.values())).alias("readable")
        )

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with their columns parsed; missing values become null."""
        return self.typed(raw_df).filter("readable").drop("readable")

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows that failed to parse, with their raw values."""
        parsed_df, parse_failures = self._parse(raw_df)
        return select_columns(
            parsed_df.filter(any_of(parse_failures.values())), raw_df.columns
        )

    def rejected_cells(self, raw_df: DataFrame) -> DataFrame:
        """Count each unparseable value per column: ``column_name, raw_value, cell_count``."""
        parsed_df, parse_failures = self._parse(raw_df)
        invalid_values = {
            name: F.when(failed, column(name))
            for name, failed in parse_failures.items()
        }
        return (
            unpivot_columns(
                parsed_df.filter(any_of(parse_failures.values())), invalid_values
            )
            .groupBy("column_name", "raw_value")
            .agg(F.count("*").alias("cell_count"))
        )
