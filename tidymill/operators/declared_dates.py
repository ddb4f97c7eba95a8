"""Parse date and timestamp columns using explicitly declared formats."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import parse_declared_date, parse_declared_time
from tidymill.functions.text import has_text
from tidymill.operators.columns import column


@dataclass(frozen=True)
class DeclaredDateFormats:
    """Ordered formats per column for ``dates`` and UTC ``times``. Rows are parsed independently."""

    dates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    times: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def _parsed(self) -> dict[str, Column]:
        parsers = [(self.dates, parse_declared_date), (self.times, parse_declared_time)]
        return {
            name: parse(column(name), formats[name])
            for formats, parse in parsers
            for name in formats
        }

    def _unread(self) -> dict[str, Column]:
        parsed = self._parsed()
        return {name: parsed[name].isNull() & has_text(column(name)) for name in parsed}

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the columns and add ``unread_cells``, a count of unparseable non-blank values."""
        parsed = self._parsed()
        non_blank_count = sum(
            (has_text(column(name)).cast("int") for name in parsed), F.lit(0)
        )
        parsed_count = sum(
            (column(name).isNotNull().cast("int") for name in parsed), F.lit(0)
        )
        parsed_df = raw_df.withColumn("unread_cells", non_blank_count).withColumns(
            parsed
        )
        return parsed_df.withColumn(
            "unread_cells", F.col("unread_cells") - parsed_count
        )

    def unread_counts(self, raw_df: DataFrame) -> DataFrame:
        """Return one row with each column's count of non-blank values that fail to parse."""
        return raw_df.agg(
            *(F.count_if(failed).alias(name) for name, failed in self._unread().items())
        )
