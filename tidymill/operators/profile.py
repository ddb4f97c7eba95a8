"""Data quality profiling: shape, nulls, duplicates, date ranges, labels and per-step row counts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import sum_or_zero
from tidymill.functions.dates import format_datetime
from tidymill.functions.folding import fold_text
from tidymill.operators.columns import column, nullify_non_finite, quote_identifier
from tidymill.operators.filters import all_of
from tidymill.operators.ordering import top_n_rows


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute global aggregates over ``df`` in one pass and return them as rows.

    Each mapping defines an output row of aggregate expressions or literals. An empty DataFrame
    still yields one row per mapping, with the aggregates evaluated over empty input.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline_outer("rows"))


def _count_identical_rows(df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row as ``_rows``, using exact, null-safe comparison."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_rows"))


def _total_row_count() -> Column:
    return sum_or_zero(F.col("_rows"))


def _duplicate_row_count() -> Column:
    return _total_row_count() - F.count("*")


def _null_row_count(col_name: str) -> Column:
    return sum_or_zero(F.when(column(col_name).isNull(), F.col("_rows")))


def _get_column_metadata(df: DataFrame) -> list[dict[str, object]]:
    return [
        {"column_name": name, "position": position, "data_type": dtype}
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]


def profile_shape(df: DataFrame) -> DataFrame:
    """Return each column's position and type, plus the table's shape, without reading values."""
    shape = {"row_count": F.count("*"), "column_count": len(df.columns)}
    return aggregate_to_rows(
        df, [metadata | shape for metadata in _get_column_metadata(df)]
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, plus total and duplicate row counts.

    Values are compared as stored, except that NaN and infinite doubles are treated as null.
    """
    table_stats = {
        "row_count": _total_row_count(),
        "duplicate_rows": _duplicate_row_count(),
    }
    row_specs = [
        metadata
        | {"null_count": _null_row_count(metadata["column_name"])}
        | table_stats
        for metadata in _get_column_metadata(df)
    ]
    return aggregate_to_rows(_count_identical_rows(nullify_non_finite(df)), row_specs)


def validate_table(df: DataFrame, date_col: str, label_col: str) -> DataFrame:
    """Summarize a cleaned table as ``measure, item, n`` rows.

    The measures are ``rows``, ``duplicates``, ``nulls`` per column, ``first_date``, ``last_date``
    and the row count of each ``label``.
    """
    dates, label = column(date_col), column(label_col)
    measures = [
        ("rows", None, _total_row_count()),
        ("duplicates", None, _duplicate_row_count()),
        *[("nulls", name, _null_row_count(name)) for name in df.columns],
        ("first_date", format_datetime(F.min(dates)), None),
        ("last_date", format_datetime(F.max(dates)), None),
    ]
    distinct_df = _count_identical_rows(df)
    totals_df = aggregate_to_rows(
        distinct_df, [dict(zip(("measure", "item", "n"), row)) for row in measures]
    )
    # Drop null labels after aggregating so that both sides of the union reuse the same shuffle.
    label_count = F.sum(F.when(label.isNotNull(), F.col("_rows")))
    labels_df = (
        distinct_df.groupBy(label.alias("item"))
        .agg(label_count.alias("n"))
        .dropna(subset="n")
    )
    return totals_df.unionByName(labels_df.withColumn("measure", F.lit("label")))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with ``total_rows`` and a ``null_<name>`` count for each column."""
    count_exprs = [
        F.count_if(column(name).isNull()).alias(f"null_{name}")
        for name in columns or df.columns
    ]
    return df.agg(F.count("*").alias("total_rows"), *count_exprs)


def audit_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """List columns containing nulls, most nulls first: ``column_name, null_count, position``."""
    columns = columns or df.columns
    row_specs = [
        {"column_name": name, "null_count": F.count_if(column(name).isNull())}
        for name in columns
    ]
    null_counts_df = aggregate_to_rows(df, row_specs).filter(F.col("null_count") > 0)
    ranked_df = top_n_rows(null_counts_df, len(columns), "-null_count", "column_name")
    return ranked_df.select("column_name", "null_count", "position")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    return _count_identical_rows(df).agg(_duplicate_row_count().alias("duplicate_rows"))


def get_date_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of a column."""
    dates = column(date_col)
    return df.agg(F.min(dates).alias("first_date"), F.max(dates).alias("last_date"))


def unparsed_date_count(parsed_date: Column) -> Column:
    """Count the dates that are null after parsing, including missing values."""
    return F.count_if(parsed_date.isNull())


def list_distinct_values(
    df: DataFrame, columns: Sequence[str], ignore_case: bool = True
) -> DataFrame:
    """List sorted distinct values per string column: ``column_name, value, spellings, row_count``.

    With ``ignore_case``, values that differ only in case or accents are grouped under the variant
    that sorts first. Null sorts first and has a ``spellings`` count of 0.
    """
    value = F.col("value")
    variant_counts = (
        df.unpivot(
            [], [quote_identifier(name) for name in columns], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .count()
    )
    return (
        variant_counts.groupBy(
            "column_name", (fold_text(value) if ignore_case else value).alias("_key")
        )
        .agg(
            F.min(value).alias("value"),
            F.count(value).alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .orderBy("column_name", "_key")
        .drop("_key")
    )


def count_rows_by_step(
    df: DataFrame,
    rules: Mapping[str, Column],
    dedup_step: tuple[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Count the rows before and after each step of a job, in one pass.

    ``rules`` maps each step, in order, to the predicate a row must satisfy to be kept.
    ``dedup_step`` is the name and key columns of an optional final step keeping one row per key.
    """
    conditions = list(rules.values())
    cumulative_filters = [all_of(conditions[:i]) for i in range(len(conditions) + 1)]
    steps = list(rules)
    row_counts = [F.count_if(condition) for condition in cumulative_filters]
    if dedup_step:
        step, keys = dedup_step
        steps.append(step)
        row_counts.append(
            F.count_distinct(
                F.when(cumulative_filters[-1], F.struct(*map(column, keys)))
            )
        )
    row_specs = [
        {
            "step_no": step_no,
            "step": step,
            "rows_before": before,
            "rows_after": after,
            "rows_removed": before - after,
        }
        for step_no, (step, before, after) in enumerate(
            zip(steps, row_counts, row_counts[1:]), 1
        )
    ]
    return aggregate_to_rows(df, row_specs)
