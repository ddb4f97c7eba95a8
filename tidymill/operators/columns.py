"""Helpers for renaming, selecting, transforming and casting columns."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.functions.numbers import finite_or_null, number_or_zero
from tidymill.functions.text import empty_to_null, markers_to_null

log = logging.getLogger(__name__)

ColumnTransform = Callable[[Column], Column]


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats dots and spaces in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Refer to a column by its literal name."""
    return F.col(quote_identifier(name))


def columns_of_type(df: DataFrame, dtype: str) -> list[str]:
    """Return the names of the columns with the given type, such as ``'string'``."""
    return [name for name, column_type in df.dtypes if column_type == dtype]


def normalize_column_names(headers: Iterable[str]) -> list[str]:
    """Strip and lowercase headers and replace each space with ``_``; raise on name collisions."""
    names = [header.strip().lower().replace(" ", "_") for header in headers]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"headers collide after normalising: {', '.join(duplicates)}")
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns using :func:`normalize_column_names`."""
    return df.toDF(*normalize_column_names(df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing columns, if there are any."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are absent; found {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising if any are missing."""
    require_columns(df, names)
    return df.select([quote_identifier(name) for name in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, ignoring missing ones."""
    return df.drop(*names)


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing expected columns as null strings and log a warning."""
    missing = [name for name in names if name not in df.columns]
    if not missing:
        return df
    log.warning("expected columns are absent and stay empty: %s", ", ".join(missing))
    return df.withColumns({name: F.lit(None).cast("string") for name in missing})


def apply_column_transforms(
    df: DataFrame, transforms: Mapping[str, ColumnTransform]
) -> DataFrame:
    """Apply per-column transforms in a single projection, skipping missing columns."""
    present = [name for name in transforms if name in df.columns]
    if not present:
        return df
    return df.withColumns({name: transforms[name](column(name)) for name in present})


def transform_columns(
    df: DataFrame, names: Iterable[str], transform: ColumnTransform
) -> DataFrame:
    """Apply the same transform to several columns, skipping missing ones."""
    return apply_column_transforms(df, dict.fromkeys(names, transform))


def cast_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Cast one column, keeping its name and position."""
    return df.withColumn(name, column(name).cast(dtype))


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast columns to the types declared in ``schema``, leaving other columns unchanged."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dtypes = {field.name: field.dataType for field in df.schema}
    mismatched = [
        field
        for field in fields
        if dtypes.get(field.name, field.dataType) != field.dataType
    ]
    if not mismatched:
        return df
    return df.withColumns({f.name: column(f.name).cast(f.dataType) for f in mismatched})


def nullify_markers(df: DataFrame, markers: Collection[str]) -> DataFrame:
    """Replace string values that exactly match one of ``markers`` with null."""
    string_columns = columns_of_type(df, "string") if markers else []
    return transform_columns(
        df, string_columns, lambda text: markers_to_null(text, markers)
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace ``''`` with null in every string column, as a CSV round trip does."""
    return transform_columns(df, columns_of_type(df, "string"), empty_to_null)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return transform_columns(df, columns_of_type(df, "double"), finite_or_null)


def to_numeric_or_zero(df: DataFrame, names: Iterable[str], dtype: str) -> DataFrame:
    """Convert columns to numbers, with 0 for missing or invalid values; only strings are parsed."""
    string_columns = columns_of_type(df, "string")

    def to_numeric(name: str) -> Column:
        if name in string_columns:
            return number_or_zero(column(name), dtype)
        return F.coalesce(
            finite_or_null(column(name)).try_cast(dtype), F.lit(0).cast(dtype)
        )

    return df.withColumns({name: to_numeric(name) for name in names})


def unpivot_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpivot the given string columns into ``column_name, raw_value`` rows, dropping nulls."""
    pairs = [
        F.struct(F.lit(name).alias("column_name"), text.alias("raw_value"))
        for name, text in columns.items()
    ]
    pairs_array = F.array(*pairs).cast(
        "array<struct<column_name: string, raw_value: string>>"
    )
    return df.select(F.inline(pairs_array)).filter(F.col("raw_value").isNotNull())


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive columns used in a filter.

    Spark inlines a projected expression into every predicate that uses it, so a range filter on a
    parsed date would parse it three times. Generator output is not inlined.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    projected = df.withColumn("_computed", values)
    computed = projected.withColumn("_computed", F.explode(F.array("_computed")))
    unpacked = {name: F.col("_computed").getField(name) for name in columns}
    return computed.withColumns(unpacked).drop("_computed")
