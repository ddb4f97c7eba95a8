"""Type inference for string columns, using a full scan rather than a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.numbers import (
    is_plain_digits,
    looks_like_number,
    parse_integer,
    parse_number,
)
from tidymill.functions.text import has_text
from tidymill.operators.columns import (
    column,
    columns_of_type,
    apply_column_transforms,
    select_columns,
)

_KINDS = ("missing", "whole", "decimal", "text")
_PARSERS = {"bigint": parse_integer, "double": parse_number}


def _classify_value(text: Column) -> Column:
    """Classify a value. The most common cases are detected by pattern, without parsing."""
    return (
        F.when(is_plain_digits(text), "whole")
        .when(~has_text(text), "missing")
        .when(~looks_like_number(text), "text")
        .when(parse_integer(text).isNotNull(), "whole")
        .when(parse_number(text).isNotNull(), "decimal")
        .otherwise("text")
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Count each column's missing, integer, decimal and text values and infer its data type.

    A column is ``string`` if it has any text value or only missing values. Otherwise it is
    ``double`` if it has any decimal value, and ``bigint`` if it has only integers.
    """
    values_df = df.select(
        F.posexplode(F.array(*map(column, df.columns))).alias("index", "cell")
    )
    classified_df = values_df.select(
        "index", _classify_value(F.col("cell")).alias("kind")
    )
    # A placeholder row per column keeps every column in the result when the input is empty.
    placeholders_df = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "index"
    )
    counts_df = (
        classified_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy((F.col("index") + 1).cast("int").alias("position"))
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(f"{kind}_cells")
                for kind in _KINDS
            ]
        )
    )
    inferred_type = (
        F.when(F.col("text_cells") > 0, "string")
        .when(F.col("decimal_cells") > 0, "double")
        .when(F.col("whole_cells") > 0, "bigint")
        .otherwise("string")
    )
    col_name = F.element_at(F.lit(df.columns), F.col("position"))
    return counts_df.select(
        col_name.alias("column_name"), "*", inferred_type.alias("inferred_type")
    )


def apply_inferred_types(df: DataFrame) -> DataFrame:
    """Convert string columns to the types inferred by :func:`infer_types`."""
    strings_df = select_columns(df, columns_of_type(df, "string"))
    dtypes = dict(
        infer_types(strings_df).select("column_name", "inferred_type").collect()
    )
    return apply_column_transforms(
        df,
        {
            col_name: _PARSERS[dtype]
            for col_name, dtype in dtypes.items()
            if dtype in _PARSERS
        },
    )
