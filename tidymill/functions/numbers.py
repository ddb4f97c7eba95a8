"""Numeric parsing, rounding and division. Unparseable strings return null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.text import padded_pattern

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL = rf"{_MANTISSA}(?:[eE][+-]?\d++)?"
# Decimal casts are slow for extreme exponents, so those values are parsed as doubles instead.
_COUNT = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?"
_LONG_EXPONENT = rf"{_MANTISSA}[eE][+-]?0*+\d{{5,}}+"


def _cast_match(text: Column, pattern: str, dtype: str) -> Column:
    """Cast text that fully matches ``pattern``, ignoring surrounding whitespace; otherwise null."""
    return F.regexp_extract(text, padded_pattern(pattern), 1).try_cast(dtype)


def is_plain_digits(text: Column) -> Column:
    """Check whether text is 1 to 18 digits, which always fits a bigint and covers most counts."""
    return text.rlike(r"\A\d{1,18}+\z")


def looks_like_number(text: Column) -> Column:
    """Check whether text is formatted as a decimal number, regardless of magnitude."""
    return text.rlike(padded_pattern(_DECIMAL))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(value.between(-sys.float_info.max, sys.float_info.max), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double.

    A plain cast would also accept ``1d``, ``nan`` and ``Infinity``.
    """
    return finite_or_null(_cast_match(text, _DECIMAL, "double"))


def parse_double(text: Column) -> Column:
    """Parse text for a column declared as double, accepting NaN and infinity."""
    return _cast_match(text, rf"{_DECIMAL}|(?i:nan|[+-]?inf(?:inity)?)", "double")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint. Values such as ``12.0`` return null."""
    return _cast_match(text, r"[+-]?\d++", "decimal(38, 0)").try_cast("bigint")


def parse_count(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero and returning null on overflow.

    Long IDs and counts never pass through a double, so they keep full precision.
    """
    truncated = _cast_match(text, _COUNT, "decimal(38, 18)").try_cast("bigint")
    fallback = _cast_match(text, _LONG_EXPONENT, "double").try_cast("bigint")
    return F.coalesce(
        F.when(is_plain_digits(text), text.try_cast("bigint")), truncated, fallback
    )


def cast_number(text: Column, dtype: str = "double") -> Column:
    """Parse a numeric string as ``dtype``. Integer types truncate toward zero."""
    is_integer = dtype in ("tinyint", "smallint", "int", "bigint")
    return (parse_count(text) if is_integer else parse_number(text)).try_cast(dtype)


def number_or_zero(text: Column, dtype: str = "double") -> Column:
    """Parse a numeric string as ``dtype``, defaulting to 0 for null or unparseable values."""
    return F.coalesce(cast_number(text, dtype), F.lit(0).cast(dtype))


def parse_currency(text: Column) -> Column:
    """Parse a currency amount such as ``$1,234.50``, rounded to cents."""
    return round_half_even(
        parse_number(F.replace(F.replace(text, F.lit("$")), F.lit(",")))
    )


def parse_accounting(text: Column) -> Column:
    """Parse an amount in accounting format, rounded to cents: ``($1,000.50)`` becomes -1000.5."""
    return parse_currency(
        F.replace(F.replace(text, F.lit("("), F.lit("-")), F.lit(")"))
    )


def postal_code_text(code: Column) -> Column:
    """Format a numeric postal code as an integer string, or ``'0'`` if missing."""
    return F.coalesce(code.try_cast("bigint"), F.lit(0)).cast("string")


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double by scaling, rounding half to even and scaling back. Never returns -0.0.

    ``round`` and ``bround`` use the decimal representation instead and differ on values like 1.015.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def repair_sign(value: Column) -> Column:
    """Return the absolute value to correct amounts entered with the wrong sign."""
    return F.abs(value)


def rounded_ratio(part: Column, whole: Column, places: int, factor: int = 1) -> Column:
    """Return ``part / whole * factor`` rounded half to even, or null if ``whole`` is zero."""
    return round_half_even(F.try_divide(part, whole) * factor, places)


def percent_half_up(part: Column, whole: Column) -> Column:
    """Compute a percentage from two counts, rounded half up to two decimal places."""
    basis_points = F.call_function("div", part * 20_000 + whole, whole * 2)
    return basis_points / 100.0
