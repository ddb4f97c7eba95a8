"""Aggregates whose result does not depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_sum(value: Column, places: int = 2) -> Column:
    """Sum doubles exactly to ``places`` decimals (cents by default), or return 0 if there are none.

    Values are scaled and summed as 64-bit integers, which is exact in any order and much cheaper
    than decimal arithmetic. Residuals beyond ``places`` are summed as doubles rather than dropped.
    On integer overflow, fall back to a plain sum; a double cannot represent cents at that
    magnitude anyway.
    """
    scale = 10.0**places
    scaled = F.when(F.abs(value) < 2.0**53 / scale, F.rint(value * scale)).otherwise(
        0.0
    )
    total = F.try_sum(scaled.cast("bigint")) / scale + F.sum(value - scaled / scale)
    return F.coalesce(total, F.sum(value), F.lit(0.0))


def exact_mean(value: Column, places: int = 2) -> Column:
    """Return the unrounded mean using :func:`exact_sum`, or null if there are no non-null values."""
    return F.try_divide(exact_sum(value, places), F.count(value))
