"""Track row positions in source files, for operations that depend on file order."""

import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_ROWS_PER_SLOT = 1 << 33
_MAX_SLOTS = 1 << 30
# ``inputFiles`` and ``_metadata`` use different numbers of slashes after the URI scheme.
_URI_SCHEME_PATTERN = "^[^/]*/+"


def natural_order(path: str) -> list[str | int]:
    """Return a natural sort key, which compares digit sequences numerically."""
    return [
        int(part) if part.isdecimal() else part for part in re.split(r"(\d+)", path)
    ]


def list_source_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df`` in natural order, with ``part_2`` before ``part_10``."""
    return sorted(df.inputFiles(), key=natural_order)


def _strip_uri_scheme(files: Iterable[str]) -> list[str]:
    return [re.sub(_URI_SCHEME_PATTERN, "", file) for file in files]


def _source_file_column() -> Column:
    return F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")


def skip_files(df: DataFrame, files: Iterable[str]) -> DataFrame:
    """Prune ``files`` (paths from :func:`list_source_files`) from a scan; no task reads them."""
    return df.filter(~_source_file_column().isin(_strip_uri_scheme(files)))


def with_source_order(
    df: DataFrame,
    output_col: str = "line_id",
    per_file: Mapping[str, list] | None = None,
) -> DataFrame:
    """Add a unique, non-consecutive ID ordered by file name, then by position in the file.

    Call this on a file scan, before any shuffle. Each file split is assigned a slot (an ID range)
    from its byte offset and numbers its own rows, so tasks need no coordination. ``per_file`` adds
    columns with one value for each file in :func:`list_source_files`.

    Spark may split the files differently in another action, which preserves the order but changes
    the IDs. Materialize the result if it is used more than once.
    """
    paths = _strip_uri_scheme(list_source_files(df))
    files_df = df.sparkSession.createDataFrame(
        pa.table({"_path": paths, "_file": range(len(paths)), **(per_file or {})})
    )
    slots_per_file = _MAX_SLOTS // len(paths)
    relative_offset = F.col("_metadata.file_block_start") / F.col("_metadata.file_size")
    positions_df = df.withColumns(
        {
            "_path": _source_file_column(),
            "_slot": F.floor(relative_offset * slots_per_file),
            "_row": F.monotonically_increasing_id() % _ROWS_PER_SLOT,
        }
    )
    global_slot = F.col("_file") * slots_per_file + F.col("_slot")
    return (
        positions_df.join(files_df, "_path", "left")
        .withColumn(output_col, global_slot * _ROWS_PER_SLOT + F.col("_row"))
        .drop("_path", "_file", "_slot", "_row")
    )


def with_record_numbers(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Replace materialized :func:`with_source_order` IDs with consecutive row numbers from 1.

    IDs are consecutive within a split, so the running total and broadcast need one row per split.
    """
    slot = F.call_function("div", F.col(position_col), F.lit(_ROWS_PER_SLOT))
    split_stats = df.groupBy(slot.alias("_slot")).agg(
        F.max(position_col).alias("_last"), F.count("*").alias("_rows")
    )
    offset = F.sum("_rows").over(Window.orderBy("_slot")) - F.col("_last")
    offsets_df = F.broadcast(split_stats.select("_slot", offset.alias("_shift")))
    joined_df = df.withColumn("_slot", slot).join(offsets_df, "_slot")
    record_number = (F.col(position_col) + F.col("_shift")).alias(output_col)
    return joined_df.select(record_number, "*").drop(position_col, "_slot", "_shift")
