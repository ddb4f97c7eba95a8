"""Read and write CSV with a header, ``"`` as the quote character and embedded quotes doubled.

A file with line breaks inside quoted fields is not splittable. The session setting
``spark.tidymill.csv.lineBreaks`` controls how readers handle this:

* ``detect`` (default) scans all lines in parallel and splits the files if none has such a break;
* ``refuse`` runs the same scan, but fails on the first quoted line break;
* ``allow`` skips the scan and reads each file in a single task.
"""

import codecs
import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidymill.concurrency import run_concurrently
from tidymill.functions.dates import ISO_DATE, ISO_SECONDS
from tidymill.operators.columns import (
    normalize_headers,
    normalize_column_names,
    nullify_markers,
    require_columns,
    select_columns,
)
from tidymill.operators.inference import apply_inferred_types
from tidymill.sources.guards import require_safe_overwrite
from tidymill.sources.storage import join_path, list_names, materialize, path_exists

log = logging.getLogger(__name__)

# charToEscapeQuoteEscaping defaults to NUL, which would drop any NUL that precedes a quote.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "dateFormat": ISO_DATE,
    "timestampNTZFormat": ISO_SECONDS,
}
LATIN_1 = "ISO-8859-1"
LINE_BREAKS_SETTING = "spark.tidymill.csv.lineBreaks"
LINE_BREAK_MODES = ("detect", "refuse", "allow")
# Column holding the raw text of records that have more fields than the header.
OVERLONG_COLUMN = "_overlong"

_QUOTED_FIELD_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_DELIMITED_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PREFIX_PATTERN}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = (
    rf"\A(?:{_DELIMITED_FIELD_PATTERN})*+{_QUOTED_FIELD_PREFIX_PATTERN}\z"
)


def get_line_break_mode(spark: SparkSession) -> str:
    """Return the session's mode for handling line breaks inside quoted fields."""
    mode = spark.conf.get(LINE_BREAKS_SETTING, "detect")
    if mode not in LINE_BREAK_MODES:
        raise ValueError(
            f"{LINE_BREAKS_SETTING} must be one of {LINE_BREAK_MODES}, not {mode!r}"
        )
    return mode


def _requires_multiline(
    spark: SparkSession, path: str | list[str], multiline: bool | None
) -> bool:
    """Return whether the files need multiline parsing. ``multiline`` overrides the session mode."""
    mode = {None: get_line_break_mode(spark), True: "allow", False: "refuse"}[multiline]
    if mode == "allow":
        return True
    lines = spark.read.text(path, recursiveFileLookup=True)
    unclosed_lines = lines.filter(
        lines.value.contains('"') & lines.value.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    first_match = unclosed_lines.select("_metadata.file_path").first()
    if first_match and mode == "refuse":
        raise ValueError(
            f"{first_match.file_path} has a line break inside quotes and cannot be split"
        )
    return first_match is not None


def read_csv_records(
    spark: SparkSession,
    path: str,
    declared: Collection[str] = (),
    encoding: str = "UTF-8",
    multiline: bool | None = None,
) -> DataFrame:
    """Read a file, or all files under a folder, as string columns with normalized names.

    Types are not inferred, so leading zeros are preserved. Empty and missing fields become null.
    A record with extra fields, even empty ones, has its raw text in ``OVERLONG_COLUMN``, and its
    other values are unreliable. The read fails if a ``declared`` column is missing, or if headers
    collide or differ between files.
    """
    codec = codecs.lookup(encoding).name
    # In UTF-16 and UTF-32, a byte that looks like a newline may be part of another character.
    is_wide_encoding = codec.startswith(("utf-16", "utf-32"))
    options = CSV_OPTIONS | {
        "encoding": LATIN_1 if codec == "iso8859-1" else encoding,
        "multiLine": is_wide_encoding or _requires_multiline(spark, path, multiline),
        "recursiveFileLookup": True,
        # With column pruning enabled, the parser cannot detect a wrong field count.
        "columnPruning": False,
    }
    first_record = (
        spark.read.options(**options).csv(path, header=False, multiLine=True).first()
    )
    if first_record is None:
        raise ValueError(f"{path} has no header line")
    headers = [
        header or f"column_{index}" for index, header in enumerate(first_record, 1)
    ]
    normalize_column_names([*headers, OVERLONG_COLUMN])
    schema = StructType(
        [StructField(header, StringType()) for header in [*headers, OVERLONG_COLUMN]]
    )
    # Spark validates each file's header unless enforceSchema is set, which unnamed columns require.
    raw_df = spark.read.options(**options).csv(
        path,
        schema,
        enforceSchema=not all(first_record),
        columnNameOfCorruptRecord=OVERLONG_COLUMN,
    )
    records = normalize_headers(raw_df)
    require_columns(records, declared)
    corrupt_record = F.btrim(F.col(OVERLONG_COLUMN), F.lit("\r\n"))
    is_overlong = corrupt_record.rlike(
        rf"\A(?:{_DELIMITED_FIELD_PATTERN}){{{len(headers)}}}+"
    )
    return records.withColumn(OVERLONG_COLUMN, F.when(is_overlong, corrupt_record))


def split_overlong_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized records into valid rows and overlong rows with a ``raw_record`` column."""
    is_valid = F.col(OVERLONG_COLUMN).isNull()
    overlong_df = records.filter(~is_valid).withColumnRenamed(
        OVERLONG_COLUMN, "raw_record"
    )
    return records.filter(is_valid).drop(OVERLONG_COLUMN), overlong_df


def read_csv_strings(
    spark: SparkSession,
    path: str,
    declared: Collection[str] = (),
    null_tokens: Collection[str] = (),
    encoding: str = "UTF-8",
    multiline: bool | None = None,
) -> DataFrame:
    """Read string columns with :func:`read_csv_records`, converting ``null_tokens`` to null.

    An overlong record fails the query. The check is a filter, so column pruning cannot remove it.
    """
    records = read_csv_records(spark, path, declared, encoding, multiline)
    # Also reference a data column: Spark rejects queries that read only the corrupt record
    # column, as a plain count otherwise would.
    raw_record = F.coalesce(OVERLONG_COLUMN, records[0])
    message = F.concat(F.lit("a record has more cells than its header: "), raw_record)
    valid_df = records.filter(
        F.assert_true(F.col(OVERLONG_COLUMN).isNull(), message).cast("int").isNull()
    )
    return nullify_markers(valid_df.drop(OVERLONG_COLUMN), null_tokens)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or value does not match ``schema``."""
    multiline = _requires_multiline(spark, path, None)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, columnPruning=False)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Parse schemaless CSV files once and infer each column's type from all of its values."""
    return apply_inferred_types(
        materialize(read_csv_strings(spark, path, **options), "cells")
    )


def read_optional(
    spark: SparkSession,
    path: str,
    reader: Callable[[SparkSession, str], DataFrame] = read_csv_strings,
) -> DataFrame | None:
    """Read ``path``, or warn and return ``None`` if it is missing. Other errors are raised."""
    try:
        return reader(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("%s is missing; skipping it", path)
        return None


def count_records(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Return ``output, row_count`` for each named output in a folder; missing outputs count 0."""
    paths = [
        join_path(folder, name) for name in list_names(spark, folder) if name in names
    ]
    multiline = _requires_multiline(spark, paths, None)
    records = spark.read.options(**CSV_OPTIONS).csv(
        paths, schema="first_cell string", multiLine=multiline
    )
    output_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias(
        "output"
    )
    zero_counts = spark.range(1).select(F.explode(F.lit(list(names))), F.lit(0))
    counts = records.select(output_name, F.lit(1).alias("records")).union(zero_counts)
    return counts.groupBy("output").agg(F.sum("records").alias("row_count"))


def write_csv(frame: DataFrame, path: str, overwrite: bool = True) -> int:
    """Write a folder of UTF-8 CSV part files with headers and return the row count.

    Strings are preserved exactly, except that ``''`` and null are both written as an empty field.
    An empty DataFrame still gets a header. Sort order is preserved across part files in name order.
    """
    if overwrite:
        require_safe_overwrite(frame, path)
    # Quote empty values in single-column output, or they become blank lines that readers skip.
    empty_value = '""' if len(frame.columns) == 1 else ""
    if empty_value:
        frame = frame.select(
            F.coalesce(frame[0].cast("string"), F.lit("")).alias(frame.columns[0])
        )
    observation = Observation()
    frame.observe(observation, F.count("*").alias("rows")).write.options(
        **CSV_OPTIONS
    ).csv(
        path,
        mode="overwrite" if overwrite else "errorifexists",
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    row_count = observation.get["rows"]
    log.info("wrote %d rows and %d columns to %s", row_count, len(frame.columns), path)
    return row_count


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write reports concurrently, each to its own subfolder, and return their row counts."""
    write_tasks = {
        name: partial(write_csv, report, join_path(folder, name))
        for name, report in reports.items()
    }
    return run_concurrently(spark, write_tasks)


def write_records(
    frame: DataFrame, path: str, fields: Sequence[str], skip_empty: bool = False
) -> bool:
    """Write ``fields`` in the given order; return ``False`` if the output was skipped as empty.

    A skipped output is not created. If it exists from a previous run it is truncated, so that
    stale records are not mistaken for new ones.
    """
    records = select_columns(frame, fields)
    if skip_empty and not path_exists(frame.sparkSession, path) and records.isEmpty():
        log.warning("no records for %s; skipping it", path)
        return False
    return write_csv(records, path) > 0 or not skip_empty


class ExportResult(NamedTuple):
    """The output path, row count and column names of an export."""

    path: str
    rows: int
    columns: list[str]


def list_snapshots(spark: SparkSession, folder: str, name: str) -> dict[int, str]:
    """Return the snapshot paths of export ``name``, keyed by snapshot number, oldest first."""
    pattern = re.compile(rf"{re.escape(name)}_snapshot_(\d+)")
    matches = filter(None, map(pattern.fullmatch, list_names(spark, folder)))
    return dict(
        sorted((int(match[1]), join_path(folder, match[0])) for match in matches)
    )


def export_snapshot(
    frame: DataFrame, folder: str, name: str, overwrite: bool = True
) -> ExportResult:
    """Export a DataFrame as CSV under ``folder``, creating the folder if needed.

    With ``overwrite``, the export of that name is replaced and the rest of the folder is left
    unchanged. Otherwise each run adds a numbered snapshot and never overwrites an existing one.
    """
    if "/" in name or not name.strip("."):
        raise ValueError(f"export name must be a plain name, not {name!r}")
    if not overwrite:
        snapshot_number = (
            max(list_snapshots(frame.sparkSession, folder, name), default=0) + 1
        )
        name = f"{name}_snapshot_{snapshot_number:05d}"
    path = join_path(folder, name)
    return ExportResult(path, write_csv(frame, path, overwrite), frame.columns)
