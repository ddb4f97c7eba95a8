"""Date and timestamp parsing and derivation, independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.text import padded_pattern

ISO_DATE = "yyyy-MM-dd"
ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"
US_DATE = "M/d/yyyy"
DAY_FIRST = ("d/M/yyyy", "d-M-yyyy", ISO_DATE)
MONTH_FIRST = (US_DATE, ISO_DATE)

# Regex for each field of a date format.
_FIELD_PATTERNS = {
    "d": r"\d\d?",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "yyyy": r"(?!0000)\d{4}",
}
_FIELD = re.compile("d+|M+|y+")
_OFFSET_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}"
# Declared formats also support short or full month names, two-digit years, times and UTC offsets.
_DECLARED_FIELD_PATTERNS = _FIELD_PATTERNS | {
    "MMM": "[A-Za-z]{3,9}",
    "yy": r"\d\d",
    "HH": r"[01]\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "X": r"Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d",
}
_DECLARED_FIELD = re.compile("d+|M+|y+|H+|m+|s+|X+")
_MONTHS = (
    "january february march april may june july august september october november december"
).split()


def layout_shape(layout: str) -> str:
    """Build a regex for the date format ``layout``, with one capture group per field."""
    fields = _FIELD.findall(layout)
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or set(fields) - set(
        _FIELD_PATTERNS
    ):
        raise ValueError(
            f"date layout {layout!r} needs a day, a month and a four-digit year"
        )
    return _FIELD.sub(lambda match: f"({_FIELD_PATTERNS[match[0]]})", re.escape(layout))


def parse_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a date with the first matching numeric format in ``layouts``; null if invalid.

    A single regex replacement puts the fields in ISO order before casting. Trying ``to_date``
    with each format would incur a Java exception for every mismatch.
    """
    if any("MMM" in layout for layout in layouts):
        raise ValueError("layouts with month names cannot be rearranged into ISO dates")
    fields = [field[0] for layout in layouts for field in _FIELD.findall(layout)]
    # Capture groups of non-matching formats are empty, and group 1 is the whole date.
    iso_replacement = "-".join(
        "".join(
            f"${group}" for group, field in enumerate(fields, 2) if field == iso_field
        )
        for iso_field in "yMd"
    )
    pattern = padded_pattern("|".join(map(layout_shape, layouts)))
    return F.regexp_replace(text, f"{pattern}|(?s:.++)", iso_replacement).try_cast(
        "date"
    )


def parse_date_dayfirst(text: Column) -> Column:
    """Parse a day-first or ISO date: ``3/4/2022`` is 3 April."""
    return parse_date(text, DAY_FIRST)


def parse_date_lenient(text: Column) -> Column:
    """Parse a month-first or ISO date: ``3/4/2022`` is 4 March."""
    return parse_date(text, MONTH_FIRST)


def parse_date_format(text: Column, layout: str = US_DATE) -> Column:
    """Parse a date using a single format."""
    return parse_date(text, [layout])


def utc_literal(value: date | datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. Dates map to midnight; naive datetimes are UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp_utc(text: Column) -> Column:
    """Read text like ``2025-01-01T01:00:00+0800`` as a zoneless UTC time; null otherwise."""
    instant = F.regexp_extract(text, padded_pattern(_OFFSET_TIME_PATTERN), 1).try_cast(
        "timestamp_ltz"
    )
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), utc_literal(date(1970, 1, 1))
    )


def _parse_with_layout(text: Column, layout: str, in_utc: bool) -> Column:
    """Parse text in one declared format as ``timestamp_ntz``, converting to UTC if ``in_utc``."""
    tokens = _DECLARED_FIELD.findall(layout)
    fields = {token[0]: token for token in tokens}
    if (
        len(fields) < len(tokens)
        or set("yMd") - set(fields)
        or set(tokens) - set(_DECLARED_FIELD_PATTERNS)
    ):
        raise ValueError(
            f"{layout!r} needs a day, a month and a year, of {list(_DECLARED_FIELD_PATTERNS)}"
        )
    pattern = _DECLARED_FIELD.sub(
        lambda match: f"({_DECLARED_FIELD_PATTERNS[match[0]]})", re.escape(layout)
    )

    def build_timestamp(values: Column) -> Column:
        parts = dict.fromkeys("Hms", F.lit(0)) | {
            key: values[i] for i, key in enumerate(fields)
        }
        if fields["y"] == "yy":
            parts["y"] = F.concat(F.lit("20"), parts["y"])
        if len(fields["M"]) > 2:
            month_names = F.lit(",".join(f"{month},{month[:3]}" for month in _MONTHS))
            parts["M"] = (F.find_in_set(F.lower(parts["M"]), month_names) + 1) / 2
        local_ts = F.try_make_timestamp_ntz(
            *(parts[key].cast("int") for key in "yMdHms")
        )
        if "X" not in fields or not in_utc:
            return local_ts
        hhmm = F.translate(parts["X"], "Z:", "0").cast("int")
        return F.timestamp_add(
            "MINUTE", -((hhmm / 100).cast("int") * 60 + hhmm % 100), local_ts
        )

    replacement = " ".join(f"${group}" for group in range(2, len(fields) + 2))
    values = F.split(F.regexp_replace(text, padded_pattern(pattern), replacement), " ")
    return F.when(
        text.rlike(padded_pattern(pattern)),
        F.transform(F.array(values), build_timestamp)[0],
    )


def parse_declared_time(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a UTC ``timestamp_ntz`` with the first format that yields a valid time; else null.

    ``d`` and ``M`` match one or two digits; ``dd``, ``MM``, ``yyyy``, ``HH``, ``mm`` and ``ss``
    match one digit per letter. ``yy`` is a year in 2000-2099, ``MMM`` is a full or three-letter
    English month name (case-insensitive), and ``X`` is ``Z``, ``+HH:MM`` or ``+HHMM``. Timestamps
    without an offset are treated as UTC. All other characters are matched literally.
    """
    return F.coalesce(
        *(_parse_with_layout(text, layout, in_utc=True) for layout in layouts)
    )


def parse_declared_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse text like :func:`parse_declared_time` and return the date without UTC conversion."""
    return to_day(
        F.coalesce(
            *(_parse_with_layout(text, layout, in_utc=False) for layout in layouts)
        )
    )


def format_offset_time(timestamp: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as a string accepted by :func:`parse_timestamp_utc`."""
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+0000")
    )


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``quarter`` of a date."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
    }


def days_between(start: Column, end: Column) -> Column:
    """Count the days from ``start`` to ``end``; negative if ``end`` is before ``start``."""
    return F.datediff(end, start)


def to_day(timestamp: Column) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return timestamp.cast("date")


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its ``day``, ``month``, ``quarter`` or ``year``."""
    if grain not in ("day", "month", "quarter", "year"):
        raise ValueError(f"grain must be day, month, quarter or year, not {grain!r}")
    return date_col if grain == "day" else F.trunc(date_col, grain)


def format_datetime(value: Column, layout: str = ISO_DATE) -> Column:
    """Format a date or timestamp as a string."""
    return F.date_format(value, layout)
