"""DuckDB SQL equivalents of the column functions, used by the ``duckdb_sql`` query modules.

Each function takes SQL expressions and returns one. They share no code with the Spark functions, so
a bug in either implementation shows up as a mismatch in the tests.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def filled(text: str) -> str:
    """Strip whitespace and replace null with an empty string."""
    return f"coalesce({strip(text)}, '')"


def _capitalize_pieces(text: str, pattern: str) -> str:
    words = f"list_transform(regexp_extract_all({text}, '{pattern}'), "
    words += "lambda piece: upper(piece[1]) || lower(piece[2:]))"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({words}, ''), '') END"


def title(text: str) -> str:
    """Strip whitespace and capitalise each sequence of letters."""
    return _capitalize_pieces(strip(text), r"\p{L}+|\P{L}+")


def label(text: str) -> str:
    """Collapse whitespace and convert to title case. Empty strings become null."""
    return title(f"regexp_replace(nullif({text}, ''), '{SPACE}+', ' ', 'g')")


def initcap(text: str) -> str:
    """Trim spaces and capitalise every space-separated word."""
    return _capitalize_pieces(f"trim({text}, ' ')", "[^ ]+| +")


def fold_case_and_accents(text: str) -> str:
    """Return a case- and accent-insensitive comparison key."""
    return f"lower(strip_accents({text}))"


def rounded(value: str, places: int = 2) -> str:
    """Round a double to ``places`` decimals by scaling, rounding half to even and scaling back."""
    return f"(round_even(({value}) * 1e{places}, 0) / 1e{places})"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Parse a decimal string as a finite double."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return finite(f"try_cast(regexp_extract({strip(text)}, '^{pattern}$') AS DOUBLE)")


def whole(text: str) -> str:
    """Parse a numeric string as a bigint, truncating toward zero."""
    return f"try_cast(trunc({number(text)}) AS BIGINT)"


def money_sum(value: str) -> str:
    """Sum as exact decimals and round to cents, returning 0 if there are no values."""
    return f"coalesce(round(sum(({value})::DECIMAL(30, 6)), 2), 0)::DOUBLE"


def percent(part: str, total: str) -> str:
    """Compute a percentage from two counts, rounded half up to two decimal places."""
    return f"(((20000 * {part} + {total}) // (2 * {total}))::DOUBLE / 100)"


def _day(text: str, *formats: str) -> str:
    patterns = {
        "%d/%m/%Y": r"\d\d?/\d\d?/\d{4}",
        "%m/%d/%Y": r"\d\d?/\d\d?/\d{4}",
        "%d-%m-%Y": r"\d\d?-\d\d?-\d{4}",
        "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    }
    candidates = [
        f"try_strptime(regexp_extract({strip(text)}, '^{patterns[fmt]}$'), '{fmt}')"
        for fmt in formats
    ]
    return f"CASE WHEN {text} NOT LIKE '%0000%' THEN coalesce({', '.join(candidates)})::DATE END"


def day_first(text: str) -> str:
    """Parse a day-first or ISO date."""
    return _day(text, "%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d")


def month_first(text: str) -> str:
    """Parse a month-first or ISO date."""
    return _day(text, "%m/%d/%Y", "%Y-%m-%d")


def parse_us_date(text: str) -> str:
    """Parse a month-first date."""
    return _day(text, "%m/%d/%Y")


def parse_timestamp_utc(text: str) -> str:
    """Parse a timestamp with a UTC offset into a timezone-naive UTC timestamp."""
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)([+-])(\d\d)(\d\d)$"
    local_time, sign, hours, minutes = (
        f"regexp_extract({strip(text)}, '{pattern}', {group})" for group in (1, 2, 3, 4)
    )
    offset = f"try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT)"
    return f"(try_strptime({local_time}, '%Y-%m-%dT%H:%M:%S') - to_minutes({offset}))"


def number_duplicates(table: str, schema: str) -> str:
    """Add ``row_num`` within each group of duplicate rows. ``schema`` lists the table's columns."""
    columns = [field.split() for field in schema.split(", ")]
    keys = ", ".join(
        fold_case_and_accents(name) if dtype == "string" else name
        for name, dtype in columns
    )
    order_by = ", ".join(name for name, _ in columns)
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"SELECT *, ({row_number})::INT AS row_num FROM {table}"


def union_all(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
