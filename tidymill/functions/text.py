"""String functions for normalising whitespace, letter case and missing values."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

_VISIBLE = f"[^{SPACE_PATTERN}]"
_WORD = r"\p{Lu}\p{Ll}*+(?!\p{L})"
_OTHER = rf"[^\p{{L}}{SPACE_PATTERN}]"
# Matches text that is already stripped and in title case, with single spaces between words.
_NORMALIZED_LABEL = rf"\A(?! )(?:{_WORD}|{_OTHER}| (?! |\z))*+\z"


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex capturing ``pattern`` as group 1, allowing surrounding whitespace."""
    return rf"\A{SPACE_PATTERN}*+({pattern}){SPACE_PATTERN}*+\z"


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check for visible ASCII at both ends, a fast path that lets most values skip stripping."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.when(_has_visible_ascii_ends(text), text).otherwise(_strip(text))


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing spaces, like SQL ``TRIM``. Tabs are preserved."""
    return F.trim(text)


def upper_text(text: Column) -> Column:
    """Convert text to uppercase."""
    return F.upper(text)


def _title_case_if_needed(text: Column, cleaned: Column) -> Column:
    """Return ``text`` if already normalised (the common case), otherwise title-case ``cleaned``.

    ``initcap`` only treats spaces as word boundaries, so a placeholder word is inserted before each
    sequence of letters and removed afterwards.
    """
    title_cased = F.replace(
        F.initcap(F.regexp_replace(cleaned, r"\p{L}+", " x $0")), F.lit(" X ")
    )
    return F.when(text.rlike(_NORMALIZED_LABEL), text).otherwise(title_cased)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``o'neil mc-RAE 3d`` gives ``O'Neil Mc-Rae 3D``."""
    return _title_case_if_needed(text, text)


def strip_title(text: Column) -> Column:
    """Strip and convert to title case, preserving internal whitespace."""
    return _title_case_if_needed(text, _strip(text))


def normalize_label(text: Column) -> Column:
    """Strip, collapse internal whitespace to single spaces and convert to title case."""
    return _title_case_if_needed(
        text, F.trim(F.regexp_replace(text, f"{SPACE_PATTERN}+", " "))
    )


def initcap_trim(text: Column) -> Column:
    """Trim spaces and capitalise each space-separated word: ``Post-viral Fatigue``."""
    return F.initcap(trim_spaces(text))


def capitalize_first(text: Column) -> Column:
    """Convert the first character to uppercase and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def clean_nullable_text(
    text: Column, case: Callable[[Column], Column] | None = None
) -> Column:
    """Strip text, preserving nulls. Apply ``case`` if given, otherwise replace ``''`` with null."""
    if case:
        return case(strip_text(text))
    return F.when(_has_visible_ascii_ends(text), text).otherwise(
        empty_to_null(_strip(text))
    )


def fill_text(value: Column) -> Column:
    """Cast to string, strip whitespace and replace null with an empty string."""
    return F.coalesce(strip_text(value.cast("string")), F.lit(""))


def has_text(text: Column) -> Column:
    """Check whether text contains a non-whitespace character. Returns false for null."""
    return F.coalesce(text.between("!", "~") | text.rlike(_VISIBLE), F.lit(False))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values unchanged."""
    return F.when(text.rlike(_VISIBLE), text)


def markers_to_null(text: Column, markers: Collection[str]) -> Column:
    """Replace values that exactly match one of ``markers`` with null, without stripping first."""
    return F.when(~text.isin(*markers), text) if markers else text


def split_person_name(name: Column) -> tuple[Column, Column]:
    """Return the first and last words. A single word is used for both; blank names return nulls."""
    words = F.regexp_extract_all(name, F.lit(f"{_VISIBLE}+"), 0)
    return F.get(words, 0), F.try_element_at(words, F.lit(-1))


def split_account(account: Column) -> tuple[Column, Column]:
    """Split an account on the first ``:`` into two stripped parts. Empty parts become null."""
    parts = F.split(account, ":", 2)
    return clean_nullable_text(F.get(parts, 0)), clean_nullable_text(F.get(parts, 1))


def account_levels(account: Column) -> Column:
    """Return the stripped, non-empty levels of a ``:``-separated path."""
    return F.filter(
        F.transform(F.split(account, ":"), strip_text), lambda level: level != ""
    )
