"""Case- and accent-insensitive text comparison. Whitespace and punctuation remain significant.

Text is folded once into a plain string, which Spark then hashes and sorts as bytes. Grouping on
a collated column instead runs the collator in every comparison and is several times slower.
"""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode Combining Diacritical Marks block.
_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase letter (Latin, Greek, Cyrillic) to its base letter."""
    base_letters = {}
    for letter in map(chr, range(0x00C0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if letter.islower() and marks and all(mark in _ACCENTS for mark in marks):
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()
_ACCENTED = "".join(_BASE_LETTERS) + _ACCENTS
_UNACCENTED = "".join(_BASE_LETTERS.values())

# Letters without a canonical decomposition, each followed by its one- or two-letter equivalent in
# Unicode's default collation.
_VARIANTS = dict("ªa ðd đd ħh ŀl łl ºo øo ſs ςσ".split())
_LIGATURES = "æae ȸdb ǆdz ǳdz ĳij ǉlj ỻll ǌnj œoe ȹqp ßss ƾts ƍzw".split()
_FOLDS = {
    letter: _VARIANTS.get(base, base) for letter, base in _BASE_LETTERS.items()
} | _VARIANTS


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def plain_lower(text: Column) -> Column:
    """Convert to lowercase and remove accents, keeping the text suitable for display."""
    lowered = F.lower(text)
    return F.when(_is_ascii(text), lowered).otherwise(
        F.translate(lowered, _ACCENTED, _UNACCENTED)
    )


def _fold_lowered(text: Column) -> Column:
    """Fold non-ASCII letters in lowercased text, which must not contain the delimiter ``T``."""
    unaccented = F.translate(text, "".join(_FOLDS) + _ACCENTS, "".join(_FOLDS.values()))
    # Expand all ligatures in one pass, using a lookahead into a lookup table appended after ``T``.
    ligature_pattern = f"([{''.join(entry[0] for entry in _LIGATURES)}])"
    with_lookup = F.concat(unaccented, F.lit("T" + "".join(_LIGATURES)))
    folded = F.regexp_replace(
        with_lookup, rf"{ligature_pattern}(?=[^T]*+T.*?\1(..))|T.*", "$2"
    )
    return F.when(_is_ascii(text), text).otherwise(folded)


def fold_text(text: Column) -> Column:
    """Return a case- and accent-insensitive comparison key.

    As in Unicode's default collation, ``ø`` and ``ł`` count as accented, ``ς`` maps to ``σ``, and
    ligatures such as ``ß`` and ``æ`` expand to two letters.
    """
    return _fold_lowered(F.lower(text))


def equals_any(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text equals any of ``values``, ignoring case and accents."""
    return fold_text(text).isin(*[fold_text(F.lit(value)) for value in values])


def starts_with(text: Column, prefix: str) -> Column:
    """Check whether the text starts with the literal ``prefix``, ignoring case and accents."""
    return fold_text(text).startswith(fold_text(F.lit(prefix)))


def fingerprint(columns: Iterable[Column]) -> Column:
    """Return a 32-byte SHA-256 row hash of the given string columns, ignoring case and accents.

    Values are lowercased first, so uppercase letters can serve as the delimiter and null marker
    without escaping, and the row can be folded as a single string.
    """
    values = [F.coalesce(F.lower(column), F.lit("N")) for column in columns]
    return F.unhex(F.sha2(_fold_lowered(F.concat_ws("S", *values)), 256))
