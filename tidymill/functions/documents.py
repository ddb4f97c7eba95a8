"""Functions for reading JSON documents with missing fields or inconsistent types.

Documents are parsed into Spark's ``VARIANT``, which preserves each value's JSON type. A type
mismatch then affects only that value, whereas a typed schema would null the entire enclosing array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duplicate keys are valid JSON, but Spark only accepts them with this setting enabled.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "2147483647",
    "maxStringLen": "2147483647",
}
# Skipping content does not recurse, so unlike building a document it is safe at any nesting depth.
_UNLIMITED_DEPTH_OPTIONS = _STRICT_JSON_OPTIONS | {"maxNestingDepth": "2147483647"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Numbers whose text would not round-trip: fractions, exponents, -0 and very long integers.
_LOSSY_NUMBER = r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0|-?[1-9]\d{19,}+)(?=\s*+[,\]}])"
_UP_TO_LOSSY_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_LOSSY_NUMBER})[\d-][\d.eE+-]*+)*+)({_LOSSY_NUMBER})'


def parse_object(text: Column, name: Column | str = "a document") -> Column:
    """Parse a string containing exactly one JSON object, returning null for any other input.

    Numbers other than plain integers become strings to preserve their formatting. A valid object
    that exceeds Spark's limits (over 128 MiB or nested 1,000 deep) is never treated as malformed:
    it fails the query with an error that includes ``name``. Run the query with ``PARSER_SETTINGS``.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array that must end with a sentinel: the text's own hash, which it cannot contain.
    """
    sentinel = F.sha2(text, 256)
    quoted = F.regexp_replace(text, _UP_TO_LOSSY_NUMBER, '$1"$2"')

    def parse_wrapped(
        element: Column, element_type: str, options: dict[str, str]
    ) -> Column:
        wrapped = F.concat(
            F.lit("["), element, F.lit(',{"end mark":"'), sentinel, F.lit('"}]')
        )
        return F.from_json(wrapped, f"array<{element_type}>", options)

    def validate(elements: Column) -> Column:
        is_fully_parsed = text_at(F.get(elements, 1), "$['end mark']") == sentinel
        # This second parse only checks syntax, and runs only on rows where the first one failed.
        syntax_check = parse_wrapped(
            text, "struct<`end mark`: string>", _UNLIMITED_DEPTH_OPTIONS
        )
        is_valid = F.get(syntax_check, 1)["end mark"] == sentinel
        limit_error = F.raise_error(
            F.concat(F.lit(name), F.lit(" is valid but cannot be parsed"))
        )
        return F.when(is_fully_parsed, elements[0]).when(is_valid, limit_error)

    # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
    doc = F.transform(
        F.array(parse_wrapped(quoted, "variant", _STRICT_JSON_OPTIONS)), validate
    )[0]
    return F.when(text.rlike(r"\A\s*\{"), doc)


def member_at(document: Column, path: str) -> Column:
    """Return the value at a JSON path as a variant, or null if the path is missing."""
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column, *paths: str, default: str | None = None) -> Column:
    """Return the first non-null value among ``paths`` as a string, falling back to ``default``."""
    candidates = [F.try_variant_get(document, path, "string") for path in paths]
    return F.coalesce(*candidates, F.lit(default))


def integer_at(document: Column, path: str, default: int | None = None) -> Column:
    """Return the JSON integer at a path. Quoted numbers and fractions return ``default``."""
    value = member_at(document, path)
    integer = F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return F.coalesce(integer, F.lit(default))


def elements_at(document: Column, path: str) -> Column:
    """Return the array at a JSON path, or null if the value is missing or not an array."""
    return F.try_variant_get(document, path, "array<variant>")
