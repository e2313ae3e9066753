"""Strict JSON parsing and validation.

Spark's JSON functions stop after the first value, so they all accept ``{"a": 1} oops``. The text
is therefore wrapped in an envelope with a trailing checksum:
``{"body": [<text>], "seal": <hash of the text>}``. The parser reaches the checksum, with exactly
one element in the body, only if the text is exactly one JSON value. The text cannot close the
envelope early because it cannot contain its own hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches the start of the parser's output for a non-string value.
_NON_STRING_PATTERN = r'\A(?:[-0-9\[{"]|true\z|false\z)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strictly valid JSON value; null for null input.

    The parser skips over the value without materializing it, whatever its type or depth: once as
    an object member and once as an array's contents. Only a single value is valid in both places.
    """
    members = F.concat(
        F.lit('"member":'), text, F.lit(',"element":['), text, F.lit("]")
    )
    return F.when(text.isNotNull(), F.size(_parse_envelope(text, members)) == 1)


def parse_json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of strings; null unless ``text`` is a valid JSON object.

    Strings are unescaped and other values are returned as JSON text, with floats reformatted (see
    ``restore_number_literals``). Missing keys and JSON nulls both yield null. Keys are
    case-sensitive, and duplicate keys resolve to the last value.
    """
    fields = ", ".join(f"`{key}`: string" for key in keys)
    members = F.concat(F.lit('"body":['), text, F.lit("]"))
    bodies = _parse_envelope(text, members, f"body array<struct<{fields}>>")["body"]
    return F.get(F.get(F.filter(bodies, lambda body: F.size(body) == 1), 0), 0)


def has_key(text: Column, key: str) -> Column:
    """Check whether a JSON object has the top-level key, even if its value is null."""
    without_nulls = F.replace(text, F.lit("null"), F.lit("true"))
    return _parse_field(without_nulls, key.replace("null", "true")).isNotNull()


def restore_number_literals(text: Column, key: str, value: Column) -> Column:
    """Restore the original number formatting from ``text`` in ``value``.

    ``value`` is the ``parse_json_fields`` result for ``key``. The parser converts fractional
    numbers to doubles, so if the value may contain one, the object is reparsed with every number
    quoted between two markers, which are then stripped.
    """
    marker = F.concat(F.lit("#"), F.xxhash64(text).cast("string"), F.lit("#"))
    number_pattern = (
        rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}")*+)(-?[0-9][0-9.eE+-]*+)'
    )
    replacement = F.concat(F.lit('$1"<'), marker, F.lit("$2"), marker, F.lit('>"'))
    marker_pattern = F.concat(F.lit('"?<'), marker, F.lit("|"), marker, F.lit('>"?'))
    marked = _parse_field(F.regexp_replace(text, number_pattern, replacement), key)
    return F.when(
        value.rlike(_NON_STRING_PATTERN), F.regexp_replace(marked, marker_pattern, "")
    ).otherwise(value)


def json_string_or_null(text: Column, key: str, value: Column) -> Column:
    """Return ``value`` if it was a JSON string in ``text``, otherwise null.

    ``value`` is the ``parse_json_fields`` result for ``key``. If its type is ambiguous, the object
    is reparsed with a one-letter prefix added to every string.
    """
    prefixed = F.regexp_replace(text, f'"({_STRING_BODY_PATTERN})"', '"s$1"')
    return F.when(
        ~value.rlike(_NON_STRING_PATTERN)
        | _parse_field(prefixed, f"s{key}").startswith("s"),
        value,
    )


def parse_integer(value: Column, integer_type: str) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as an integer.

    Anything else yields null and is never rounded: fractions, ``12.0``, words, non-ASCII digits
    and numbers that overflow the type.
    """
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast(integer_type))


def _parse_field(text: Column, key: str) -> Column:
    return F.from_json(text, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]


def _parse_envelope(text: Column, members: Column, *ddl_fields: str) -> Column:
    """Parse ``members`` in an envelope, returning a one-struct array, or an empty one if invalid."""
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit("{"), members, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    parsed = F.from_json(
        envelope,
        ", ".join([*ddl_fields, "seal bigint", "unparsed string"]),
        _STRICT_JSON_OPTIONS,
    )
    # Filtering a one-element array lets several conditions share a single parse.
    return F.filter(
        F.array(parsed), lambda x: x["unparsed"].isNull() & (x["seal"] == checksum)
    )
