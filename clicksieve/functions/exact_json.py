"""Parse JSON with Spark's built-in parser while preserving numeric precision and value types.

When reading values as strings, Spark unquotes strings and round-trips numbers through doubles, so
``"5"`` looks like ``5`` and long numbers lose precision. :func:`mark_values` first wraps numbers
and booleans in marker-prefixed strings, and also marks strings that look like objects or arrays.
The ``as_*`` functions take a value that was read as a string from marked JSON.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    decode,
    from_json,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from clicksieve.functions.arrays import bind

# Randomly generated per process to avoid collisions with input data.
_MARKER = f"~{uuid.uuid4().hex[:12]}~"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_OPEN_BRACKET = r"[\[{]|\\u00[57][bB]"
_UNQUOTED_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|true|false"
_PASSTHROUGH_TOKEN = (
    rf'[^"\dtf-]++|"(?!{_OPEN_BRACKET}){_STRING_BODY}"|"{_STRING_BODY}"(?=\s*+:)'
)
_NEXT_VALUE_TO_MARK = rf'(?s)\G((?:{_PASSTHROUGH_TOKEN})*+)(?:({_UNQUOTED_SCALAR})|"({_STRING_BODY})")(?!\s*+:)'


def mark_values(json_text: Column) -> Column:
    """Add markers to JSON values. The result is well-formed if and only if the input is."""
    return regexp_replace(json_text, _NEXT_VALUE_TO_MARK, f'$1"{_MARKER}$2$3"')


def parse_marked(marked_json: Column, schema: StructType | str) -> Column:
    """Parse marked JSON using a schema with string leaves. Duplicate keys keep the last value."""
    return from_json(marked_json, schema, _STRICT_JSON_OPTIONS)


def as_object(value: Column, schema: StructType | str) -> Column:
    """Parse a JSON object using ``schema``, or return null for any other type."""
    return parse_marked(when(value.startswith("{"), value), schema)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(~_is_nested(value) & ~_is_unquoted_scalar(value), as_scalar(value))


def as_scalar(value: Column) -> Column:
    """Return a string's value or a number's original text, so quoted and unquoted ids match."""
    return replace(value, lit(_MARKER))


def as_id(value: Column) -> Column:
    """Return a string or full-precision integer as text, or null for any other type."""
    integer = regexp_extract(value, rf"\A{_MARKER}(?:-(?=0))?+(-?\d++)\z", 1)
    return coalesce(as_string(value), nullif(integer, lit("")))


def as_json(value: Column) -> Column:
    """Serialise a value back to unmarked JSON, preserving nulls."""
    unwrapped = regexp_replace(value, rf'"{_MARKER}([-\w.+]++)"', "$1")
    array_json = to_json(array(as_scalar(value)))
    return (
        when(_is_nested(value), bind(as_scalar(unwrapped), _join_surrogates))
        .when(_is_unquoted_scalar(value), as_scalar(value))
        .when(value.isNotNull(), substring(array_json, 2, length(array_json) - 2))
    )


def _join_surrogates(json_text: Column) -> Column:
    """Decode the surrogate pair escapes Spark emits above U+FFFF; only JSON parsers merge them."""
    tokens = regexp_extract_all(
        json_text, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++"), 0
    )

    def decode_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\uD"), character).otherwise(token)

    decoded = array_join(transform(tokens, decode_token), "")
    return when(json_text.contains("\\uD"), decoded).otherwise(json_text)


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def _is_unquoted_scalar(value: Column) -> Column:
    return value.startswith(_MARKER) & ~substring(value, len(_MARKER) + 1, 1).isin(
        "{", "["
    )
