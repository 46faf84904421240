"""Parse event payloads, which are stored as Python literals rather than JSON.

Payloads contain dicts, lists, decimal numbers, ``None``, ``True``, ``False`` and single- or
double-quoted strings. Spark's JSON parser would reject payloads containing ``None`` and accept
trailing garbage, and a Python UDF would serialise the entire log out of the JVM, so this module
uses regular expressions instead.

Nearly every payload is a *simple* dict, which a single regex match validates and parses. The rest
are first *collapsed* by replacing every nested container with ``[]``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    concat_ws,
    conv,
    decode,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    overlay,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from clicksieve.functions.arrays import bind, prefix_sums

MISSING = "missing"
MALFORMED = "malformed"
DICT = "dict"
OTHER = "other"

# Repeated groups are possessive: Java matches them iteratively, so long input won't overflow the stack.
_HEX_ESCAPE = r"x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_ESCAPE = rf"\\(?:[0-7]{{1,3}}+|[^xuU]|{_HEX_ESCAPE})"
_STRING = "|".join(
    rf"{quote}[^{quote}\\\n\r]*(?:{quote}|(?:{_ESCAPE}[^{quote}\\\n\r]*)++{quote})"
    for quote in "'\""
)
_UNESCAPED = r"[^'\\\n\r]"
_INTEGER = r"[-+]?(?:[1-9]\d*+|0++)"
_FLOAT = r"[-+]?(?:(?:\d++\.\d*+|\.\d++)(?:[eE][-+]?\d++)?+|\d++[eE][-+]?\d++)"
_SCALAR = rf"(?:{_STRING}|None|True|False|{_FLOAT}|{_INTEGER})"
_VALUE = rf"(?:{_SCALAR}|\[\])"
_FLAT_DICT = rf"\{{\s*+(?:{_SCALAR}\s*+:\s*+{_VALUE}\s*+(?:,\s*+|(?=\}})))*+\}}"
_FLAT_LIST = rf"\[\s*+(?:{_VALUE}\s*+(?:,\s*+|(?=\])))*+\]"
_FLAT_CONTAINER = rf"(?:{_FLAT_DICT}|{_FLAT_LIST})"

# Matches a bracket and the text up to the next one. A malformed string consumes the remaining input.
_BRACKET_SEGMENT = (
    rf"""\G\s*+([\[\]{{}}](?:{_STRING}|[^'"\[\]{{}}]++|['"](?s:.*+))*+)"""
)
_NON_NULL_VALUE = rf":\s*+(?!None){_SCALAR}"
_NEXT_NON_NULL_VALUE = (
    rf"""\G((?:{_STRING}|[^'":]++|(?!{_NON_NULL_VALUE}):)*+){_NON_NULL_VALUE}"""
)
_ENTRY = rf"\G\s*+[{{,]\s*+({_SCALAR})\s*+:\s*+({_VALUE})"

# Single-character escape letters and their corresponding control characters.
_ESCAPE_LETTERS = "abfnrtv"
_CONTROL_CHARACTERS = "\a\b\f\n\r\t\v"


def extract_id_fast(payload: Column, key: str) -> Column:
    """Extract the id at a top-level key of a simple dict, or an empty string if there is none.

    A dict is simple if it uses Python's ``repr`` format, has no escapes in its keys or the id,
    and nests values at most one level deep. Any other payload returns null and must be parsed with
    :func:`parse_properties`.
    """
    # One group captures a quoted id, an unquoted id or "" for None, so the last duplicate key wins.
    quoted = rf"(?<='){_UNESCAPED}+(?=')"
    unquoted = r"(?<!')(?:[1-9]\d*+(?=[,}])|(?=None))"
    target_entry = rf"'{key}': '?+({quoted}|{unquoted})(?:'|None)?+"
    other_entry = rf"'(?!{key}'){_UNESCAPED}*': (?:{_SCALAR}|{_FLAT_CONTAINER})"
    dict_pattern = rf"\A\{{(?:(?:{target_entry}|{other_entry})(?:, |(?=\}})))*+\}}\z"
    return get(regexp_extract_all(payload, lit(dict_pattern), 1), 0)


def parse_properties(payload: Column, keys: Sequence[str]) -> Column:
    """Parse any payload into a struct of ``payload_kind`` and the id at each given top-level key.

    The kind is ``dict``, ``other`` (a non-dict literal), ``malformed`` or ``missing``. An id is a
    decoded string or a full-precision integer; any other value becomes null. Duplicate keys
    keep the last value.
    """

    def build_struct(kind: Column, entries: Column) -> Column:
        ids = [_parse_id(entries[key]).alias(key) for key in keys]
        return struct(kind.alias("payload_kind"), *ids)

    return _parse_payload(payload, build_struct)


def top_level_entries(payload: Column) -> Column:
    """Return a map of top-level string keys to unparsed values, or null for non-dict payloads."""
    return _parse_payload(payload, lambda kind, entries: entries)


def payload_shape(payload: Column) -> Column:
    """Replace non-``None`` scalar dict values with 0, giving a shape that many events share."""
    return regexp_replace(payload, _NEXT_NON_NULL_VALUE, "$1: 0 ")


def json_as_payload(json_text: Column) -> Column:
    """Convert JSON to a Python literal, the payload format used in the raw log."""
    for json_keyword, python_keyword in {
        "null": "None",
        "true": "True",
        "false": "False",
    }.items():
        pattern = (
            rf'\G((?:{_STRING}|[^"ntf]++|(?!{json_keyword})[ntf])*+){json_keyword}'
        )
        json_text = regexp_replace(json_text, pattern, f"$1{python_keyword}")
    return json_text


def _parse_payload(
    payload: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Parse a payload of any depth and pass its kind and top-level entries to ``extract``."""

    def classify(collapsed: Column) -> Column:
        is_dict = collapsed.rlike(rf"\A\s*+{_FLAT_DICT}\s*+\z")
        kind = (
            when(collapsed.isNull(), MISSING)
            .when(is_dict, DICT)
            .when(collapsed.rlike(rf"\A\s*+(?:{_FLAT_LIST}|{_SCALAR})\s*+\z"), OTHER)
            .otherwise(MALFORMED)
        )
        return bind(
            when(is_dict, _parse_entries(collapsed)),
            lambda entries: extract(kind, entries),
        )

    return bind(_collapse_nested(payload), classify)


def _collapse_nested(payload: Column) -> Column:
    """Replace each nested container with ``[]``, or return an empty string if any is malformed.

    The payload is split once on brackets. Sorting the segments by depth makes each container's
    segments contiguous, so a single regex match can validate all nesting levels.
    """

    def is_opening(segment: Column) -> Column:
        return segment.startswith("[") | segment.startswith("{")

    def flatten(segments: Column) -> Column:
        def tag_segment(depth: Column, index: Column) -> Column:
            current = segments[index]
            following = get(segments, index + 1)
            start = when(is_opening(current), current).otherwise(
                overlay(current, lit("[]"), 1, 1)
            )
            end = when(~is_opening(following), left(following, lit(1)))
            return struct(
                depth.alias("depth"), index, concat_ws("", start, end).alias("text")
            )

        depth_deltas = transform(
            segments, lambda x: when(is_opening(x), 1).otherwise(-1)
        )
        return sort_array(transform(prefix_sums(depth_deltas), tag_segment))

    def get_top_level(sorted_segments: Column) -> Column:
        def join_segments(predicate: Callable[[Column], Column]) -> Column:
            return array_join(
                F.filter(sorted_segments, lambda x: predicate(x.depth)).text, ""
            )

        has_single_root = join_segments(lambda depth: depth < 1).rlike(r"\A\[\]\s*+\z")
        is_valid = join_segments(lambda depth: depth > 1).rlike(
            rf"\A{_FLAT_CONTAINER}*+\z"
        )
        return when(
            has_single_root & is_valid, join_segments(lambda depth: depth == 1)
        ).otherwise("")

    return bind(
        regexp_extract_all(payload, lit(_BRACKET_SEGMENT), 1),
        lambda segments: when(
            size(segments) > 2, bind(flatten(segments), get_top_level)
        ).otherwise(payload),
    )


def _parse_entries(collapsed: Column) -> Column:
    keys, values = (
        reverse(regexp_extract_all(collapsed, lit(_ENTRY), n)) for n in (1, 2)
    )
    decoded_keys = transform(
        keys, lambda key: when(_is_string(key), _decode_string(key))
    )

    def deduplicate_entries(pair: Column) -> Column:
        unique_keys = array_compact(array_distinct(pair[0]))
        positions = transform(
            unique_keys, lambda key: array_position(pair[0], key).cast("int")
        )
        return map_from_arrays(
            unique_keys, transform(positions, lambda i: get(pair[1], i - 1))
        )

    return bind(array(decoded_keys, values), deduplicate_entries)


def _parse_id(value: Column) -> Column:
    canonical_integer = regexp_replace(value, r"\A(?:[-+]?0*(?=0\z)|\+)", "")
    return when(_is_string(value), _decode_string(value)).when(
        value.rlike(rf"\A{_INTEGER}\z"), canonical_integer
    )


def _is_string(value: Column) -> Column:
    return value.startswith("'") | value.startswith('"')


def _decode_string(quoted: Column) -> Column:
    body = substring(quoted, 2, length(quoted) - 2)
    tokens = regexp_extract_all(body, lit(rf"{_ESCAPE}|[^\\]+"), 0)
    unescaped = array_join(transform(tokens, _decode_escape), "")
    return when(quoted.contains("\\"), unescaped).otherwise(body)


def _decode_escape(piece: Column) -> Column:
    def decode_code_point(hex_digits: Column) -> Column:
        code = lpad(lower(hex_digits), 8, "0")
        is_surrogate = code.between("0000d800", "0000dfff")
        return when(is_surrogate, "\ufffd").otherwise(decode(unhex(code), "UTF-32"))

    escape_body = substring(piece, 2, 9)
    return (
        when(piece.rlike(r"\A\\[xuU]"), decode_code_point(substring(piece, 3, 8)))
        .when(piece.rlike(r"\A\\[0-7]"), decode_code_point(conv(escape_body, 8, 16)))
        .when(piece == "\\\n", "")
        .when(
            piece.rlike(rf"""\A\\[{_ESCAPE_LETTERS}\\'"]"""),
            translate(escape_body, _ESCAPE_LETTERS, _CONTROL_CHARACTERS),
        )
        .otherwise(piece)
    )
