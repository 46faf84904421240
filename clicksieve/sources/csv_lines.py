"""Parse and validate CSV exports stored as numbered lines.

Exports differ in column order and contain malformed records. Spark's CSV reader applies one
header to all files and silently repairs bad quoting, so the lines are split here instead, and
each file's columns are resolved against its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from clicksieve.functions.parsing import parse_value
from clicksieve.operators.joins import join_lookup
from clicksieve.schemas import TEXT

BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"
OUTCOMES = [BAD_HEADER, BAD_SHAPE, BAD_VALUE, ACCEPTED]

_QUOTED_FIELD = r'(?<=")[^"]*(?:""[^"]*)*+(?=",)'
_UNQUOTED_FIELD = r'(?<!")[^",]*(?=,)'
_END_SENTINEL = r'(?<!")"\z'
_FIELD = rf'\G(?:"(?!\z))?+({_QUOTED_FIELD}|{_UNQUOTED_FIELD}|{_END_SENTINEL})"?+,?+'


def validate_lines(
    lines: DataFrame, columns: StructType, required: Sequence[str]
) -> DataFrame:
    """Return one row per record, with its ``line``, validation ``outcome`` and typed columns.

    Line 1 of a file is its header, and every other non-empty line is a record. The outcome is
    the first that applies: ``bad_header`` (no header, or a missing or duplicate column),
    ``bad_shape`` (malformed quoting or the wrong number of fields), ``bad_value`` (the field
    named in ``bad_column`` is invalid for its type, or required and empty), ``accepted``.
    """
    records = lines.filter((col("line_no") != 1) & (col("line") != ""))
    tokenized = _with_fields(
        join_lookup(records, _parse_headers(lines, columns), ["file_id"], "left")
    )
    format_error = when(isnull("width"), BAD_HEADER).when(
        ~_is_well_quoted() | (size("fields") != col("width")), BAD_SHAPE
    )
    raw_cols = [
        get("fields", get("places", i)).alias(f"_{f.name}")
        for i, f in enumerate(columns)
    ]
    projected = tokenized.select(
        *lines.columns, format_error.alias("_problem"), *raw_cols
    )

    typed = projected.withColumns(
        {f.name: _value(col(f"_{f.name}"), f.dataType) for f in columns}
    )
    first_invalid_col = when(isnotnull("_problem"), lit(None).cast(TEXT))
    for name in [f.name for f in columns if f.dataType != TEXT or f.name in required]:
        needs_value = (col(f"_{name}") != "") | (name in required)
        first_invalid_col = first_invalid_col.when(needs_value & isnull(name), name)
    validated = typed.withColumn("bad_column", first_invalid_col)
    outcome = coalesce(
        "_problem", when(isnull("bad_column"), ACCEPTED).otherwise(BAD_VALUE)
    )
    return validated.select(
        *lines.columns, outcome.alias("outcome"), "bad_column", *columns.names
    )


def _parse_headers(lines: DataFrame, columns: StructType) -> DataFrame:
    """Return the field count (``width``) and column indices (``places``) of each valid header."""
    headers = _with_fields(lines.filter("line_no = 1")).filter(_is_well_quoted())
    names = lit(columns.names)
    width = size("fields")
    is_valid = forall(
        names, lambda name: size(array_remove("fields", name)) == width - 1
    )
    indices = transform(
        names, lambda name: array_position("fields", name).cast("int") - 1
    )
    return headers.filter(is_valid).select(
        "file_id", width.alias("width"), indices.alias("places")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, stripping outer quotes and appending a sentinel.

    The sentinel is a lone quote, which is never a valid field. Matching stops at the first
    misplaced quote, so only well-formed lines end with the sentinel.
    """
    fields = regexp_extract_all(concat("line", lit(',"')), lit(_FIELD), 1)
    # The explode prevents a filter on the fields from being pushed down and run on every line.
    return lines.withColumn("fields", explode(array(fields)))


def _is_well_quoted() -> Column:
    return try_element_at("fields", lit(-1)).eqNullSafe('"')


def _value(field: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return when(field != "", replace(field, lit('""'), lit('"')))
    return parse_value(field, data_type)
