"""Strict parsing of strings into typed values.

A plain cast is too lenient for exports: it trims spaces, accepts a date as a timestamp and parses
``1d`` as a number. Each string is therefore validated against its type's format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from clicksieve.schemas import DOUBLE, INT, LONG, TEXT, TIME

_TYPE_PATTERNS = {
    INT: r"[-+]?\d+",
    LONG: r"[-+]?\d+",
    DOUBLE: r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d+)?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is invalid for that type."""
    if data_type == TEXT:
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")
