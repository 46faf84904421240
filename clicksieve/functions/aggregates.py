"""Aggregate expressions for reports. Each returns 0 rather than null on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match ``condition``."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def duplicate_count(column: str) -> Column:
    """Count duplicates beyond each value's first occurrence, treating nulls as equal."""
    return (
        count("*") - count_distinct(column) - (count("*") > count(column)).cast("int")
    )


def mismatch_count(left: str, right: str) -> Column:
    """Count the rows where two columns differ or either is null."""
    return count("*") - count_if(col(left) == col(right))
