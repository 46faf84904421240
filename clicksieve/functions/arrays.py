"""Helpers for building expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions across conditional branches or inside
    higher-order functions, so a string would otherwise be split again for each of its tokens.
    """
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, adding the partial sums at offsets 1, 2, 4 and so on. Appending one
    sum at a time would copy the array for each element, which takes quadratic time.
    """

    def add_shifted(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, add_shifted)

    return bind(numbers.cast("array<long>"), scan)
