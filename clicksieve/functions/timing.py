"""Arithmetic on ``TIMESTAMP_NTZ`` event times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, floor, size, when, zip_with


def seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(18,6)").cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``."""
    return seconds(end - start)


def null_if_negative(gap: Column) -> Column:
    """Replace negative gaps with null, keeping zero."""
    return when(gap >= 0, gap)


def click_before_open(first_click: Column, first_open: Column) -> Column:
    """Return 1 if a click occurred strictly before the first open or without any open, else 0."""
    is_early = first_click.isNotNull() & (
        first_open.isNull() | (first_click < first_open)
    )
    return is_early.cast("int")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return _interval_since_epoch(timestamp).cast("long")


def epoch_minutes(timestamp: Column) -> Column:
    """Return whole minutes since the Unix epoch."""
    return floor(epoch_seconds(timestamp) / 60)


def smallest_gap(starts: Column, ends: Column) -> Column:
    """Return the shortest interval from one span's end to the next's start. Spans must be sorted."""
    next_starts = F.slice(starts, 2, size(starts))
    return array_min(zip_with(next_starts, ends, lambda start, end: start - end))


def _interval_since_epoch(timestamp: Column) -> Column:
    return timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")
