"""Click-to-open rates (CTOR) and the scanner risk tiers derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit, signum, try_divide, when

from clicksieve.config import HIGH, LOW, MID


def ctor(clicks: Column, opens: Column) -> Column:
    """Return a subscriber's click-to-open rate as an uncapped percentage.

    Clicks without any opens are the strongest scanner signal, so they return infinity rather
    than null. The rate is null only for 0/0 or missing counts.
    """
    signed_infinity = signum(clicks) * float("inf")
    return when((opens == 0) & (clicks != 0), signed_infinity).otherwise(
        try_divide(clicks, opens) * 100
    )


def pooled_ctor(clicks: Column, opens: Column) -> Column:
    """Return a group's click-to-open rate as a percentage, or null if it has no opens."""
    return try_divide(clicks * 100.0, opens)


def ctor_tier(rate: Column, cutoff: float) -> Column:
    """Return ``low`` for 0, ``high`` at or above the cutoff, ``mid`` in between, otherwise null."""
    return when(rate == 0, LOW).when(rate >= cutoff, HIGH).when(rate > 0, MID)


def percent_text(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage such as ``16.00%``, rounding half to even."""
    basis_points = try_divide(
        count.cast("decimal(19,0)") * 10_000, total.cast("decimal(19,0)")
    )
    percent = (bround(basis_points) / 100).cast("decimal(22,2)")
    return concat(percent.cast("string"), lit("%"))
