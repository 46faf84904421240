"""Sessionize events by subscriber and campaign, with no inactivity timeout.

Computing click gaps requires sorted clicks, but a shared mailbox can skew a large fraction of
the log into one session, too much to sort in one task. Sessions are therefore split into
one-second *slices*. Slices are sorted independently, and only one summary row per slice reaches
the task that computes gaps across slice boundaries. Both steps are bounded: a slice has at most
a million distinct timestamps, and a session has at most one slice per second.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DayTimeIntervalType

from clicksieve.functions.timing import (
    click_before_open,
    null_if_negative,
    epoch_seconds,
    seconds,
    seconds_between,
    smallest_gap,
)
from clicksieve.operators.activity import is_click, is_open
from clicksieve.schemas import LONG, SESSION_KEY, SESSIONS, TEXT, TIME, schema
from clicksieve.sources.scratch import materialize

DUPLICATES_PER_BLOCK = 10_000
# Summary schema for one slice or several consecutive slices.
SLICES = schema(
    subscriber_id=LONG,
    email_id=TEXT,
    first_clk_time=TIME,
    last_clk_time=TIME,
    first_opn_time=TIME,
    opens=LONG,
    clicks=LONG,
    smallest_gap=DayTimeIntervalType(),
)

_NULL_TIME_SLICE = 2**62


def build_sessions(events: DataFrame) -> DataFrame:
    """Return one row per subscriber and campaign with first event times and four timing signals."""
    return build_detailed_sessions(events).select(*SESSIONS.names)


def build_detailed_sessions(events: DataFrame) -> DataFrame:
    """Build sessions that also include ``last_clk_time`` and ``open_counts``."""
    slice_id = time_slice(when(is_click(), col("event_time")))
    slices = events.groupBy(*SESSION_KEY, slice_id).agg(*slice_aggregates())
    previous_click = lag("last_clk_time").over(
        Window.partitionBy(*SESSION_KEY).orderBy("slice")
    )
    slices_with_gaps = slices.withColumn(
        "gap_before", col("first_clk_time") - previous_click
    )
    return with_signals(slices_with_gaps.groupBy(*SESSION_KEY).agg(*joined_slices()))


def merge_sessions(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge each new session with its stored state. Both inputs must have ``last_clk_time``.

    Where the two click time ranges overlap (``interleaved``), ``min_clk_time_gap`` is only
    an upper bound, and the exact value must be recomputed from the click events.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"stored.{name}"), col(f"added.{name}")

    first_clicks = get_column_pair("first_clk_time")
    last_clicks = get_column_pair("last_clk_time")
    counts = get_column_pair("click_counts")
    boundary_gap = seconds(
        greatest(first_clicks[1] - last_clicks[0], first_clicks[0] - last_clicks[1])
    )
    min_gap = least(
        *get_column_pair("min_clk_time_gap"), null_if_negative(boundary_gap)
    )
    merged_df = (
        new_df.alias("added")
        .join(stored_df.alias("stored"), SESSION_KEY, "left")
        .select(
            *SESSION_KEY,
            least(*first_clicks).alias("first_clk_time"),
            greatest(*last_clicks).alias("last_clk_time"),
            least(*get_column_pair("first_opn_time")).alias("first_opn_time"),
            coalesce(counts[0] + counts[1], *counts).alias("click_counts"),
            min_gap.alias("min_clk_time_gap"),
            ((boundary_gap < 0) & (min_gap > 0)).alias("interleaved"),
        )
    )
    return with_open_signals(merged_df)


def time_slice(timestamp: Column) -> Column:
    return epoch_seconds(timestamp).alias("slice")


@functools.cache
def slice_aggregates() -> tuple[Column, ...]:
    """Return the per-slice event aggregates. Click times are deduplicated before the shuffle."""
    click_time = when(is_click(), col("event_time"))
    distinct_times = collect_set(click_time)
    min_gap = when(
        count(click_time) > size(distinct_times), expr("INTERVAL '0' SECOND")
    ).when(
        size(distinct_times) > 1,
        smallest_gap(sort_array(distinct_times), sort_array(distinct_times)),
    )
    return (
        F.min(click_time).alias("first_clk_time"),
        F.max(click_time).alias("last_clk_time"),
        F.min(when(is_open(), col("event_time"))).alias("first_opn_time"),
        count_if(is_open()).alias("opens"),
        count_if(is_click()).alias("clicks"),
        min_gap.alias("smallest_gap"),
    )


@functools.cache
def joined_slices() -> tuple[Column, ...]:
    """Return aggregates that merge slices. Each slice needs its first click's ``gap_before``."""
    return (
        F.min("first_clk_time").alias("first_clk_time"),
        F.max("last_clk_time").alias("last_clk_time"),
        F.min("first_opn_time").alias("first_opn_time"),
        F.sum("opens").alias("opens"),
        F.sum("clicks").alias("clicks"),
        F.min(least("smallest_gap", "gap_before")).alias("smallest_gap"),
    )


def with_signals(summaries: DataFrame) -> DataFrame:
    """Derive the signal columns from session-level summaries.

    A session without clicks gets a null click count rather than 0, which excludes it from the
    subscriber's average.
    """
    totals = {
        "open_counts": col("opens"),
        "click_counts": nullif("clicks", lit(0)),
        "min_clk_time_gap": seconds(col("smallest_gap")),
    }
    return with_open_signals(
        summaries.withColumns(totals).drop("opens", "clicks", "smallest_gap")
    )


def with_open_signals(sessions: DataFrame) -> DataFrame:
    """Add the click-before-open flag and the seconds from first open to first click."""
    first_click = col("first_clk_time")
    first_open = col("first_opn_time")
    return sessions.withColumns(
        {
            "clks_b4_opn": click_before_open(first_click, first_open),
            "opn_to_first_clk_gap": null_if_negative(
                seconds_between(first_open, first_click)
            ),
        }
    )


def click_gaps(
    events: DataFrame, copies_per_block: int = DUPLICATES_PER_BLOCK
) -> DataFrame:
    """Return each click with its number in the session and the seconds since the previous click.

    Clicks with null timestamps sort last. Clicks with the same timestamp are aggregated into one
    row with a count, then exploded again at the end.
    """
    slice_id = coalesce(epoch_seconds(col("event_time")), lit(_NULL_TIME_SLICE))
    slice_key = [*SESSION_KEY, "slice"]
    timestamp_counts = materialize(
        events.filter(is_click())
        .groupBy(*SESSION_KEY, "event_time")
        .agg(count("*").alias("copies"))
        .withColumn("slice", slice_id)
    )

    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slice")
    slice_offsets = timestamp_counts.groupBy(*slice_key).agg(
        (F.sum(F.sum("copies")).over(session_window) - F.sum("copies")).alias(
            "clicks_before"
        ),
        lag(F.max("event_time")).over(session_window).alias("time_before"),
    )

    slice_window = Window.partitionBy(*slice_key).orderBy("event_time")
    previous_time = coalesce(lag("event_time").over(slice_window), "time_before")
    last_click_no = col("clicks_before") + F.sum("copies").over(slice_window)
    # A sort-merge join leaves the rows partitioned by slice, as the window requires.
    numbered_df = timestamp_counts.join(slice_offsets.hint("merge"), slice_key).select(
        *SESSION_KEY,
        "event_time",
        (last_click_no - col("copies") + 1).alias("first_no"),
        last_click_no.alias("last_no"),
        seconds_between(previous_time, col("event_time")).alias("gap"),
    )

    gap = when(col("click_no") == col("first_no"), col("gap")).when(
        isnotnull("event_time"), 0.0
    )
    return _explode_clicks(numbered_df, copies_per_block).select(
        *SESSION_KEY, "click_no", "event_time", gap.alias("gap_seconds")
    )


def _explode_clicks(numbered_df: DataFrame, block_size: int) -> DataFrame:
    """Explode ``first_no`` through ``last_no``, in blocks to spread large ranges across tasks."""
    block_start = explode(sequence("first_no", "last_no", lit(block_size)))
    blocks = numbered_df.withColumn("block", block_start).repartition(
        *SESSION_KEY, "block"
    )
    block_end = least(col("block") + (block_size - 1), "last_no")
    return blocks.withColumn("click_no", explode(sequence("block", block_end)))
