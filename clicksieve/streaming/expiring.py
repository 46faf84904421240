"""Sessionize an unbounded stream with bounded state.

This makes two trade-offs compared with the other jobs. Sessions close after an inactivity timeout,
so a subscriber who returns to a campaign much later starts a new one. Events that arrive too late
are quarantined instead of counted.

The *watermark* is the highest per-batch median event time minus the allowed lateness. Using the
median stops a few bad timestamps from advancing it. Events at or after the watermark are buffered,
as out-of-order events may still arrive; older ones are merged into one fixed-size row per session.
"""

import json
import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    floor,
    lag,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clicksieve.functions.timing import epoch_minutes
from clicksieve.operators import sessions
from clicksieve.operators.activity import campaign_events
from clicksieve.operators.quantiles import OrderStatistics
from clicksieve.schemas import EVENTS, LONG, SESSION_KEY, SESSIONS, TEXT, TIME, schema
from clicksieve.small import create_literal_df
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import workspace
from clicksieve.sources.versions import Versions
from clicksieve.streaming import queries

CLOSED_SESSIONS = schema(SESSIONS, open_counts=LONG, started_at=TIME, ended_at=TIME)
NO_TIME = "no_time"
TOO_LATE = "too_late"
IN_THE_FUTURE = "in_the_future"

_NAME = "expiring_sessions"
_OPEN_SESSIONS = schema(sessions.SLICES, started_at=TIME, ended_at=TIME)
_WATERMARK_FILE = "_horizon.json"
_NO_WATERMARK = -(2**62)


class ExpiringSessions:
    """Append each session once it has closed.

    Args:
        idle: Inactivity timeout. A longer gap between events, at minute precision, ends a session.
        lateness: How far an event may lag behind the highest median event time of earlier batches.
        lead: How far an event's time may be ahead of its processing time in UTC. The default
            covers every time zone.
    """

    def __init__(
        self,
        output: Output,
        idle: timedelta = timedelta(days=14),
        lateness: timedelta = timedelta(days=7),
        lead: timedelta = timedelta(days=1),
    ) -> None:
        self._output = output
        self._idle, self._lateness, self._lead = (
            math.ceil(duration / timedelta(minutes=1))
            for duration in (idle, lateness, lead)
        )
        self._closed = output.table(f"{_NAME}/closed", CLOSED_SESSIONS)
        self._set_aside = output.table(
            f"{_NAME}/set_aside", schema(EVENTS, reason=TEXT)
        )
        self._state = Versions(output.folder / f"tables/{_NAME}/state")

    def start(self, log: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the streaming query on the raw activity log."""
        # In a stream, current_timestamp() is the batch start time, which is stable across replays.
        arrival = floor(unix_seconds(current_timestamp()) / 60)
        writer = campaign_events(log).withColumn("arrival", arrival).writeStream
        return [
            queries.start(
                writer.foreachBatch(self._on_batch), self._output, _NAME, every
            )
        ]

    def current(self) -> DataFrame:
        """Return the closed sessions with their first and last event times."""
        return self._closed.read()

    def unfinished(self) -> DataFrame:
        """Return the open sessions, finalized as if no more events will arrive."""
        _, buffered, open_sessions = self._load_state()
        return _finish(self._fold(buffered, open_sessions))

    def set_aside(self) -> DataFrame:
        """Return the quarantined events, each with its ``reason``."""
        return self._set_aside.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. State is committed last, so a replay gives the same result."""
        previous_versions = self._state.published()[-1:]
        if previous_versions and previous_versions[0].position == batch_id:
            return
        watermark, buffered, open_sessions = self._load_state()
        event_minute = _minute("event_time")
        reason = (
            when(event_minute.isNull(), NO_TIME)
            .when(event_minute < watermark, TOO_LATE)
            .when(event_minute > col("arrival") + self._lead, IN_THE_FUTURE)
        )
        with workspace(batch_df.sparkSession) as store:
            routed = store(batch_df.withColumn("reason", reason))
            on_time = routed.filter("reason IS NULL").select(*EVENTS.names)
            watermark = max(
                [watermark, *(m - self._lateness for m in _median_minute(on_time))]
            )
            events = buffered.union(on_time)
            merged = store(
                self._fold(events.filter(event_minute < watermark), open_sessions)
            )
            is_expired = _minute("ended_at") + self._idle < watermark

            if self._set_aside.position() != batch_id:
                self._set_aside.append(routed.filter("reason IS NOT NULL"), batch_id)
            if self._closed.position() != batch_id:
                self._closed.append(_finish(merged.filter(is_expired)), batch_id)
            with self._state.publish(position=batch_id) as folder:
                events.filter(event_minute >= watermark).write.parquet(
                    f"{folder.path}/waiting"
                )
                merged.filter(~is_expired).write.parquet(f"{folder.path}/open")
                folder.write_text(_WATERMARK_FILE, json.dumps(watermark))
        for version in previous_versions:
            self._state.remove_own_before(version.number)

    def _load_state(self) -> tuple[int, DataFrame, DataFrame]:
        """Return the watermark in epoch minutes, the buffered events and the open sessions."""
        spark = self._output.spark
        if not self._state.published():
            return _NO_WATERMARK, *(
                create_literal_df(spark, [], s) for s in (EVENTS, _OPEN_SESSIONS)
            )
        folder = self._state.latest()
        return (
            json.loads(folder.read_text(_WATERMARK_FILE)),
            spark.read.schema(EVENTS).parquet(f"{folder.path}/waiting"),
            spark.read.schema(_OPEN_SESSIONS).parquet(f"{folder.path}/open"),
        )

    def _fold(self, events: DataFrame, open_sessions: DataFrame) -> DataFrame:
        """Merge later events into the open sessions, starting a new session after each timeout."""
        slices = events.groupBy(
            *SESSION_KEY, sessions.time_slice(col("event_time"))
        ).agg(
            *sessions.slice_aggregates(),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
        key_window = Window.partitionBy(*SESSION_KEY).orderBy("started_at")
        gap_minutes = _minute("started_at") - lag(_minute("ended_at")).over(key_window)
        visit_window = Window.partitionBy(*SESSION_KEY, "visit").orderBy("started_at")
        last_click = F.max("last_clk_time").over(
            visit_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            open_sessions.union(slices.select(*_OPEN_SESSIONS.names))
            .withColumn("resumes", gap_minutes > self._idle)
            .withColumn("visit", count_if("resumes").over(key_window))
            .withColumn("gap_before", col("first_clk_time") - last_click)
            .groupBy(*SESSION_KEY, "visit")
            .agg(
                *sessions.joined_slices(),
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
            )
            .select(*_OPEN_SESSIONS.names)
        )


def _minute(col_name: str) -> Column:
    return epoch_minutes(col(col_name))


def _median_minute(events: DataFrame) -> list[int]:
    """Return the lower median event minute in a list, which is empty if there are no events."""
    minutes = OrderStatistics(
        events.select(_minute("event_time").alias("minute")), "minute"
    )
    return list(
        minutes.values_at({(): [(minutes.counts.get((), 0) - 1) // 2]}).values()
    )


def _finish(merged: DataFrame) -> DataFrame:
    return sessions.with_signals(merged).select(*CLOSED_SESSIONS.names)
