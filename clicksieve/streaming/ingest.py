"""Streaming ingestion of activity from API responses or the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from clicksieve.operators.activity import (
    decode_payloads,
    is_campaign_event,
    is_malformed,
)
from clicksieve.schemas import ACTIVITY_PAGES, EVENTS, LONG, SLIM_ACTIVITY, TEXT, schema
from clicksieve.session import ROCKSDB_STATE, configured
from clicksieve.sources.output import Output
from clicksieve.sources.pages import expand_activity, is_usable, parse_responses
from clicksieve.streaming.queries import RoutedSink

_KEPT, _SET_ASIDE = "kept", "set_aside"
_EVENTS_WITH_ID = schema(id=LONG, **{field.name: field.dataType for field in EVENTS})


class PageIngest:
    """Ingest events from incoming activity responses, deduplicating across fetches.

    A refetch can return an event of any age, so no watermark bounds the deduplication state.
    That state is distributed evenly across the cluster and stored off-heap in RocksDB.
    """

    def __init__(self, output: Output) -> None:
        self._sink = RoutedSink(output, "ingested_activity")

    def start(
        self, responses: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming query on activity responses."""
        # Each unusable response becomes one placeholder record. Only these keep request metadata.
        request_cols = [
            name for name in ACTIVITY_PAGES.names if name != "subscriber_id"
        ]
        parsed = parse_responses(responses).withColumns(
            {
                "records": coalesce("records", array(lit("{}"))),
                "outcome": when(is_usable(), _KEPT).otherwise(_SET_ASIDE),
                **{name: when(~is_usable(), col(name)) for name in request_cols},
            }
        )
        events = expand_activity(parsed).filter(isnotnull("id") | ~is_usable())
        events = events.select(
            *SLIM_ACTIVITY.names, *request_cols, "problem", "outcome"
        )
        deduplicated = events.dropDuplicates([*SLIM_ACTIVITY.names, "request_id"])
        with configured(responses.sparkSession, ROCKSDB_STATE):
            return [self._sink.start(deduplicated, every)]

    def current(self) -> DataFrame:
        """Return the events ingested so far."""
        return self._sink.read(_KEPT, SLIM_ACTIVITY)

    def set_aside(self) -> DataFrame:
        """Return the responses quarantined as unusable, each with its ``problem``."""
        return self._sink.read(_SET_ASIDE, schema(ACTIVITY_PAGES, problem=TEXT))


class EventCleaner:
    """Append campaign opens and clicks from the log stream, including late and duplicate events."""

    def __init__(self, output: Output) -> None:
        self._sink = RoutedSink(output, "clean_events")

    def start(self, log: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the streaming query on the raw activity log."""
        events = (
            decode_payloads(log)
            .filter(is_campaign_event() | is_malformed())
            .withColumnsRenamed({"created_at": "event_time", "campaign_id": "email_id"})
            .select(
                *_EVENTS_WITH_ID.names,
                when(is_malformed(), col("properties")).alias("properties"),
                when(is_malformed(), _SET_ASIDE).otherwise(_KEPT).alias("outcome"),
            )
        )
        return [self._sink.start(events, every)]

    def current(self) -> DataFrame:
        """Return the events cleaned so far, including their ids."""
        return self._sink.read(_KEPT, _EVENTS_WITH_ID)

    def set_aside(self) -> DataFrame:
        """Return the quarantined events of any type, with their malformed payloads."""
        quarantined = self._sink.read(
            _SET_ASIDE, schema(_EVENTS_WITH_ID, properties=TEXT)
        )
        return quarantined.drop("email_id")
