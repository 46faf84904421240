"""Incrementally update sessions, verdicts and scores to match the batch jobs on the same log.

Each micro-batch is aggregated into partial sessions, which are merged with the stored ones, and
only changed rows are written. This is exact except when a late click falls between two earlier
ones. To handle that case, click times are also stored. They go in a table rather than Spark's
state store, where a high-volume session would be a single value of unbounded size.

Sessions and clicks are bucketed by campaign, because a micro-batch mostly touches the few most
recent campaigns. Subscriber features are stored as running sums and updated with the deltas from
changed sessions. A micro-batch therefore reads only the buckets of the campaigns it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.activity import campaign_events, is_click
from clicksieve.operators.features import (
    SIGNAL_SUMS_SCHEMA,
    FeatureSet,
    signal_sums,
    with_means,
)
from clicksieve.operators.forest import Detector
from clicksieve.operators.labels import FLAG_COLUMNS
from clicksieve.operators.sessions import (
    build_sessions,
    build_detailed_sessions,
    merge_sessions,
)
from clicksieve.schemas import (
    DOUBLE,
    EVENTS,
    FEATURES,
    INT,
    SESSION_KEY,
    SESSIONS,
    TIME,
    schema,
)
from clicksieve.sources.buckets import BucketedTable
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import materialize, workspace
from clicksieve.streaming import queries

BUCKETS = 16

_BY_CAMPAIGN = ["email_id", "subscriber_id"]
_STORED_SESSIONS = schema(SESSIONS, last_clk_time=TIME)


class SessionTracker:
    """Incrementally update the sessions table. Sessions never close and late events always count.

    Args:
        buckets: Number of buckets, fixed for a given output directory. Use several times the
            number of campaigns in a typical micro-batch.
    """

    name = "live_sessions"

    def __init__(self, output: Output, *, buckets: int = BUCKETS) -> None:
        self._output, self._buckets = output, buckets
        self._clicks = self._table("clicks", EVENTS, _BY_CAMPAIGN, unique=False)
        self._sessions = self._table(
            "sessions", _STORED_SESSIONS, _BY_CAMPAIGN, unique=True
        )

    def start(self, log: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the streaming query on the raw activity log."""
        writer = campaign_events(log).writeStream.foreachBatch(self._on_batch)
        return [queries.start(writer, self._output, self.name, every)]

    def current(self) -> DataFrame:
        """Return the sessions as of the last micro-batch."""
        return self._sessions.read().select(*SESSIONS.names)

    def _table(
        self, name: str, table_schema: StructType, key: list[str], unique: bool
    ) -> BucketedTable:
        folder = self._output.folder / f"tables/{self.name}/{name}"
        return BucketedTable(folder, table_schema, key, self._buckets, unique=unique)

    def _on_batch(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently, since Spark may replay it after a restart.

        Each table records its last batch id. Sessions commit last, so a replay sees them unchanged.
        """
        if self._sessions.position() == batch_id:
            return
        with workspace(events.sparkSession) as store:
            events = store(events)
            if self._clicks.position() != batch_id:
                self._clicks.write(events.filter(is_click()), batch_id)
            batch_sessions = store(build_detailed_sessions(events))
            before = store(self._sessions.read_matching(batch_sessions))
            after = store(merge_sessions(before, batch_sessions))
            if not (interleaved := after.filter("interleaved")).isEmpty():
                after = store(self._with_exact_gaps(after, interleaved))
            self._on_change(before, after, batch_id)
            self._sessions.write(after, batch_id)

    def _with_exact_gaps(self, merged: DataFrame, interleaved: DataFrame) -> DataFrame:
        rebuilt = build_sessions(self._clicks.read_matching(interleaved))
        exact_gaps = rebuilt.select(
            *SESSION_KEY, col("min_clk_time_gap").alias("exact_gap")
        )
        return merged.join(exact_gaps, SESSION_KEY, "left").withColumn(
            "min_clk_time_gap", coalesce("exact_gap", "min_clk_time_gap")
        )

    def _on_change(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Subclass hook that receives the affected sessions before and after the merge."""


class FeatureTracker(SessionTracker):
    """Incrementally update each subscriber's features, without imputation."""

    name = "live_features"
    columns = FEATURES

    def __init__(self, output: Output, *, buckets: int = BUCKETS) -> None:
        super().__init__(output, buckets=buckets)
        table_schema = StructType([*self.columns, *SIGNAL_SUMS_SCHEMA])
        self._subscribers = self._table(
            "subscribers", table_schema, ["subscriber_id"], unique=True
        )

    def current(self) -> DataFrame:
        """Return one row per subscriber with a session, as of the last micro-batch."""
        return self._subscribers.read().select(*self.columns.names)

    def _on_change(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        if self._subscribers.position() == batch_id:
            return
        sum_cols = SIGNAL_SUMS_SCHEMA.names
        stored = self._subscribers.read_matching(
            after.select("subscriber_id").distinct()
        )
        retractions = signal_sums(before).withColumns(
            {name: -col(name) for name in sum_cols}
        )
        terms = (
            stored.select("subscriber_id", *sum_cols)
            .union(retractions)
            .union(signal_sums(after))
        )
        sums = terms.groupBy("subscriber_id").agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in SIGNAL_SUMS_SCHEMA
            ]
        )
        self._subscribers.write(self._complete(with_means(sums)), batch_id)

    def _complete(self, features: DataFrame) -> DataFrame:
        return features


class VerdictTracker(FeatureTracker):
    """Incrementally update the rule verdicts. Later events can set or clear a flag."""

    name = "live_verdicts"

    def __init__(
        self, output: Output, settings: Settings = DEFAULTS, *, buckets: int = BUCKETS
    ) -> None:
        super().__init__(output, buckets=buckets)
        self._settings = settings

    def current(self) -> DataFrame:
        """Return imputed features, rule flags and verdicts as of the last micro-batch.

        Each batch changes the imputation values for all subscribers, so they are applied on read.
        """
        features = FeatureSet.from_stored(
            materialize(super().current()), self._settings
        )
        return features.flagged(self._settings.thresholds).select(*FLAG_COLUMNS)


class ScoreTracker(FeatureTracker):
    """Rescore the subscribers in each micro-batch with a pretrained detector."""

    name = "live_scores"
    columns = schema(FEATURES, bot_score=INT, bot_probability=DOUBLE)

    def __init__(
        self, output: Output, detector: Detector, *, buckets: int = BUCKETS
    ) -> None:
        super().__init__(output, buckets=buckets)
        self._detector = detector

    def _complete(self, features: DataFrame) -> DataFrame:
        return self._detector.score(features)
