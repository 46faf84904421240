from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clicksieve import Settings, Thresholds
from clicksieve.operators.activity import campaign_events
from clicksieve.operators.features import FeatureSet, subscriber_features
from clicksieve.operators.labels import FLAG_COLUMNS
from clicksieve.plans.training import train_on_rules
from clicksieve.schemas import ACTIVITY, ACTIVITY_PAGES, SESSIONS
from clicksieve.sources.buckets import BucketedTable
from clicksieve.sources.versions import Versions
from clicksieve.streaming import expiring, trackers
from clicksieve.streaming.expiring import ExpiringSessions
from clicksieve.streaming.ingest import EventCleaner, PageIngest
from clicksieve.streaming.queries import read_landing
from tests import by_hand
from tests.building import (
    BASE_ID,
    activity_response,
    at,
    event,
    random_log,
    session,
    table,
    write_rows,
)
from tests.comparing import assert_same_rows

HOUR = 3600


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to one landing file and runs a job until it catches up."""

    def write_and_run(job, rows: list[dict], schema=ACTIVITY):
        landing_dir = tmp_path / "landing"
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", schema, rows
        )
        for query in job.start(
            read_landing(spark, str(landing_dir), schema, files_per_batch=1)
        ):
            query.awaitTermination()
        return job

    return write_and_run


def test_page_ingest_deduplicates_events(deliver, output):
    entry_1 = {"id": "1", "subject_type": "opens"}
    entry_2 = {"id": "2"}
    failed = activity_response(1, 2, [{"id": "9"}], http_status=500)
    deliver(
        PageIngest(output),
        [activity_response(1, 1, [entry_1, entry_1, {}]), failed],
        ACTIVITY_PAGES,
    )
    next_batch = [
        activity_response(1, 2, [entry_1, entry_2]),
        activity_response(2, 1, [entry_2]),
    ]
    job = deliver(PageIngest(output), next_batch, ACTIVITY_PAGES)
    stored_df = job.current().select("id", "subscriber_id")
    assert_same_rows(stored_df, [(1, BASE_ID + 1), (2, BASE_ID + 1), (2, BASE_ID + 2)])
    assert_same_rows(job.set_aside(), [(*failed.values(), "request_failed")])


def test_dedup_state_uses_rocksdb_regardless_of_session_config(
    spark, deliver, output, tmp_path
):
    deliver(
        PageIngest(output), [activity_response(1, 1, [{"id": "1"}])], ACTIVITY_PAGES
    )
    offsets_file = tmp_path / "output/checkpoints/ingested_activity/offsets/0"
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_event_cleaner_keeps_duplicates_and_quarantines_malformed_rows(deliver, output):
    click = event(1, "clicks", 500)
    untimed = event(1, "opens", None)
    # The payload is intentionally truncated.
    malformed = event(2, "campaigns", 0, properties="{'campaign_id': '")
    deliver(EventCleaner(output), [click, malformed, event(1, "campaigns", 0)])
    job = deliver(EventCleaner(output), [click, untimed])
    assert_same_rows(
        job.current().select("id"), [(row["id"],) for row in (click, click, untimed)]
    )
    quarantined_df = job.set_aside().select("id", "properties")
    assert_same_rows(quarantined_df, [(malformed["id"], malformed["properties"])])


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("unwritten", ["clicks", "subscribers", "sessions"])
def test_restart_after_mid_batch_failure_does_not_double_count(
    spark, deliver, output, monkeypatch, unwritten
):
    def write_or_fail(self, df, batch_id, original_write=BucketedTable.write):
        return (
            stop()
            if self._folder.path.endswith(unwritten)
            else original_write(self, df, batch_id)
        )

    log = random_log(seed=8, size=450)
    deliver(trackers.FeatureTracker(output), log[:150])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BucketedTable, "write", write_or_fail)
        deliver(trackers.FeatureTracker(output), log[150:300])
    job = deliver(trackers.FeatureTracker(output), log[300:])
    expected_df = subscriber_features(table(spark, SESSIONS, by_hand.sessions(log)))
    assert_same_rows(job.current(), expected_df.collect())


def test_in_order_events_do_not_rebuild_sessions_from_stored_clicks(
    deliver, output, monkeypatch
):
    monkeypatch.setattr(trackers, "build_sessions", stop)
    log = sorted(
        random_log(seed=9, size=450), key=lambda row: row["created_at"] or at(200)
    )
    for end in (150, 300, 450):
        job = deliver(trackers.SessionTracker(output), log[end - 150 : end])
        assert_same_rows(job.current(), by_hand.sessions(log[:end]))


def test_small_batch_reads_and_writes_only_affected_buckets(
    spark, deliver, output, tmp_path
):
    def list_data_files():
        return set((tmp_path / "output/tables").rglob("*.parquet"))

    def create_job():
        return trackers.FeatureTracker(output, buckets=1024)

    history = random_log(seed=3, size=100)
    recent = session(99, "Z", opens=[0], clicks=[10, 90])
    deliver(create_job(), history)
    # Intentionally corrupt the existing data files so that reading any of them would fail.
    original_contents = {file: file.read_bytes() for file in list_data_files()}
    for file in original_contents:
        file.write_bytes(b"spoilt")
    out_of_order = [event(99, "clicks", 13, "Z")]
    for rows in (recent, out_of_order):
        deliver(create_job(), rows)

    assert len(list_data_files() - original_contents.keys()) == 2 * 3
    for file, content in original_contents.items():
        assert file.read_bytes() == b"spoilt"
        file.write_bytes(content)
    all_sessions_df = table(
        spark, SESSIONS, by_hand.sessions(history + recent + out_of_order)
    )
    assert_same_rows(
        create_job().current(), subscriber_features(all_sessions_df).collect()
    )


def test_late_events_can_clear_and_set_bot_flags(spark, deliver, output):
    early = [
        *session(1, "A", clicks=[50]),
        *session(2, "A", opens=[0], clicks=[60, 180]),
    ]
    early += [*session(2, "B", opens=[0]), *session(3, "A", opens=[0])]
    early += session(4, "A", opens=[0], clicks=[60, 900])
    late = [event(1, "opens", 10), event(2, "clicks", 61)]
    for rows, flagged_id in [(early, 1), (late, 2)]:
        verdicts_df = deliver(trackers.VerdictTracker(output), rows).current()
        bots_df = verdicts_df.filter("rule_bot = 1").select("subscriber_id")
        assert_same_rows(bots_df, [(BASE_ID + flagged_id,)])
    batch_features = FeatureSet.from_events(
        campaign_events(table(spark, ACTIVITY, early + late))
    )
    assert_same_rows(
        verdicts_df,
        batch_features.flagged(Thresholds()).select(*FLAG_COLUMNS).collect(),
    )


def test_streaming_scores_match_batch_scores(spark, deliver, output):
    sessions = [
        session(n, "A", opens=[0], clicks=[9, 9 + n / 2][: n % 4]) for n in range(30)
    ]
    log = [row for session_events in sessions for row in session_events]
    features = FeatureSet.from_events(campaign_events(table(spark, ACTIVITY, log)))
    detector = train_on_rules(
        features.filled(), features.fill, Settings(trees=9)
    ).detector
    for rows in (log[::2], log[1::2]):
        job = deliver(trackers.ScoreTracker(output, detector), rows)
    assert detector.forest is not None
    assert_same_rows(job.current(), detector.score(features.raw).collect())


def test_idle_sessions_expire_and_late_events_are_quarantined(deliver, output):
    def create_job():
        return ExpiringSessions(
            output, idle=timedelta(hours=1), lateness=timedelta(hours=2)
        )

    first_session = session(1, "A", clicks=[30, 59.5, 200, 200.25 + HOUR / 2])
    slightly_late = session(1, "A", opens=[10], clicks=[60.5])
    second_session = session(1, "A", opens=[5 * HOUR], clicks=[5 * HOUR + 9] * 2)
    invalid_events = session(1, "A", opens=[None], clicks=[31])
    invalid_events += [
        event(1, "opens", 0, created_at=ts) for ts in (datetime.min, datetime.max)
    ]

    assert deliver(create_job(), first_session).current().isEmpty()
    deliver(create_job(), slightly_late + second_session)
    job = deliver(create_job(), invalid_events + session(2, "A", opens=[9 * HOUR]))
    expected = by_hand.sessions(first_session + slightly_late) + by_hand.sessions(
        second_session
    )
    assert_same_rows(job.current().select(*SESSIONS.names), expected)
    reasons = ["no_time", "too_late", "too_late", "in_the_future"]
    quarantined_df = job.set_aside().select("event_time", "reason")
    assert_same_rows(
        quarantined_df,
        [(row["created_at"], reason) for row, reason in zip(invalid_events, reasons)],
    )
    assert_same_rows(job.unfinished().select("subscriber_id"), [(BASE_ID + 2,)])


def test_bad_timestamps_do_not_affect_other_events_and_active_session_uses_one_state_row(
    spark, deliver, output, monkeypatch
):
    def create_job():
        return ExpiringSessions(
            output, idle=timedelta(hours=1), lateness=timedelta(minutes=10)
        )

    clicks = session(
        1, "A", clicks=[minute * 60 + (minute == 70) / 4 for minute in range(300)]
    )
    next_month = event(2, "opens", 30 * 24 * HOUR)
    deliver(
        create_job(),
        [
            *clicks[:100],
            next_month,
            event(3, "opens", 0, created_at=datetime(2250, 1, 1)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(expiring, "_finish", stop)
        deliver(create_job(), [*clicks[100:200], event(4, "opens", None)])
    job = deliver(create_job(), clicks[200:])

    assert_same_rows(
        job.set_aside().select("reason"), [("in_the_future",), ("no_time",)]
    )
    expected = by_hand.sessions([*clicks, next_month])
    assert_same_rows(job.unfinished().select(*SESSIONS.names), expected)
    state_dir = Versions(output.folder / "tables/expiring_sessions/state").latest().path
    row_counts = [
        spark.read.parquet(f"{state_dir}/{part}").count()
        for part in ("open", "waiting")
    ]
    assert row_counts == [1, 51 + 10 + 1]
