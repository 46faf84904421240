import pytest
from pyspark.sql.functions import col

from clicksieve.plans import incremental, verdicts
from clicksieve.schemas import FEATURES
from tests.building import (
    BASE_ID,
    activity_response,
    create_data_dir,
    entry,
    event,
    listing_response,
    session,
    subscriber,
)
from tests.comparing import assert_same_rows

STORED = [
    *session(1, "A", opens=[0], clicks=[60, 180]),
    *session(2, "A", clicks=[50]),
    *session(3, "A", opens=[0]),
]
LATE = [
    event(1, "clicks", 61),
    event(2, "opens", 10),
    event(4, "opens", 0),
    event(3, "email", 0),
]


def fetched(rows: list[dict]) -> list[dict]:
    """Build one activity response page per event."""
    return [
        activity_response(row["subscriber_id"] - BASE_ID, page, [entry(row)])
        for page, row in enumerate(rows, 1)
    ]


def test_subscriber_upsert_inserts_updates_and_deletes_idempotently(
    spark, tmp_path, output
):
    existing = [subscriber(1, status="junk"), subscriber(2, source="api")]
    existing += [subscriber(3), subscriber(4)]
    changes = [
        subscriber(2),
        subscriber(3, status="bounced"),
        subscriber(4, status=None),
    ]
    changes += [subscriber(5, status="junk"), subscriber(5, source="form")]
    changes += [subscriber(6, status="junk")]
    pages = [listing_response(1, None, None, changes)]
    data_dir = create_data_dir(
        tmp_path, subscribers_raw=existing, subscriber_pages=pages
    )
    for _ in range(2):
        merged_df = incremental.upsert_subscribers(spark, data_dir, output.folder.path)
        assert_same_rows(
            merged_df.select(col("id") - BASE_ID, "source", "outcome"),
            [(1, None, "kept"), (2, None, "replaced"), (5, "form", "inserted")],
        )


def test_merge_inserts_each_new_event_exactly_once(spark, tmp_path, output):
    modified_duplicate = STORED[0] | {"subject_type": "clicks"}
    pages = [*fetched([modified_duplicate, *LATE, LATE[0]]), activity_response(9, 1, 1)]
    data_dir = create_data_dir(
        tmp_path, activity_raw=[*STORED, STORED[1]], activity_pages=pages
    )
    expected = [
        (row["id"], row["subject_type"], "stored") for row in [*STORED, STORED[1]]
    ]
    expected += [(row["id"], row["subject_type"], "fetched") for row in LATE]
    for _ in range(2):
        merged_df = incremental.merge_refetched_activity(
            spark, data_dir, output.folder.path
        )
        assert_same_rows(merged_df.select("id", "subject_type", "origin"), expected)


def test_refresh_restarted_after_merge_matches_full_rebuild(
    spark, tmp_path, output, monkeypatch
):
    def refresh(name: str, late_events: list[dict]):
        data_dir = create_data_dir(
            tmp_path / name, activity_raw=STORED, activity_pages=fetched(late_events)
        )
        return incremental.refresh_features_incrementally(
            spark, data_dir, output.folder.path
        )

    def simulate_interruption(*_):
        raise InterruptedError

    refresh("first fetch", LATE[:1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "catch_up_features", simulate_interruption)
        refresh("second fetch", LATE)
    refreshed_df = refresh("restart", LATE)

    rebuilt_df = verdicts.flag_bots_by_rules(
        spark, create_data_dir(tmp_path, activity_raw=STORED + LATE)
    )
    expected = rebuilt_df.select(*FEATURES.names, "rule_bot").collect()
    assert_same_rows(refreshed_df.drop("touched"), expected)
    assert_same_rows(
        refreshed_df.filter("NOT touched").select("subscriber_id"), [(BASE_ID + 3,)]
    )
    features = output.table("raw_features", incremental.STORED_FEATURES)
    last_written_df = features.read_versions(features.versions()[-1:]).select(
        "subscriber_id"
    )
    assert_same_rows(last_written_df, [(BASE_ID + 2,), (BASE_ID + 4,)])
