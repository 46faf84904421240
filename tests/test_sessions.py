from datetime import datetime
from itertools import product

import pytest

from clicksieve.operators.activity import campaign_events
from clicksieve.operators.sessions import (
    build_sessions,
    click_gaps,
    build_detailed_sessions,
    merge_sessions,
    time_slice,
)
from clicksieve.schemas import ACTIVITY, SESSIONS
from tests import by_hand
from tests.building import event, random_log, session, table
from tests.comparing import assert_same_rows

LOG = [
    *random_log(seed=5, size=900),
    *session(30, "closest across a minute's border", clicks=[1, 59.5, 60.25, 119]),
    *session(30, "across the change of clocks", opens=[30], clicks=[1800, 7300]),
    *session(30, "untimed only", opens=[None], clicks=[None, None]),
    *session(30, "many copies", clicks=[3, *[5] * 23, 9, None]),
    *[
        event(30, "clicks", 0, "around 1970", created_at=timestamp)
        for timestamp in (
            datetime(1969, 12, 31, 23, 59, 59, 500),
            datetime(1970, 1, 1),
            datetime.min,
        )
    ],
]


@pytest.fixture(scope="module")
def events(spark):
    return campaign_events(table(spark, ACTIVITY, LOG).repartition(5))


def test_sessions_match_brute_force(events):
    assert_same_rows(build_sessions(events), by_hand.sessions(LOG))


def test_merged_sessions_are_exact_unless_clicks_interleave(spark):
    clicks = [
        [],
        [None],
        [0],
        [4],
        [10],
        [13],
        [0, 10],
        [3, 5],
        [7, 30],
        [10, 12],
        [2, 2, 20],
    ]
    pairs = list(product(clicks, repeat=2))
    existing, incoming = (
        [row for pair in pairs for row in session(1, str(pair), [5 - side], pair[side])]
        for side in (0, 1)
    )
    session_dfs = [
        build_detailed_sessions(campaign_events(table(spark, ACTIVITY, log)))
        for log in (existing, incoming)
    ]
    merged = (
        merge_sessions(*session_dfs).select(*SESSIONS.names, "interleaved").collect()
    )
    for row, expected in zip(
        sorted(merged), sorted(by_hand.sessions(existing + incoming)), strict=True
    ):
        *other_fields, exact_gap, count = expected
        gap = max(row.min_clk_time_gap, exact_gap) if row.interleaved else exact_gap
        assert row[:-1] == (*other_fields, gap, count)


def test_click_gaps_match_brute_force(events):
    expected = []
    for key, rows in by_hand.group_events(LOG).items():
        timestamps = [
            row["created_at"] for row in rows if row["subject_type"] == "clicks"
        ]
        timestamps.sort(key=lambda ts: ts or datetime.max)
        for click_number, (prev_ts, ts) in enumerate(
            zip([None, *timestamps], timestamps), 1
        ):
            gap = (ts - prev_ts).total_seconds() if prev_ts and ts else None
            expected.append((*key, click_number, ts, gap))
    assert_same_rows(click_gaps(events, copies_per_block=4), expected)


def test_one_minute_burst_is_split_into_time_slices(spark):
    burst_df = spark.range(300_000).selectExpr(
        "'clicks' AS subject_type",
        "timestampadd(MICROSECOND, 200 * id + 193 * int(id = 4999), TIMESTAMP_NTZ '2025-01-01') "
        "AS event_time",
        "1L AS subscriber_id",
        "'A' AS email_id",
    )
    slice_counts_df = (
        burst_df.groupBy(time_slice(burst_df.event_time)).count().select("count")
    )
    assert_same_rows(slice_counts_df, [(5000,)] * 60)
    signals_df = build_sessions(burst_df).select("click_counts", "min_clk_time_gap")
    assert_same_rows(signals_df, [(300_000, 0.000007)])
