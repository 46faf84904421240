"""Test reports on eight synthetic subscribers against manually calculated results.

Subscriber 1 has human-like activity, and 2 has only opens. Subscribers 3, 4 and 5 are bots:
3 clicks without opening, 4 clicks five links within seconds, and 5, who is missing from the
subscriber table, clicks before opening in one session. Subscriber 6 has no sends and only clicks
with null timestamps, 7 has an undefined click-to-open rate, and 8 has no logged events and
duplicates 1's email address.
"""

from decimal import Decimal
from math import inf

import pytest

from clicksieve import Settings
from clicksieve.plans import (
    activity,
    engagement,
    features,
    sessions,
    subscribers,
    tuning,
    verdicts,
)
from clicksieve.schemas import COUNTERS
from tests.building import BASE_ID, at, create_data_dir, event, session, subscriber
from tests.comparing import assert_same_rows

SUBSCRIBER_ROWS = [
    subscriber(1, source="import", open_rate=50.0),
    subscriber(2, clicks=0, source="import"),
    subscriber(3, opens=0, clicks=3),
    subscriber(4, sent=30, opens=10, clicks=2, source=""),
    subscriber(6, sent=0, opens=4, clicks=4, source="Import"),
    subscriber(7, opens=0, clicks=0, source="api"),
    subscriber(8, sent=4, clicks=4, source="import", email="u1@example.org"),
]
LOG = [
    *session(1, "A", opens=[0], clicks=[60, 160]),
    *session(2, "A", opens=[0]),
    *session(2, "B", opens=[None]),
    *session(3, "A", clicks=[5]),
    *session(4, "B", opens=[0], clicks=[1, 2, 3, 4, 5]),
    *session(5, "A", opens=[0], clicks=[60]),
    *session(5, "C", opens=[10], clicks=[7.5]),
    *session(6, "A", clicks=[None, None]),
    event(7, "campaigns", 0),
]
EXPECTED = {
    subscribers.subscriber_cleaning_funnel: [
        (1, "raw", 7, 0),
        (2, "unique_email", 6, 1),
        (3, "sent", 5, 1),
        (4, "defined_ctor", 4, 1),
    ],
    sessions.session_value_counts: [
        (measure, Decimal(f"{observed:.6f}"), count, rank)
        for measure, counts in {
            "clks_b4_opn": {0: 6, 1: 2},
            "signed_latency": {60: 2, -2.5: 1, 1: 1},
            "opn_to_first_clk_gap": {60: 2, 1: 1},
        }.items()
        for rank, (observed, count) in enumerate(counts.items(), 1)
    ],
    sessions.sessions_without_click_gap: [(1, 3), (2, 1)],
    features.clickers_without_latency: [
        (BASE_ID + 3, 1.0, None, 1.0),
        (BASE_ID + 6, 0.0, None, 2.0),
    ],
    verdicts.rule_hit_counts: [
        ("rule_clks_b4_opn", 2, 2),
        ("rule_opn_to_clk", 1, 0),
        ("rule_min_clk_gap", 1, 0),
        ("rule_click_counts", 1, 0),
        ("any", 3, 2),
    ],
    verdicts.single_signal_metrics: [
        ("rule_clks_b4_opn", 3, 0, 1, 2, 1.0, 2 / 3, 0.8),
        ("rule_opn_to_clk", 3, 0, 2, 1, 1.0, 1 / 3, 0.5),
        ("rule_min_clk_gap", 3, 0, 2, 1, 1.0, 1 / 3, 0.5),
        ("rule_click_counts", 3, 0, 2, 1, 1.0, 1 / 3, 0.5),
        ("high_tier", 2, 1, 2, 1, 0.5, 1 / 3, 0.4),
    ],
    verdicts.bot_rate_by_tier: [
        ("low", 1, 0, 0, 0.0, 0.0),
        ("mid", 2, 2, 1, 0.5, 1 / 3),
        ("high", 2, 2, 1, 0.5, 1 / 3),
        ("none", 1, 1, 1, 1.0, 1 / 3),
    ],
    verdicts.bot_rate_by_source: [
        ("import", 3, 2, 0, 0.0),
        ("Import", 1, 1, 0, 0.0),
        ("api", 1, 0, 0, None),
        ("", 1, 1, 1, 1.0),
        (None, 1, 1, 1, 1.0),
    ],
    verdicts.scoring_coverage: [
        ("eligible", "clicks", 3),
        ("eligible", "opens_only", 1),
        ("eligible", "no_log", 1),
        ("ineligible", "clicks", 1),
        ("ineligible", "other_events", 1),
        ("unlisted", "clicks", 1),
    ],
    engagement.ctor_before_after_bots: [
        ("all", 5, 64, 25, 10, 40.0),
        ("bots", 2, 40, 10, 5, 50.0),
        ("without_bots", 3, 24, 15, 5, 100 / 3),
    ],
    engagement.campaign_clean_engagement: [
        ("A", 3, 4, 400 / 3, 2, 2, 100.0),
        ("B", 2, 1, 50.0, 1, 0, 0.0),
        ("C", 1, 1, 100.0, 0, 0, None),
    ],
    engagement.remove_bot_events: [
        ("opens", at(0), BASE_ID + 1, "A"),
        ("clicks", at(60), BASE_ID + 1, "A"),
        ("clicks", at(160), BASE_ID + 1, "A"),
        ("opens", at(0), BASE_ID + 2, "A"),
        ("opens", None, BASE_ID + 2, "B"),
        *[("clicks", None, BASE_ID + 6, "A")] * 2,
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("eight"),
        subscribers_raw=SUBSCRIBER_ROWS,
        activity_raw=LOG,
    )


def collect_relative_ids(df, column="subscriber_id"):
    return sorted({row[column] - BASE_ID for row in df.collect()})


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, data, job):
    assert_same_rows(job(spark, data), EXPECTED[job])


def test_long_metrics_preserve_nulls_and_infinity(spark, data):
    long_df = subscribers.subscriber_metrics_long(spark, data)
    counts = [(name, "count", value) for name, value in zip(COUNTERS, (10.0, 0.0, 3.0))]
    rates = [
        ("open_rate", "rate", None),
        ("click_rate", "rate", None),
        ("ctor", "rate", inf),
    ]
    assert long_df.count() == 4 * 6
    assert_same_rows(
        long_df.filter(long_df.id == BASE_ID + 3).drop("id"), counts + rates
    )


def test_null_patterns_include_counts_and_summary_statistics(spark, data):
    patterns = features.feature_null_patterns(spark, data)
    assert patterns.count() == 4 * 4
    assert_same_rows(
        patterns.filter("feature = 'click_counts_avg'").drop("feature"),
        [
            (False, False, False, 2, 2, 3.5, 4.5**0.5, 2.0, 2.75, 3.5, 4.25, 5.0),
            (False, True, False, 1, 1, 1.0, None, *[1.0] * 5),
            (True, True, False, 2, 2, 1.5, 0.5**0.5, 1.0, 1.25, 1.5, 1.75, 2.0),
            (True, True, True, 1, 0, *[None] * 7),
        ],
    )


def test_histogram_report_counts_excluded_infinite_rates(spark, data, output):
    subscribers.subscriber_histograms(spark, data, output.folder.path)
    assert output.load_report("subscriber_histograms") == {"infinite_rates_left_out": 1}


def test_approximate_fill_values_flag_same_bots(spark, data):
    assert collect_relative_ids(
        features.approx_filled_features(spark, data).filter("rule_bot = 1")
    ) == [3, 4, 5]


@pytest.mark.parametrize(
    "job", [verdicts.flag_bots_by_rules, features.approx_filled_features]
)
@pytest.mark.parametrize("setting", ["latency_fill", "gap_fill"])
def test_imputing_minimum_flags_subscribers_with_missing_values(
    spark, data, job, setting
):
    flags = job(spark, data, settings=Settings(**{setting: 0.0}))
    assert collect_relative_ids(flags.filter("rule_bot = 1")) == [2, 3, 4, 5, 6]


def test_min_sent_determines_subscriber_eligibility(spark, data):
    min_sent_10 = Settings(min_sent=10)
    min_sent_11 = Settings(min_sent=11)
    eligible = subscribers.eligible_subscribers(spark, data, settings=min_sent_10)
    assert collect_relative_ids(eligible, "id") == [1, 2, 3, 4]
    assert collect_relative_ids(
        subscribers.clean_subscribers(spark, data, settings=min_sent_11), "id"
    ) == [4]
    assert collect_relative_ids(
        activity.restrict_log_to_eligible(spark, data, settings=min_sent_11)
    ) == [4]


def test_sensitivity_to_each_setting(spark, data):
    expected = [
        ("min_sent", 1.0, 4, 2, 0, 0, 30.5, 99.01),
        ("min_sent", 20.0, 1, 1, 0, 0, 1.0, 1.0),
        ("min_sent", 99.0, 0, 0, 0, 0, None, None),
        ("latency_fill", 0.0, 4, 3, 1, 0, 1.0, 99.01),
        ("gap_fill", 0.0, 4, 3, 1, 0, 30.5, 1.0),
        ("rule_clks_b4_opn", 1.0, 4, 1, 0, 1, 30.5, 99.01),
        ("rule_opn_to_clk", 61.0, 4, 4, 2, 0, 30.5, 99.01),
        ("rule_min_clk_gap", 100.0, 4, 3, 1, 0, 30.5, 99.01),
        ("rule_click_counts", 1.5, 4, 3, 1, 0, 30.5, 99.01),
    ]
    values = {
        name: [row[1] for row in expected if row[0] == name] for name, *_ in expected
    }
    assert_same_rows(tuning.settings_sensitivity(spark, data, values=values), expected)
    with pytest.raises(ValueError, match="trees is none of"):
        tuning.settings_sensitivity(spark, data, values={"trees": [1]})


def test_backtest_compares_whole_sessions_before_and_after_cutoff(spark, tmp_path):
    log = [*session(1, "A", clicks=[0]), *session(1, "B", clicks=[1000])]
    log += [
        *session(2, "A", opens=[1500], clicks=[999]),
        *session(2, "B", opens=[2000]),
    ]
    log += [
        *session(3, "A", opens=[0]),
        *session(3, "B", opens=[1000], clicks=[1060, 1061]),
    ]
    log += [*session(4, "A", clicks=[0]), *session(4, "B", clicks=[None])]
    data = create_data_dir(tmp_path, activity_raw=log)
    # The only click gap after the cutoff (one second) is also imputed for subscribers 1 and 2.
    assert_same_rows(
        tuning.backtest_bot_flags(spark, data, cut=at(1000)),
        [
            ("rule_clks_b4_opn", 1, 1, 0, 1, 0.5, 1.0),
            ("rule_opn_to_clk", 3, 0, 0, 0, None, None),
            ("rule_min_clk_gap", 0, 0, 3, 0, None, 0.0),
            ("rule_click_counts", 3, 0, 0, 0, None, None),
            ("any", 0, 0, 1, 2, 1.0, 2 / 3),
        ],
    )
