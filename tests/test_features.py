import math

import pytest

from clicksieve import Settings, Thresholds
from clicksieve.operators.labels import RULE_NAMES
from clicksieve.plans import engagement, features, sql, verdicts
from clicksieve.plans.subscribers import SAMPLE
from clicksieve.schemas import CLEAN_SUBSCRIBERS, CLICK_GAP, FEATURES, LATENCY
from clicksieve.sources.inputs import read_activity_log
from tests.building import BASE_ID, create_data_dir, event, session
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

# Synthetic log in which each subscriber exercises one rule, threshold or source of nulls.
LOG = [
    *session(1, "A", opens=[0], clicks=[60, 180]),
    *session(1, "B", opens=[0]),
    *session(2, "A", opens=[10], clicks=[0, 30]),
    *session(2, "B", opens=[0], clicks=[40]),
    *session(3, "A", clicks=[0, 0, 1]),
    *session(4, "A", opens=[0, 50]),
    *session(5, "A", opens=[0], clicks=[0]),
    *session(6, "A", opens=[0], clicks=[104, 100]),
    *session(7, "A", opens=[0], clicks=[30, 40, 50, 60, 70]),
    *session(8, "A", opens=[0], clicks=[2, 7, 12, 17]),
    event(9, "campaigns", 0),
    event(9, "Opens", 0),
    event(9, "clicks", 0, properties="{'automation_id': '3'}"),
    event(9, "opens", 0, properties="[]"),
    event(9, "opens", 0, properties="{'campaign_id': 'A"),
]
FILLED = [
    (BASE_ID + 1, 0.0, 60.0, 120.0, 2.0),
    (BASE_ID + 2, 0.5, 40.0, 30.0, 1.5),
    (BASE_ID + 3, 1.0, 35.0, 0.0, 3.0),
    (BASE_ID + 4, 0.0, 35.0, 115.5, 0.0),
    (BASE_ID + 5, 0.0, 0.0, 115.5, 1.0),
    (BASE_ID + 6, 0.0, 100.0, 4.0, 2.0),
    (BASE_ID + 7, 0.0, 30.0, 10.0, 5.0),
    (BASE_ID + 8, 0.0, 2.0, 5.0, 4.0),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("log"), activity_raw=LOG)


@pytest.fixture(scope="module")
def present_values(medium_data):
    """Return each feature's sorted non-null values before imputation."""
    names, rows = run_sql(medium_data, sql.build_query("raw_subscriber_features"))
    return {
        n: sorted(v for v in values if v is not None)
        for n, values in zip(names, zip(*rows))
    }


def get_triggered_rules(flags_df) -> dict[int, list[int]]:
    return {
        row.subscriber_id
        - BASE_ID: [n for n, name in enumerate(RULE_NAMES, 1) if row[name]]
        for row in flags_df.filter("rule_bot = 1").collect()
    }


def is_near_rank(estimate: float, values: list[float], quantile: float) -> bool:
    low, high = ((quantile + error) * (len(values) - 1) for error in (-0.002, 0.002))
    return values[math.floor(low)] <= estimate <= values[math.ceil(high)]


def test_features_are_built_exported_and_reported(spark, data, output):
    assert_same_rows(
        features.build_subscriber_features(spark, data, output.folder.path), FILLED
    )
    assert_same_rows(output.load_csv(features.SUBSCRIBER_FEATURES, FEATURES), FILLED)
    fill_values = output.load_report(features.SUBSCRIBER_FEATURES)["fill_values"]
    assert fill_values == pytest.approx(
        {"latency": 35, "click_gap": 115.5, "click_count": 0}
    )
    assert output.load_report("payloads") == {"opens_and_clicks": 33, "malformed": 1}


@pytest.mark.parametrize("log", [[], LOG[-1:]], ids=["empty", "only malformed"])
def test_log_without_sessions_produces_no_features(spark, tmp_path, output, log):
    data_dir = create_data_dir(tmp_path, activity_raw=log)
    assert features.build_subscriber_features(
        spark, data_dir, output.folder.path
    ).isEmpty()
    assert output.load_report("payloads")["malformed"] == len(log)


def test_rule_thresholds_are_exclusive(spark, data):
    flags_df = verdicts.flag_bots_by_rules(spark, data)
    assert get_triggered_rules(flags_df) == {2: [1], 3: [1, 3], 5: [2], 6: [3], 7: [4]}
    assert_same_rows(
        flags_df.filter("NOT has_click_signal").select("subscriber_id"),
        [(BASE_ID + 4,)],
    )


def test_imputed_value_can_trigger_rule_with_custom_threshold(spark, data):
    settings = Settings(thresholds=Thresholds(1, 36, 0, 9))
    flags_df = verdicts.flag_bots_by_rules(spark, data, settings=settings)
    assert get_triggered_rules(flags_df) == {3: [2], 4: [2], 5: [2], 7: [2], 8: [2]}


def test_all_null_feature_stays_null_and_triggers_no_rules(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, activity_raw=session(1, "A", opens=[0]))
    expected = (BASE_ID + 1, 0.0, None, None, 0.0, False, False, False, False, 0, False)
    assert_same_rows(verdicts.flag_bots_by_rules(spark, data_dir), [expected])


def test_deduplication_changes_verdict_only_for_refetched_click(spark, tmp_path):
    refetched = session(1, "A", opens=[0], clicks=[60, 180])
    simultaneous = session(2, "A", opens=[0], clicks=[60, 60])
    data_dir = create_data_dir(
        tmp_path, activity_raw=[*refetched, refetched[-1], *simultaneous]
    )
    assert_same_rows(
        verdicts.repeated_event_impact(spark, data_dir),
        [(BASE_ID + 1, 1, 0.0, 3.0, 0, 120.0, 2.0)],
    )


def test_sample_features_are_imputed_from_sample_only(
    spark, small_data, tmp_path, output
):
    settings = Settings(quotas={"low": 10, "mid": 10, "high": 15})
    features_df = features.build_sample_features(
        spark, small_data, output.folder.path, settings=settings
    )
    ids = {row.id for row in output.load_csv(SAMPLE, CLEAN_SUBSCRIBERS).collect()}
    log = read_activity_log(spark, small_data).toArrow().to_pylist()
    sample_dir = create_data_dir(
        tmp_path, activity_raw=[r for r in log if r["subscriber_id"] in ids]
    )
    assert len(ids) == 35
    assert_matches_sql(
        features_df, sample_dir, sql.build_query("build_subscriber_features")
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_data, present_values):
    rows = features.approx_feature_quantiles(spark, medium_data).collect()
    assert len(rows) == 20
    for feature, pct, count, estimate in rows:
        assert count == len(present_values[feature])
        assert is_near_rank(estimate, present_values[feature], pct / 100)


def test_approx_imputation_changes_only_missing_values(
    spark, medium_data, present_values
):
    rows = features.approx_filled_features(spark, medium_data).collect()
    imputations = [(LATENCY, "latency_filled", 0.5), (CLICK_GAP, "gap_filled", 0.99)]
    for feature, flag_col, quantile in imputations:
        (fill_value,) = {row[feature] for row in rows if row[flag_col]}
        assert is_near_rank(fill_value, present_values[feature], quantile)
        observed_values = sorted(row[feature] for row in rows if not row[flag_col])
        assert observed_values == pytest.approx(present_values[feature])


def test_approx_reach_is_close_to_exact_count(spark, medium_data):
    query = sql.build_query("exact_event_reach")
    exact_counts = {row[:3]: row[3] for row in run_sql(medium_data, query)[1]}
    rows = engagement.approx_event_reach(spark, medium_data).collect()
    assert {row[:3]: row.subscribers for row in rows} == pytest.approx(
        exact_counts, rel=0.03
    )
