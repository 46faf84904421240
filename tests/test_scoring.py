import pytest

from clicksieve import Settings
from clicksieve.plans import exports, scoring, sql, stages, training
from clicksieve.schemas import SCORES
from tests import by_hand
from tests.building import (
    BASE_ID,
    activity_response,
    create_data_dir,
    entry,
    listing_response,
    session,
    subscriber,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def rule_bot(medium_data) -> dict[int, int]:
    return dict(run_sql(medium_data, sql.build_query("rule_verdicts"))[1])


def stop(*_, **__):
    raise InterruptedError


def write_landing_pages(folder, num_subscribers: int) -> str:
    """Write synthetic responses where every third subscriber is a bot and the first is inactive."""
    subscribers = [
        subscriber(n, status="active" if n else "junk") for n in range(num_subscribers)
    ]
    logs = [
        session(
            n,
            "A",
            opens=[10],
            clicks=[60 + n, 200 + 2 * n] if n % 3 else [0, 1, 2, 3, 4],
        )
        for n in range(num_subscribers)
    ]
    return create_data_dir(
        folder,
        subscriber_pages=[listing_response(1, None, None, subscribers)],
        activity_pages=[
            activity_response(n, 1, [*map(entry, log)]) for n, log in enumerate(logs)
        ],
    )


def test_all_subscribers_are_scored_consistently_with_rules(
    spark, medium_data, output, rule_bot
):
    scores_df = scoring.score_subscribers(spark, medium_data, output.folder.path)
    unscored_df = scores_df.drop("bot_score", "bot_probability")
    assert_matches_sql(
        unscored_df, medium_data, sql.build_query("subscribers_to_score")
    )
    rows = scores_df.collect()
    assert all(row.bot_score == (0.5 < row.bot_probability <= 1) for row in rows)
    labels = [rule_bot[row.subscriber_id] for row in rows]
    assert by_hand.f1(labels, [row.bot_score for row in rows]) >= 0.95

    flagged_ids = {row.subscriber_id for row in rows if row.bot_score}
    assert_same_rows(output.load_csv(scoring.BOT_SCORES, SCORES), rows)
    assert output.load_report(scoring.BOT_SCORES)["flagged"] == len(flagged_ids)
    assert len(output.load_report("training_sample_labels")["clusters"]) == 2
    metrics = output.load_report("training_sample_metrics")["metrics"]
    assert [row["label_set"] for row in metrics] == ["A", "B"]

    eligible_rows = run_sql(medium_data, sql.build_query("eligible_counters"))[1]
    rates = [
        100 * sum(clicks for *_, clicks in group) / sum(opens for *_, opens, _ in group)
        for group in (
            eligible_rows,
            [row for row in eligible_rows if row[0] not in flagged_ids],
        )
    ]
    bot_rate = len(flagged_ids) / len(rows)
    expected_summary = (
        len(rows),
        len(flagged_ids),
        bot_rate,
        f"{bot_rate:.2%}",
        *rates,
    )
    assert_same_rows(scoring.bot_rate_report(spark, medium_data), [expected_summary])


def test_saved_models_score_without_retraining(
    spark, medium_data, output, rule_bot, monkeypatch
):
    metrics = training.train_detectors(spark, medium_data, output.folder.path).collect()
    assert [row.label_set for row in metrics] == ["A", "B"]
    assert all(min(row.test_f1, row.train_f1) >= 0.95 for row in metrics)

    monkeypatch.setattr(scoring, "train_detectors", stop)
    rows = scoring.score_with_saved_models(
        spark, medium_data, output.folder.path
    ).collect()
    assert {row.subscriber_id: row.rule_bot for row in rows} == rule_bot
    assert (
        by_hand.f1([row.rule_bot for row in rows], [row.score_b for row in rows])
        >= 0.95
    )
    flagged_by_a = [row.rule_bot for row in rows if row.score_a]
    assert sum(flagged_by_a) / len(flagged_by_a) >= 0.9


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_landing_pages(tmp_path, 60)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports.paging, "resume_plan", stop)
        stages.run_all_stages(spark, data_dir, output.folder.path)

    monkeypatch.setattr(exports, "publish_active_subscribers", stop)
    monkeypatch.setattr(training, "publish_detectors", stop)
    scores_df = stages.run_all_stages(spark, data_dir, output.folder.path)
    expected = [(BASE_ID + n, 20.0, int(n % 3 == 0)) for n in range(1, 60)]
    assert_same_rows(scores_df.select("subscriber_id", "ctor", "bot_score"), expected)
    assert output.load_report(exports.ELIGIBLE_ACTIVITY)["logs_unfinished"] == 0
    with pytest.raises(FileExistsError, match="'seed': 42"):
        stages.run_all_stages(
            spark, data_dir, output.folder.path, settings=Settings(seed=1)
        )


def test_untrainable_label_sets_do_not_fail_the_run(spark, tmp_path, output):
    scores_df = stages.run_all_stages(
        spark, write_landing_pages(tmp_path, 4), output.folder.path
    )
    assert_same_rows(
        scores_df.select("bot_score", "bot_probability"), [(None, None)] * 3
    )
    assert set(output.load_report("sample_metrics")["not_trained"]) == {"A", "B"}
