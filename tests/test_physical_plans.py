"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from clicksieve.plans import activity, exports, features, loading, subscribers


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_feature_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(features.raw_subscriber_features)
    assert "PushedFilters: [In(subject_type, [clicks,opens])]" in plan
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["subject_type", "properties", "created_at", "subscriber_id"]


def test_events_are_aggregated_before_shuffle(plan_of):
    plan_nodes = operators(plan_of(features.raw_subscriber_features))
    assert plan_nodes.count("Scan") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_payload_pattern_appears_once_in_plan(plan_of):
    assert plan_of(activity.clean_campaign_events).count("'campaign_id': ") == 1


def test_duplicate_emails_are_dropped_before_shuffle(plan_of):
    plan_nodes = operators(plan_of(subscribers.clean_subscribers))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_lookup_filters_are_pushed_down(plan_of):
    assert "EqualTo(subscriber_id," in plan_of(activity.activity_drill_down)
    assert "In(id," in plan_of(activity.activity_preview)


@pytest.mark.parametrize(
    "job",
    [
        activity.extract_email_ids,
        activity.restrict_log_to_eligible,
        exports.flatten_subscriber_pages,
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in operators(plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        features.raw_subscriber_features,
        exports.fetch_resume_plan,
        loading.csv_load_report,
    ],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(plan_of, job):
    plan_nodes = " ".join(operators(plan_of(job)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_nodes)
