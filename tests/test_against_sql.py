"""Compare every job that has an exact result with an independent SQL implementation."""

from importlib.resources import files

import pytest

from clicksieve.cli import discover_batch_jobs
from clicksieve.plans import sql
from tests.building import create_data_dir
from tests.comparing import assert_matches_sql

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if (files(sql) / f"{name}.sql").is_file()
}

REPORTS_WITH_FIXED_ROWS = [
    "activity_cleaning_funnel",
    "automation_overlap",
    "ctor_before_after_bots",
    "email_id_coverage",
    "feature_fill_values",
    "feature_summary",
    "log_key_audit",
    "raw_table_profile",
    "rule_hit_counts",
    "session_summary",
    "single_signal_metrics",
    "subscriber_cleaning_funnel",
    "subscriber_metric_summary",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), small_data, sql.build_query(name))


@pytest.mark.parametrize("name", REPORTS_WITH_FIXED_ROWS)
def test_report_returns_fixed_rows_on_empty_tables(spark, tmp_path, name):
    empty_data_dir = create_data_dir(tmp_path)
    assert_matches_sql(
        JOBS[name](spark, empty_data_dir), empty_data_dir, sql.build_query(name)
    )
