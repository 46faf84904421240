"""Audit tests on a synthetic nine-row log, with all expected values calculated by hand."""

import re

import pytest

from clicksieve.plans import activity, loading
from clicksieve.schemas import ACTIVITY
from tests.building import BASE_ID, at, create_data_dir, event
from tests.comparing import assert_same_rows


def row(
    subscriber_no, event_id, subject_type, log_name, subject_id, payload, **overrides
):
    fields = {
        "id": event_id,
        "log_name": log_name,
        "subject_id": subject_id,
        "properties": payload,
    }
    return event(subscriber_no, subject_type, 0, **fields | overrides)


LOG = [
    *[row(1, 1, "opens", "open", 1, "{'campaign_id': '70'}")] * 2,
    row(1, 2, "clicks", "click", 2, "{'campaign_id': 70, 'automation_id': '70'}"),
    *[row(2, 3, "opens", "open", None, "{'automation_id': '80'}", created_at=None)] * 2,
    # This payload is intentionally truncated.
    row(2, 4, "clicks", "click", None, "{'campaign_id': '7", updated_at=at(0.000001)),
    row(3, 5, "email", "sent", 80, "{'automation_id': 80}"),
    row(3, 6, "email", None, BASE_ID, repr({"campaign_id": BASE_ID + 1})),
    row(4, 7, "Opens", "sent", 80, "{'campaign_id': '80'}"),
]
EXPECTED = {
    activity.event_taxonomy: [
        ("opens", "open", 4, 1),
        ("clicks", "click", 2, 2),
        ("Opens", "sent", 1, 3),
        ("email", "sent", 1, 4),
    ],
    activity.event_vocabulary: [
        *[("subject_type", term) for term in ("opens", "Opens", "clicks", "email")],
        *[("log_name", term) for term in ("open", "click", "sent", None)],
        *[("email_log_name", term) for term in ("sent", None)],
    ],
    activity.log_key_audit: [(9, 2, 4, 4, 3, False)],
    activity.subject_id_roles: [
        ("open", 4, 2, 2, 0, 0),
        ("click", 2, 1, 1, 0, 0),
        ("sent", 2, 0, 0, 1, 1),
        (None, 1, 0, 0, 0, 0),
    ],
    activity.email_id_coverage: [(6, 3, 3, 1, 1, 1, 2)],
    activity.automation_repeats: [(BASE_ID + 1, "70", 1), (BASE_ID + 2, "80", 2)],
    activity.automation_overlap: [(2, 1, 1)],
    activity.activity_cleaning_funnel: [
        (1, "raw", 9, 4, 2, 1, 4),
        (2, "opens_and_clicks", 6, 4, 2, 1, 2),
        (3, "with_campaign", 3, 2, 1, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("nine"), activity_raw=LOG)


@pytest.mark.parametrize("job", EXPECTED)
def test_audit_returns_expected_rows(spark, data, job):
    assert_same_rows(job(spark, data), EXPECTED[job])


def test_drill_down_defaults_to_most_frequent_id_with_lowest_id_tiebreak(spark, data):
    default_df = activity.activity_drill_down(spark, data).select("matched_on", "id")
    assert_same_rows(
        default_df, [*[("subscriber", 1), ("subject", 1)] * 2, ("subscriber", 2)]
    )
    explicit_df = activity.activity_drill_down(
        spark, data, subscriber_id=BASE_ID + 4, subject_id=80
    )
    event_5, event_7 = (tuple(map(LOG[n].get, ACTIVITY.names)) for n in (-3, -1))
    assert_same_rows(
        explicit_df,
        [("subscriber", *event_7), ("subject", *event_7), ("subject", *event_5)],
    )


def test_key_audit_repartitions_by_each_key_separately(spark, data, capsys):
    activity.log_key_audit(spark, data).explain()
    plan = capsys.readouterr().out
    partition_keys = re.findall(
        r"hashpartitioning\((\w+)#\w+, \d+\), REPARTITION_BY_NUM", plan
    )
    assert sorted(partition_keys) == ["id", "subject_id", "subscriber_id"]
    assert "Expand" not in plan


def test_csv_load_report_counts_each_record_under_its_first_error(spark, tmp_path):
    header = ",".join(ACTIVITY.names)
    files = {
        1: [header, "1,,,,,,,2", "", "1,,,,,,,", header, "1,2", '1,",,,,,,2'],
        2: ["id,id", "1,,,,,,,2", "x"],
        3: [header],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    data_dir = create_data_dir(
        tmp_path, activity_csv_lines=lines, subscriber_csv_lines=lines[:2]
    )
    assert_same_rows(
        loading.csv_load_report(spark, data_dir),
        [
            ("activity", 1, 5, 0, 2, 2, 1),
            ("activity", 2, 2, 2, 0, 0, 0),
            ("activity", 3, 0, 0, 0, 0, 0),
            ("subscribers", 1, 1, 1, 0, 0, 0),
        ],
    )
