"""API page ingestion tests. All responses, including malformed ones, are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from clicksieve.plans import exports
from clicksieve.plans.activity import clean_campaign_events
from clicksieve.schemas import ACTIVITY_PAGES, SUBSCRIBER_PAGES, SUBSCRIBERS
from clicksieve.sources import pages
from clicksieve.sources.versions import Versions
from tests.building import (
    BASE_ID,
    activity_response,
    at,
    create_data_dir,
    listing_response,
    subscriber,
    table,
)
from tests.comparing import assert_same_rows

RECORDS_IN_BODY = {
    '{"data": []}': 0,
    ' {"meta": [1], "data": [{}, 5, null, "x", []]}\n': 5,
    '{"data": [{}], "meta": {"next_cursor": null}} trailing': None,
    '{"data": [{}]}]': None,
    '{"data": [{}]}, {"data": [{}]}': None,
    '{"data": [{}], "meta": {"ne': None,
    '[{"data": [{}]}]': None,
    "{'data': [{}]}": None,
    '{"data": [{"sent": NaN}]}': None,
    '{"data": {"id": 1}}': None,
    '{"data": "[]"}': None,
    '{"data": null}': None,
    '{"message": "Too many requests."}': None,
    "<html>Bad gateway</html>": None,
    "null": None,
    "": None,
    None: None,
}


def test_page_must_be_single_json_object_with_data_array(spark):
    parsed_df = pages.parse_responses(
        table(spark, "body string", [(b,) for b in RECORDS_IN_BODY])
    )
    assert_same_rows(
        parsed_df.select("body", F.size("records"), pages.is_usable()),
        [(body, size, size is not None) for body, size in RECORDS_IN_BODY.items()],
    )


def test_parsing_matches_python_json_for_fuzzed_bodies(spark):
    def count_records(body: str) -> int | None:
        try:
            data = json.loads(body)["data"]
        except (KeyError, TypeError, ValueError):
            return None
        return len(data) if isinstance(data, list) else None

    nested = {"id": "1", "n": -12.5, "tags": [True, None], "more": {"text": 'a"b'}}
    valid_body = json.dumps(
        {"links": nested, "data": [nested, {}], "meta": nested, "last": 10}
    )
    rng = random.Random(6)
    offsets = [rng.randrange(len(valid_body)) for _ in range(3000)]
    inserts = ["", *'{}[]",:\\x0 \n']
    bodies = [
        valid_body[:i] + rng.choice(inserts) + valid_body[i + rng.randrange(3) :]
        for i in offsets
    ]
    parsed_df = pages.parse_responses(
        table(spark, "body string", [(body,) for body in bodies])
    )
    assert_same_rows(
        parsed_df.select("body", F.size("records")),
        [(b, count_records(b)) for b in bodies],
    )


def test_invalid_field_becomes_null_without_dropping_record(spark):
    field_names = ["id", "email", "sent", "open_rate", "created_at", "fields"]
    values = [
        (BASE_ID + 1, ' "é"\n', "7", 5, None, {"a": [1.5]}),
        (str(BASE_ID + 3), "", None, None, "2024-02-29 01:02:03.25", "x"),
        (2**63, 5, 1.5, "many", "2023-02-29 00:00:00"),
        (True, {"a": 1}, " 7", [], "2024-01-01", None),
    ]
    records = [*(dict(zip(field_names, row)) for row in values), "not a record"]
    responses_df = table(
        spark, SUBSCRIBER_PAGES, [listing_response(1, None, None, records)]
    )
    subscribers_df = pages.ingest_subscriber_pages(responses_df)
    assert_same_rows(
        subscribers_df.select("position", *field_names),
        [
            (1, BASE_ID + 1, ' "é"\n', 7, 5.0, None, '{"a":[1.5]}'),
            (
                2,
                BASE_ID + 3,
                "",
                None,
                None,
                datetime(2024, 2, 29, 1, 2, 3, 250_000),
                '"x"',
            ),
            *[(position, *[None] * 6) for position in (3, 4, 5)],
        ],
    )


def test_campaign_id_must_be_top_level_string_or_integer(spark):
    ids = {"7": "7", "1.5": "1.5", BASE_ID + 1: str(BASE_ID + 1), 10**25: str(10**25)}
    invalid = [{"campaign_id": value} for value in (1.0, True, None, ["7"])]
    invalid += [{"a": {"campaign_id": "7"}}, [{"campaign_id": "7"}], None]
    entries = [
        {"properties": p}
        for p in [*({"campaign_id": value} for value in ids), *invalid]
    ]
    responses_df = table(spark, ACTIVITY_PAGES, [activity_response(1, 1, entries)])
    events_df = pages.ingest_activity_pages(responses_df).select(
        "position", "campaign_id"
    )
    assert_same_rows(
        events_df, list(enumerate([*ids.values(), *[None] * len(invalid)], 1))
    )


def test_keeps_latest_usable_response_per_page(spark, tmp_path, output):
    responses = [
        activity_response(1, 1, [{"id": "1"}], request_id=9, fetched_at=at(0)),
        activity_response(1, 1, [{"id": "2"}], request_id=1, fetched_at=at(5)),
        activity_response(1, 1, [{"id": "3"}], request_id=2, fetched_at=at(5)),
        activity_response(1, 1, [], request_id=3, fetched_at=at(6), http_status=503),
        activity_response(1, 1, [], request_id=4, fetched_at=at(7), body='{"data": ['),
        activity_response(1, 2, [{"id": "3"}], request_id=5),
    ]
    data_dir = create_data_dir(tmp_path, activity_pages=responses)
    events_df = exports.flatten_activity_pages(spark, data_dir, output.folder.path)
    assert_same_rows(events_df.select("page", "id"), [(1, 3), (2, 3)])
    quarantined_df = output.load_table("unusable_activity_responses").select(
        "request_id", "problem"
    )
    assert_same_rows(quarantined_df, [(3, "request_failed"), (4, "not_a_page")])


def test_rerun_replaces_active_subscriber_export(spark, tmp_path, output):
    first = listing_response(
        1, None, None, [subscriber(1), subscriber(2), {"status": "active"}]
    )
    second = listing_response(
        2, None, None, [subscriber(2, status="junk"), subscriber(3)]
    )
    for name, responses in {"before": [first], "after": [first, second]}.items():
        data_dir = create_data_dir(tmp_path / name, subscriber_pages=responses)
        exports.export_active_subscribers(spark, data_dir, output.folder.path)
    exported_df = output.load_csv(exports.ACTIVE_SUBSCRIBERS, SUBSCRIBERS)
    assert_same_rows(exported_df.select("id"), [(BASE_ID + 1,), (BASE_ID + 3,)])


def test_activity_export_is_readable_as_raw_input(spark, tmp_path, output):
    payload = {"campaign_id": "7", "note": 'null, "true"\n', "url": None, "seen": False}
    click = {
        "id": "1",
        "subject_type": "clicks",
        "created_at": str(at(0.5)),
        "properties": payload,
    }
    data_dir = create_data_dir(
        tmp_path / "landed",
        subscribers_raw=[
            subscriber(1),
            subscriber(2, sent=0),
            subscriber(3),
            subscriber(4),
        ],
        activity_pages=[
            activity_response(n, 1, [click] if n < 3 else 100) for n in (1, 2, 3)
        ],
    )
    exports.export_eligible_activity(spark, data_dir, output.folder.path)
    report = output.load_report(exports.ELIGIBLE_ACTIVITY)
    assert report == {
        "rows_written": 101,
        "logs_never_requested": 1,
        "logs_unfinished": 1,
    }

    latest_export = Versions(
        output.folder / f"csv/{exports.ELIGIBLE_ACTIVITY}"
    ).latest()
    (tmp_path / "activity_raw.csv").symlink_to(latest_export.path)
    events_df = clean_campaign_events(spark, str(tmp_path))
    assert_same_rows(events_df, [("clicks", at(0.5), BASE_ID + 1, "7")])


def test_sample_activity_export_includes_only_sampled_subscribers(spark, tmp_path):
    subscribers = [
        subscriber(1),
        subscriber(2, email="u1@example.org"),
        subscriber(3, opens=0),
    ]
    responses = [activity_response(number, 1, 2) for number in (1, 2, 3, 4)]
    data_dir = create_data_dir(
        tmp_path, subscribers_raw=subscribers, activity_pages=responses
    )
    events_df = exports.export_sample_activity(spark, data_dir).select(
        "subscriber_id", "position"
    )
    assert_same_rows(
        events_df, [(BASE_ID + n, position) for n in (1, 3) for position in (1, 2)]
    )


def test_reads_responses_from_partitioned_json_files(spark, tmp_path):
    first_page = {"data": [{}], "meta": {"next_cursor": "007"}}
    files = {
        f"activity_pages/subscriber_id={BASE_ID + 1}/page=1": {"data": [{"id": "5"}]},
        "subscriber_pages/export_id=3/page_cursor=start": first_page,
        "subscriber_pages/export_id=3/page_cursor=007": {"data": [{}, {}]},
    }
    for folder, body in files.items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "response.json").write_text(json.dumps(body, indent=2))
    events_df = exports.flatten_activity_pages(spark, str(tmp_path))
    assert_same_rows(
        events_df.select("id", "subscriber_id", "page"), [(5, BASE_ID + 1, 1)]
    )
    completeness_df = exports.subscriber_export_completeness(spark, str(tmp_path))
    assert_same_rows(completeness_df, [(3, 2, 2, 3, True, 0, True)])


def test_preserves_exact_json_values_with_default_spark_config(spark):
    def parse_exact_json(text):
        return text and json.loads(text, parse_float=Decimal)

    scalars = [
        "123456789012345678.5",
        "1e400",
        "-0",
        "9" * 40,
        "true",
        "false",
        "null",
        '"5"',
    ]
    scalars += [
        '"{\\"campaign_id\\": 1}"',
        '"\\u007b}"',
        '"[1"',
        '"true"',
        '""',
        '"\\\\\\"é\\n"',
    ]
    payloads = scalars + [
        f'{{"[": [{s}], "campaign_id": {s}, "u": 1, "u": {s}}}' for s in scalars
    ]
    payloads.append('{"campaign_id": "1", "campaign_id": 2}')
    entries = ", ".join(
        f'{{"log_name": {payload}, "properties" : {payload}}}' for payload in payloads
    )
    response = activity_response(1, 1, [], body=f'{{"data": [{entries}]}}')
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    events_df = pages.ingest_activity_pages(
        table(default_session, ACTIVITY_PAGES, [response])
    )

    for row, value in zip(
        events_df.orderBy("position").collect(),
        map(parse_exact_json, payloads),
        strict=True,
    ):
        campaign_id = value.get("campaign_id") if isinstance(value, dict) else None
        assert repr(parse_exact_json(row.properties)) == repr(value)
        assert row.log_name == (value if isinstance(value, str) else None)
        assert row.campaign_id == (
            str(campaign_id) if type(campaign_id) in (str, int) else None
        )


def test_json_encoded_string_is_not_parsed_as_record(spark):
    record = json.dumps({"id": "2", "status": "active"})
    response = listing_response(
        1, None, None, [record, f" {record}", [json.loads(record)]]
    )
    subscribers_df = pages.ingest_subscriber_pages(
        table(spark, SUBSCRIBER_PAGES, [response])
    )
    assert_same_rows(subscribers_df.select("id", "status"), [(None, None)] * 3)


def test_unusable_subscriber_responses_are_quarantined_intact(spark, tmp_path, output):
    truncated = listing_response(1, "next", None, body='{"data": [{"id": 1')
    data_dir = create_data_dir(
        tmp_path, subscriber_pages=[listing_response(1, None, "next"), truncated]
    )
    exports.export_active_subscribers(spark, data_dir, output.folder.path)
    quarantined_df = output.load_table("unusable_subscriber_responses")
    assert_same_rows(quarantined_df, [(*truncated.values(), "not_a_page")])
