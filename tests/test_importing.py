"""CSV import and export tests. All exports are synthetic."""

import csv
import gzip

import pytest
from pyspark.errors import PySparkException

from clicksieve.plans import exports
from clicksieve.plans.loading import import_exports
from clicksieve.plans.subscribers import clean_subscribers
from clicksieve.schemas import ACTIVITY, SUBSCRIBERS, SchemaError
from clicksieve.sources.csv_files import read_export, write_csv
from clicksieve.sources.versions import Versions
from tests.building import (
    BASE_ID,
    at,
    create_data_dir,
    event,
    listing_response,
    subscriber,
    table,
)
from tests.comparing import assert_same_rows

SPECIAL_CHARS_TEXT = ' é "a",\n\nb\\ '


def write_export(path, columns, rows):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, sorted(columns), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_import_creates_data_dir_from_csv_exports(spark, tmp_path):
    subscribers = [
        subscriber(
            1,
            sent=f"{BASE_ID + 1}.0",
            source=SPECIAL_CHARS_TEXT,
            created_at=at(0.000001),
        )
    ]
    subscribers.append(subscriber(2, sent=None, open_rate="inf", source="a\r\nb\rc"))
    log = [
        *[event(1, "opens", 0)] * 2,
        event(1, "campaigns", 0),
        event(3, "clicks", None),
    ]
    csv_paths = (
        write_export(tmp_path / "list.csv", SUBSCRIBERS.names, subscribers),
        write_export(tmp_path / "log.csv", ACTIVITY.names, log),
    )
    imported_df = import_exports(spark, *csv_paths, str(tmp_path / "data"))
    assert_same_rows(
        imported_df.select(
            "id", "sent", "source", "created_at", "log_rows", "campaign_events"
        ),
        [
            (BASE_ID + 1, BASE_ID + 1, SPECIAL_CHARS_TEXT, at(0.000001), 3, 2),
            (BASE_ID + 2, None, "a\r\nb\rc", None, 0, 0),
            (BASE_ID + 3, None, None, None, 1, 1),
        ],
    )
    assert clean_subscribers(spark, str(tmp_path / "data")).count() == 1


@pytest.mark.parametrize("name, text", [("id", "12.0"), ("sent", "12.5")])
def test_import_fails_on_possible_precision_loss(spark, tmp_path, name, text):
    subscribers_csv = write_export(
        tmp_path / "list.csv", SUBSCRIBERS.names, [subscriber(1) | {name: text}]
    )
    activity_csv = write_export(tmp_path / "log.csv", ACTIVITY.names, [])
    with pytest.raises(PySparkException, match=f"unfit {name}"):
        import_exports(spark, subscribers_csv, activity_csv, str(tmp_path / "data"))


def test_import_writes_nothing_when_header_column_is_missing(spark, tmp_path):
    subscribers_csv = write_export(
        tmp_path / "list.csv", SUBSCRIBERS.names, [subscriber(1)]
    )
    activity_csv = write_export(tmp_path / "log.csv", ACTIVITY.names[1:], [])
    with pytest.raises(SchemaError, match="id is missing"):
        import_exports(spark, subscribers_csv, activity_csv, str(tmp_path / "data"))
    assert not (tmp_path / "data").exists()


def test_subscriber_export_is_readable_as_raw_input(spark, tmp_path, output):
    response = listing_response(
        1, None, None, [subscriber(1, source=SPECIAL_CHARS_TEXT)]
    )
    data_dir = create_data_dir(tmp_path / "landed", subscriber_pages=[response])
    exports.export_active_subscribers(spark, data_dir, output.folder.path)
    latest_export = Versions(
        output.folder / f"csv/{exports.ACTIVE_SUBSCRIBERS}"
    ).latest()
    (tmp_path / "subscribers_raw.csv").symlink_to(latest_export.path)
    assert_same_rows(
        clean_subscribers(spark, str(tmp_path)).select("source"),
        [(SPECIAL_CHARS_TEXT,)],
    )


@pytest.mark.parametrize("text", ["plain", SPECIAL_CHARS_TEXT, "a\r\nb\rc"])
def test_compressed_export_round_trips(spark, tmp_path, text):
    df = table(
        spark, SUBSCRIBERS, [subscriber(1, source=text, created_at=at(0.000001))]
    )
    write_csv(df, str(tmp_path), compressed=True)
    assert {"".join(file.suffixes) for file in tmp_path.glob("part-*")} == {".csv.gz"}
    assert_same_rows(read_export(spark, str(tmp_path), SUBSCRIBERS), df.collect())


def test_large_compressed_export_is_split_into_files_with_headers(spark, tmp_path):
    write_csv(spark.range(0, 250_000, 1, 1), str(tmp_path), compressed=True)
    files = [
        gzip.decompress(file.read_bytes()).split() for file in tmp_path.glob("part-*")
    ]
    assert [lines[0] for lines in files] == [b"id"] * 3
    assert sorted(int(line) for lines in files for line in lines[1:]) == list(
        range(250_000)
    )
