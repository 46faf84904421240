"""Test data builders. All subscribers, events and responses are synthetic."""

import itertools
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.small import create_literal_df
from clicksieve.sources.inputs import INPUTS

# Consecutive ids this large collide if they are ever cast to double.
BASE_ID = 170_000_000_000_000_000
# One minute before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 59)

_id_counter = itertools.count(1)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(r.get, schema.names)) if isinstance(r, dict) else r for r in rows
    ]
    return create_literal_df(spark, tuples, schema)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def create_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Create a data directory with the given rows. Unspecified input tables are empty."""
    for name, spec in INPUTS.items():
        write_rows(folder / f"{name}.parquet", spec.columns, tables.get(name, []))
    return str(folder)


def subscriber(number: int, sent=10, opens=5, clicks=1, **others) -> dict:
    counters = {"sent": sent, "opens_count": opens, "clicks_count": clicks}
    identity = {
        "id": BASE_ID + number,
        "email": f"u{number}@example.org",
        "status": "active",
    }
    return identity | counters | others


def event(
    number: int, kind: str, seconds: float | None, campaign="A", **others
) -> dict:
    return {
        "id": 2 * BASE_ID + next(_id_counter),
        "subject_type": kind,
        "properties": repr({"campaign_id": campaign, "preview_url": None}),
        "created_at": at(seconds),
        "updated_at": at(seconds),
        "subscriber_id": BASE_ID + number,
    } | others


def session(
    number: int, campaign: str, opens: Iterable = (), clicks: Iterable = ()
) -> list[dict]:
    offsets = {"opens": opens, "clicks": clicks}
    return [
        event(number, kind, seconds, campaign)
        for kind in offsets
        for seconds in offsets[kind]
    ]


def random_log(seed: int, size: int) -> list[dict]:
    """Generate events with duplicates and tied, fractional or null times; a third share a session."""
    rng = random.Random(seed)
    log = []
    while len(log) < size:
        number = rng.randrange(1, 25)
        campaign = rng.choice("ABCDEF")
        seconds = rng.choice(
            [None, rng.randrange(300), *[round(rng.uniform(0, 900), 6)] * 8]
        )
        if rng.random() < 1 / 3:
            number = 0
            campaign = "A"
            seconds = round(rng.uniform(0, 90_000), 6)
        row = event(
            number, rng.choice(["opens", "clicks", "clicks"]), seconds, campaign
        )
        log += [row] * (3 if number and rng.random() < 0.03 else 1)
    return log


def entry(row: dict) -> dict:
    """Convert an :func:`event` row to its API representation."""
    created_at = row["created_at"] and str(row["created_at"])
    campaign = row["properties"].split("'")[3]
    fields = {
        "id": str(row["id"]),
        "created_at": created_at,
        "properties": {"campaign_id": campaign},
    }
    return fields | {"subject_type": row["subject_type"]}


def activity_response(number: int, page: int, entries: list | int, **others) -> dict:
    """Build a response from a list of entries, or from a count of empty entries."""
    request_id = next(_id_counter)
    return {
        "request_id": request_id,
        "subscriber_id": BASE_ID + number,
        "page": page,
        "fetched_at": at(request_id),
        "http_status": 200,
        "body": json.dumps(
            {"data": [{}] * entries if isinstance(entries, int) else entries}
        ),
    } | others


def listing_response(
    export: int, cursor, next_cursor, records: list | int = 1, **others
) -> dict:
    request_id = next(_id_counter)
    data = [{}] * records if isinstance(records, int) else records
    return {
        "request_id": request_id,
        "export_id": export,
        "page_cursor": cursor,
        "fetched_at": at(request_id),
        "body": json.dumps({"data": data, "meta": {"next_cursor": next_cursor}}),
    } | others
