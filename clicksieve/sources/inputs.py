"""Readers for the input tables in a data folder.

Each table is read from ``<name>.parquet`` if it exists, falling back to the mail provider's raw
format: CSV exports, or one JSON file per API response.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve import schemas
from clicksieve.sources.csv_files import read_export
from clicksieve.sources.folder import Folder
from clicksieve.sources.raw_files import read_lines, read_responses


class Input(NamedTuple):
    """An input's schema, plus the fallback path and reader used if there is no Parquet table."""

    columns: StructType
    raw_name: str
    read_raw: Callable[[SparkSession, str, StructType], DataFrame]


INPUTS = {
    "subscribers_raw": Input(schemas.SUBSCRIBERS, "subscribers_raw.csv", read_export),
    "activity_raw": Input(schemas.ACTIVITY, "activity_raw.csv", read_export),
    "subscriber_pages": Input(
        schemas.SUBSCRIBER_PAGES, "subscriber_pages", read_responses
    ),
    "activity_pages": Input(schemas.ACTIVITY_PAGES, "activity_pages", read_responses),
    "subscriber_csv_lines": Input(schemas.CSV_LINES, "subscriber_exports", read_lines),
    "activity_csv_lines": Input(schemas.CSV_LINES, "activity_exports", read_lines),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its schema."""
    columns, raw_name, read_raw = INPUTS[name]
    if (table := Folder(spark, f"{data_dir}/{name}.parquet")).exists():
        return schemas.enforce_schema(spark.read.parquet(table.path), columns, name)
    if (raw := Folder(spark, f"{data_dir}/{raw_name}")).exists():
        return read_raw(spark, raw.path, columns)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {raw_name}")


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscriber list, one row per ID."""
    return read_input(spark, data_dir, "subscribers_raw")


def read_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, one row per fetched event. Rows with the same ID are duplicates."""
    return read_input(spark, data_dir, "activity_raw")


def read_subscriber_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses for the subscriber list."""
    return read_input(spark, data_dir, "subscriber_pages")


def read_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses for subscribers' activity logs."""
    return read_input(spark, data_dir, "activity_pages")
