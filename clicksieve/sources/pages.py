"""Parse raw responses from an email provider's paginated JSON API into typed rows.

A response is *usable* when its body is a single well-formed JSON object with a ``data`` array.
Bodies are parsed in two steps, first the envelope and then each record, so a malformed record or
field affects only that value and never invalidates the page.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from clicksieve.functions import exact_json
from clicksieve.functions.parsing import parse_value
from clicksieve.operators.ranking import first_per_key
from clicksieve.schemas import ACTIVITY, DECODED_ACTIVITY, SUBSCRIBERS, TEXT, schema

HTTP_OK = 200

_ENVELOPES = "array<struct<data: array<string>, meta: string, end_of_body: string>>"
_ACTIVITY_ENTRY = StructType(
    [field for field in ACTIVITY if field.name != "subscriber_id"]
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``records``, ``next_cursor`` and ``problem``, which is null if the response is usable.

    Already parsed input is returned unchanged, so functions here accept raw or parsed responses.
    """
    if "records" in responses.columns:
        return responses
    # Spark's parser stops after the first JSON value. Wrapping the body in an array, followed by
    # a sentinel element, makes it reject bodies with trailing content.
    wrapped = concat(
        lit("["), exact_json.mark_values(col("body")), lit(', {"end_of_body": ""}]')
    )
    parsed = explode(array(exact_json.parse_marked(wrapped, _ENVELOPES)))
    envelope = get("_parsed", 0)
    sentinel = get("_parsed", 1)
    is_page = (
        (size("_parsed") == 2)
        & isnotnull(sentinel.end_of_body)
        & isnotnull(envelope.data)
    )
    status = col("http_status") if "http_status" in responses.columns else lit(HTTP_OK)
    problem = (
        when(~status.eqNullSafe(HTTP_OK), "request_failed")
        .when(is_page, None)
        .otherwise("not_a_page")
    )
    cursor = exact_json.as_object(envelope.meta, "next_cursor string").next_cursor
    return responses.withColumn("_parsed", parsed).select(
        *responses.columns,
        problem.alias("problem"),
        when(problem.isNull(), envelope.data).alias("records"),
        exact_json.as_scalar(cursor).alias("next_cursor"),
    )


def parse_responses_for_storage(responses: DataFrame) -> DataFrame:
    """Parse responses and null out ``body`` for the usable ones to save storage."""
    return parse_responses(responses).withColumn(
        "body", when(~is_usable(), col("body"))
    )


def is_usable() -> Column:
    return isnull("problem")


def latest_first() -> list[Column]:
    """Return the sort order that ranks the latest response to a request first."""
    return [desc("fetched_at"), desc("request_id")]


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses without a valid page, with the reason in ``problem``."""
    return (
        parse_responses(responses).filter(~is_usable()).drop("records", "next_cursor")
    )


def ingest_subscriber_pages(responses: DataFrame) -> DataFrame:
    """Return one typed row per record in the usable responses, including duplicates."""
    pages = parse_responses(responses).select(
        "request_id", "export_id", "fetched_at", "records"
    )
    records = _explode_records(
        pages, SUBSCRIBERS, nested={"fields", "groups"}
    ).withColumns(
        {name: exact_json.as_json(col(name)) for name in ("fields", "groups")}
    )
    return records.select(
        "request_id", "position", "export_id", "fetched_at", *SUBSCRIBERS.names
    )


def latest_subscriber_records(responses: DataFrame) -> DataFrame:
    """Return the latest record for each subscriber, regardless of status."""
    records = ingest_subscriber_pages(responses).filter(isnotnull("id"))
    latest = first_per_key(records, ["id"], [*latest_first(), desc("position")])
    return latest.select(*SUBSCRIBERS.names)


def ingest_activity_pages(responses: DataFrame) -> DataFrame:
    """Return the typed events from the latest usable response for each subscriber and page."""
    usable = parse_responses(responses).filter(is_usable())
    pages = first_per_key(usable, ["subscriber_id", "page"], latest_first())
    entries = expand_activity(pages.select("subscriber_id", "page", "records"))
    return entries.select(*DECODED_ACTIVITY.names, "page", "position")


def expand_activity(pages: DataFrame) -> DataFrame:
    """Explode the ``records`` of parsed responses into one typed event per record."""
    properties = col("properties")
    entries = _explode_records(pages, _ACTIVITY_ENTRY, nested={"properties"})
    campaign = inline(array(exact_json.as_object(properties, "campaign_id string")))
    return entries.select("*", campaign).withColumns(
        {
            "campaign_id": exact_json.as_id(col("campaign_id")),
            "properties": exact_json.as_json(properties),
        }
    )


def _explode_records(
    pages: DataFrame, record_schema: StructType, nested: Collection[str]
) -> DataFrame:
    """Return one row per record with its 1-based ``position``. Nested fields are left unparsed."""
    raw_schema = schema(**dict.fromkeys(record_schema.names, TEXT))

    def parse_field(field: StructField) -> Column:
        if field.dataType == TEXT:
            return exact_json.as_string(col(field.name))
        return parse_value(exact_json.as_scalar(col(field.name)), field.dataType)

    page_cols = [name for name in pages.columns if name != "records"]
    records = pages.select(
        *page_cols, posexplode("records").alias("_index", "_record")
    ).select(
        *page_cols,
        (col("_index") + 1).alias("position"),
        inline(array(exact_json.as_object(col("_record"), raw_schema))),
    )
    return records.withColumns(
        {f.name: parse_field(f) for f in record_schema if f.name not in nested}
    )
