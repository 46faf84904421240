"""Extract campaign open and click events from the raw activity log."""

import functools
from collections.abc import Sequence
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from clicksieve.functions import payload
from clicksieve.schemas import EVENTS

OPEN, CLICK = "opens", "clicks"


def is_open() -> Column:
    return col("subject_type") == OPEN


def is_click() -> Column:
    return col("subject_type") == CLICK


def is_engagement() -> Column:
    return col("subject_type").isin(OPEN, CLICK)


def is_campaign_event() -> Column:
    """Return whether a decoded row is a campaign open or click.

    Automation emails are excluded. A subscriber can receive the same automation repeatedly,
    so its events don't form a single session.
    """
    return is_engagement() & isnotnull("campaign_id")


def is_malformed() -> Column:
    return col("payload_kind") == payload.MALFORMED


def decode_payloads(
    log_df: DataFrame, keys: tuple[str, ...] = ("campaign_id",)
) -> DataFrame:
    """Parse each payload, adding ``payload_kind`` and one id column per key."""
    fast_path_cols, decoded = _build_decode_columns(keys)
    staged_df = log_df.withColumns(fast_path_cols).withColumn("_decoded", decoded)
    # Use a generator so that predicate pushdown doesn't copy the expression into every filter.
    return staged_df.select(*log_df.columns, inline(array("_decoded")))


def decode_engagement(
    log_df: DataFrame, keys: tuple[str, ...] = ("campaign_id",)
) -> DataFrame:
    """Decode opens and clicks. Other rows are filtered out at the scan, before decoding."""
    return decode_payloads(log_df.filter(is_engagement()), keys)


def project_events(decoded_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project campaign opens and clicks for sessionization. Requires a ``campaign_id`` column."""
    renames = {"created_at": "event_time", "campaign_id": "email_id"}
    events_df = decoded_df.filter(is_campaign_event()).withColumnsRenamed(renames)
    return events_df.select(*keep, *EVENTS.names)


def campaign_events(log_df: DataFrame) -> DataFrame:
    """Extract campaign opens and clicks from a raw log, keeping duplicates and null timestamps."""
    return project_events(decode_engagement(log_df))


def count_payload_keys(log_df: DataFrame) -> DataFrame:
    """Count rows and ``None`` values per ``log_name`` and top-level payload key.

    Payloads are aggregated by shape first, so only a few of them need to be parsed.
    """
    by_shape = log_df.groupBy(
        "log_name", payload.payload_shape(col("properties")).alias("shape")
    )
    entries = explode(payload.top_level_entries(col("shape"))).alias(
        "payload_key", "value"
    )
    return (
        by_shape.count()
        .select("log_name", "count", entries)
        .groupBy("log_name", "payload_key")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") * (col("value") == "None").cast("int")).alias(
                "none_count"
            ),
        )
    )


@functools.cache
def _build_decode_columns(keys: tuple[str, ...]) -> tuple[dict[str, Column], Column]:
    """Build a fast-path column per key and a result struct that falls back to the full parser."""
    text = col("properties")
    first_key, *other_keys = keys
    fast_path_cols = {f"_{first_key}": payload.extract_id_fast(text, first_key)}
    for key in other_keys:
        # Matching the first key validates the payload, and fast-path payloads have unescaped keys.
        fast_path_cols[f"_{key}"] = when(
            text.contains(key), payload.extract_id_fast(text, key)
        ).otherwise("")
    is_fast_path = functools.reduce(and_, map(isnotnull, fast_path_cols))
    ids = [nullif(f"_{key}", lit("")).alias(key) for key in keys]
    fast_result = struct(lit(payload.DICT).alias("payload_kind"), *ids)
    return fast_path_cols, when(is_fast_path, fast_result).otherwise(
        payload.parse_properties(text, keys)
    )
