"""Build the raw subscriber list and raw activity log from landed API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from clicksieve.concurrency import run_concurrently
from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.payload import json_as_payload
from clicksieve.operators import paging
from clicksieve.operators.subscribers import (
    filter_activity_by_subscribers,
    eligible_ids,
    filter_status,
)
from clicksieve.plans.subscribers import SAMPLE, publish_sample
from clicksieve.schemas import ACTIVITY, CLEAN_SUBSCRIBERS
from clicksieve.sources import pages
from clicksieve.sources.inputs import (
    read_activity_pages,
    read_subscriber_pages,
    read_subscribers,
)
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import cached, materialize

ACTIVE_SUBSCRIBERS = "active_subscribers"
SAMPLE_ACTIVITY = "sample_activity"
ELIGIBLE_ACTIVITY = "eligible_activity"


def flatten_subscriber_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid subscriber responses into one typed row per record, keeping duplicates."""
    return pages.ingest_subscriber_pages(read_subscriber_pages(spark, data_dir))


def flatten_activity_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten activity pages into typed events, and quarantine responses that contain no page."""
    responses = materialize(
        pages.parse_responses_for_storage(read_activity_pages(spark, data_dir))
    )
    invalid_responses = pages.unusable_responses(responses)
    Output(spark, output_dir).save_table(
        "unusable_activity_responses", invalid_responses
    )
    return pages.ingest_activity_pages(responses)


def subscriber_export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each subscriber listing is complete, and count its missing pages."""
    return paging.listing_completeness(read_subscriber_pages(spark, data_dir))


def subscriber_page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position in its listing's cursor chain, or null if it is unreachable."""
    return paging.order_listing_pages(read_subscriber_pages(spark, data_dir))


def activity_log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each subscriber's log is complete, and return the next page if it is not."""
    return paging.log_completeness(read_activity_pages(spark, data_dir))


def fetch_resume_plan(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return eligible subscribers with missing or incomplete logs, and where to resume fetching."""
    eligible = eligible_ids(read_subscribers(spark, data_dir), settings.min_sent)
    return paging.resume_plan(eligible, read_activity_pages(spark, data_dir))


def export_active_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the subscribers whose latest record is active, with their groups."""
    responses = read_subscriber_pages(spark, data_dir)
    return publish_active_subscribers(responses, Output(spark, output_dir))


def export_sample_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draw and save the subscriber sample, then export its raw activity log."""
    output = Output(spark, output_dir)
    publish_sample(read_subscribers(spark, data_dir), output, settings)
    sample = output.load_csv(SAMPLE, CLEAN_SUBSCRIBERS)
    return publish_activity(
        SAMPLE_ACTIVITY, read_activity_pages(spark, data_dir), sample, output
    )


def export_eligible_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the raw activity log of all eligible subscribers, and report incomplete logs."""
    responses = read_activity_pages(spark, data_dir)
    raw_subscribers = read_subscribers(spark, data_dir)
    return publish_eligible_activity(
        responses, raw_subscribers, Output(spark, output_dir), settings
    )


def publish_active_subscribers(responses: DataFrame, output: Output) -> DataFrame:
    """Save the active subscribers as a table and as CSV, and quarantine invalid responses."""
    with cached(pages.parse_responses_for_storage(responses)) as parsed:
        active = filter_status(pages.latest_subscriber_records(parsed))
        invalid_responses = pages.unusable_responses(parsed)
        saved, _ = run_concurrently(
            output.spark,
            lambda: output.save_table(ACTIVE_SUBSCRIBERS, active),
            lambda: output.save_table(
                "unusable_subscriber_responses", invalid_responses
            ),
        )
    output.save_csv(ACTIVE_SUBSCRIBERS, saved)
    return saved


def publish_activity(
    name: str, responses: DataFrame, subscribers: DataFrame, output: Output
) -> DataFrame:
    """Save the given subscribers' log as a table and as CSV. Only their responses are parsed.

    CSV payloads use the raw log format, so the file can serve as any job's ``activity_raw``.
    """
    return _save_log(
        name, filter_activity_by_subscribers(responses, subscribers), output
    )


def publish_eligible_activity(
    responses: DataFrame, raw_subscribers: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Save the eligible subscribers' activity log, and a table of missing or incomplete logs."""
    eligible = eligible_ids(raw_subscribers, settings.min_sent)
    with cached(
        pages.parse_responses_for_storage(
            filter_activity_by_subscribers(responses, eligible)
        )
    ) as parsed:
        log = _save_log(ELIGIBLE_ACTIVITY, parsed, output)
        pending_logs = output.save_table(
            "owed_logs", paging.resume_plan(eligible, parsed)
        )
    pending_counts = pending_logs.agg(
        count_if(col("responses") == 0).alias("logs_never_requested"),
        count_if(col("responses") > 0).alias("logs_unfinished"),
    )
    output.report(
        ELIGIBLE_ACTIVITY,
        {"rows_written": log.count(), **pending_counts.first().asDict()},
    )
    return log


def _save_log(name: str, responses: DataFrame, output: Output) -> DataFrame:
    log = output.save_table(name, pages.ingest_activity_pages(responses))
    raw_log = log.withColumn("properties", json_as_payload(col("properties")))
    output.save_csv(name, raw_log.select(*ACTIVITY.names))
    return log
