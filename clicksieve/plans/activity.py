"""Audit the raw activity log and filter it for analysis."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.aggregates import duplicate_count, mismatch_count, sum_if
from clicksieve.operators import activity, profiling
from clicksieve.operators.distinct import count_by_key
from clicksieve.operators.subscribers import (
    filter_activity_by_subscribers,
    eligible_ids,
)
from clicksieve.sources.inputs import read_activity_log, read_input, read_subscribers

EMAIL_IDS = ("campaign_id", "automation_id")
# The first five rows, plus two later rows as spot checks.
PREVIEW_POSITIONS = (0, 1, 2, 3, 4, 1241, 8000)


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and populated counts of subscriber and log columns to find empty ones."""
    subscriber_profile, log_profile = (
        profiling.table_profile(read_input(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("subscribers_raw", "activity_raw")
    )
    return subscriber_profile.union(log_profile)


def extract_email_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload kind, campaign id and automation id from each event."""
    decoded_df = activity.decode_payloads(read_activity_log(spark, data_dir), EMAIL_IDS)
    return decoded_df.select("id", "subscriber_id", "payload_kind", *EMAIL_IDS)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level payload keys per event type, and how often their value is ``None``."""
    return activity.count_payload_keys(read_activity_log(spark, data_dir))


def event_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the combinations of event category and event name by row count."""
    events = read_activity_log(spark, data_dir)
    return profiling.value_counts(events, ["subject_type", "log_name"], "row_count")


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct event categories, event names, and names in the ``email`` category."""
    event_types = (
        read_activity_log(spark, data_dir).select("subject_type", "log_name").distinct()
    )
    terms = event_types.selectExpr(
        "*", "log_name AS email_log_name", "subject_type AS category"
    ).unpivot(
        "category", ["subject_type", "log_name", "email_log_name"], "list_name", "term"
    )
    filtered_terms = terms.filter("list_name != 'email_log_name' OR category = 'email'")
    return filtered_terms.select("list_name", "term").distinct()


def log_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's duplicate keys and mismatches between ``created_at`` and ``updated_at``."""
    key_aggs = {
        "id": duplicate_count("id").alias("repeated_ids"),
        "subject_id": duplicate_count("subject_id").alias("repeated_subject_ids"),
        "subscriber_id": count_distinct("subscriber_id").alias("subscribers"),
    }
    total_aggs = [
        count("*").alias("row_count"),
        mismatch_count("created_at", "updated_at").alias("time_mismatches"),
    ]
    return count_by_key(
        read_activity_log(spark, data_dir), key_aggs, total_aggs
    ).select(
        "row_count",
        "repeated_ids",
        "repeated_subject_ids",
        "subscribers",
        "time_mismatches",
        (col("time_mismatches") == 0).alias("times_identical"),
    )


def subject_id_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often ``subject_id`` matches the event, campaign or automation id, per event type.

    For opens and clicks it is the event's own id, so campaign ids must come from the payload.
    """
    subject_id = col("subject_id")
    return (
        activity.decode_payloads(read_activity_log(spark, data_dir), EMAIL_IDS)
        .groupBy("log_name")
        .agg(
            count("*").alias("row_count"),
            count_if(subject_id.isNull()).alias("null_subject"),
            count_if(subject_id == col("id")).alias("equals_own_id"),
            count_if(subject_id.cast("string") == col("campaign_id")).alias(
                "equals_campaign"
            ),
            count_if(subject_id.cast("string") == col("automation_id")).alias(
                "equals_automation"
            ),
        )
    )


def email_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opens and clicks attributable to a campaign, an automation or neither."""
    campaign_id, automation_id = map(col, EMAIL_IDS)
    return (
        _read_engagement(spark, data_dir)
        .groupBy(*EMAIL_IDS)
        .count()
        .agg(
            sum_if(lit(True), "count").alias("row_count"),
            sum_if(campaign_id.isNotNull(), "count").alias("with_campaign"),
            sum_if(automation_id.isNotNull(), "count").alias("with_automation"),
            sum_if(campaign_id.isNull() & automation_id.isNull(), "count").alias(
                "with_neither"
            ),
            sum_if(campaign_id == automation_id, "count").alias("ids_equal"),
            count_distinct(campaign_id).alias("campaigns"),
            count_distinct(automation_id).alias("automations"),
        )
    )


def automation_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opens and clicks per subscriber and automation. High counts indicate resent e-mails."""
    decoded_df = activity.decode_engagement(
        read_activity_log(spark, data_dir), ("automation_id",)
    )
    automation_events = decoded_df.filter(isnotnull("automation_id"))
    return automation_events.groupBy("subscriber_id", "automation_id").agg(
        count("*").alias("row_count")
    )


def automation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers with automation activity who can be classified from campaign activity."""
    return (
        _read_engagement(spark, data_dir)
        .groupBy("subscriber_id")
        .agg(*[bool_or(isnotnull(name)).alias(f"has_{name}") for name in EMAIL_IDS])
        .filter("has_automation_id")
        .agg(
            count("*").alias("automation_subscribers"),
            count_if("has_campaign_id").alias("also_campaign"),
            count_if(~col("has_campaign_id")).alias("automation_only"),
        )
    )


def activity_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, malformed payloads and subscribers remaining after each filter step."""
    step_filters = {
        "raw": lit(True),
        "opens_and_clicks": col("is_open") | col("is_click"),
        "with_campaign": col("is_campaign_event"),
    }
    event_counts = (
        activity.decode_payloads(read_activity_log(spark, data_dir))
        .groupBy(
            "subscriber_id",
            activity.is_open().alias("is_open"),
            activity.is_click().alias("is_click"),
            activity.is_malformed().alias("is_malformed"),
            activity.is_campaign_event().alias("is_campaign_event"),
        )
        .count()
    )
    return profiling.aggregate_rows(
        event_counts,
        [
            {
                "step_no": step_no,
                "step": step,
                "row_count": sum_if(condition, "count"),
                "open_rows": sum_if(condition & col("is_open"), "count"),
                "click_rows": sum_if(condition & col("is_click"), "count"),
                "malformed_rows": sum_if(condition & col("is_malformed"), "count"),
                "subscribers": count_distinct(when(condition, col("subscriber_id"))),
            }
            for step_no, (step, condition) in enumerate(step_filters.items(), 1)
        ],
    )


def activity_drill_down(
    spark: SparkSession,
    data_dir: str,
    *,
    subscriber_id: int | None = None,
    subject_id: int | None = None,
) -> DataFrame:
    """Return raw events for one subscriber and one subject; each defaults to the most frequent."""
    events = read_activity_log(spark, data_dir)

    def filter_events(entity: str, entity_id: int | None) -> DataFrame:
        if entity_id is None:
            entity_id = profiling.most_frequent(events, f"{entity}_id")
        return events.filter(col(f"{entity}_id") == entity_id).select(
            lit(entity).alias("matched_on"), "*"
        )

    return filter_events("subscriber", subscriber_id).union(
        filter_events("subject", subject_id)
    )


def activity_preview(
    spark: SparkSession, data_dir: str, *, positions: Iterable[int] = PREVIEW_POSITIONS
) -> DataFrame:
    """Return the events at the given zero-based positions when ordered by id."""
    return profiling.get_rows_at_positions(
        read_activity_log(spark, data_dir), "id", positions
    )


def restrict_log_to_eligible(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw events of all types for the subscribers who are eligible for analysis."""
    eligible_df = eligible_ids(read_subscribers(spark, data_dir), settings.min_sent)
    return filter_activity_by_subscribers(
        read_activity_log(spark, data_dir), eligible_df
    )


def clean_campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign opens and clicks, with the four columns used to build features."""
    return activity.campaign_events(read_activity_log(spark, data_dir))


def _read_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.decode_engagement(read_activity_log(spark, data_dir), EMAIL_IDS)
