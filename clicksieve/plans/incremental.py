"""Incrementally update stored tables with newly fetched data.

The tables are stored in the output directory. The first run seeds them from the raw inputs, which
are never modified. Every job is idempotent and safe to restart after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators.activity import decode_payloads, project_events
from clicksieve.operators.features import FeatureSet, subscriber_features
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ranking import first_per_key
from clicksieve.operators.sessions import build_sessions
from clicksieve.operators.subscribers import filter_status
from clicksieve.schemas import (
    BOOLEAN,
    DECODED_ACTIVITY,
    FEATURES,
    SLIM_ACTIVITY,
    SUBSCRIBERS,
    TEXT,
    schema,
)
from clicksieve.sources import inputs, pages
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import materialize
from clicksieve.sources.table import Table

STORED_SUBSCRIBERS = schema(SUBSCRIBERS, outcome=TEXT)
STORED_LOG = schema(DECODED_ACTIVITY, origin=TEXT)
STORED_FEATURES = schema(FEATURES, touched=BOOLEAN)


def upsert_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched records into the subscriber table, and delete inactive subscribers.

    ``outcome`` records each row's status relative to the initial load: ``kept``,
    ``replaced`` or ``inserted``.
    """
    table = Output(spark, output_dir).table("subscribers", STORED_SUBSCRIBERS)
    if not table.exists():
        table.replace(
            inputs.read_subscribers(spark, data_dir).withColumn("outcome", lit("kept"))
        )
    existing = table.read()
    responses = inputs.read_subscriber_pages(spark, data_dir)
    changes = materialize(pages.latest_subscriber_records(responses))
    outcome = when(col("outcome") != "inserted", "replaced").otherwise("inserted")
    upserts = filter_status(changes).join(
        existing.select("id", "outcome"), "id", "left"
    )
    unchanged = existing.join(changes, "id", "left_anti")
    table.replace(unchanged.unionByName(upserts.withColumn("outcome", outcome)))
    return table.read()


def merge_refetched_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append fetched events that are not yet in the stored log, and return the full log.

    The table retains the payloads; the result includes only their ``campaign_id``.
    """
    log = _get_or_create_log_table(spark, data_dir, Output(spark, output_dir))
    append_new_events(log, inputs.read_activity_pages(spark, data_dir))
    return log.read().select(*SLIM_ACTIVITY.names, "origin")


def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new events, recompute affected features, and apply the bot rules to all subscribers.

    ``touched`` marks the recomputed rows. Features are stored before imputation, because new
    events change the fill values for all subscribers.
    """
    output = Output(spark, output_dir)
    log = _get_or_create_log_table(spark, data_dir, output)
    feature_table = output.table("raw_features", STORED_FEATURES, key=["subscriber_id"])
    append_new_events(log, inputs.read_activity_pages(spark, data_dir))
    catch_up_features(feature_table, log)
    flagged = FeatureSet.from_stored(feature_table.read(), settings).flagged(
        settings.thresholds
    )
    return flagged.select(*FEATURES.names, "rule_bot", "touched")


def append_new_events(log: Table, responses: DataFrame) -> None:
    """Deduplicate fetched events by id, and append those not already in the log."""
    events = pages.ingest_activity_pages(responses).filter(isnotnull("id"))
    incoming = materialize(
        first_per_key(events, ["id"], ["subscriber_id", "page", "position"])
    )
    # Use the incoming ids as the lookup side of the join to avoid shuffling the log.
    existing_ids = join_lookup(
        log.read().select("id"), incoming.select("id"), ["id"], "left_semi"
    )
    new_events = incoming.join(existing_ids.distinct(), "id", "left_anti")
    log.append(new_events.withColumn("origin", lit("fetched")))


def catch_up_features(feature_table: Table, log: Table) -> None:
    """Recompute features for subscribers with events in unprocessed log versions.

    Each write to the feature table records the last processed log version, so an interruption
    between the merge and this step loses no updates.
    """

    def compute_features(events: DataFrame, is_touched: bool) -> DataFrame:
        return subscriber_features(build_sessions(events)).withColumn(
            "touched", lit(is_touched)
        )

    initial_version, *later_versions = log.versions()
    if not feature_table.exists():
        feature_table.replace(
            compute_features(
                project_events(log.read_versions([initial_version])), False
            ),
            initial_version.number,
        )
    last_processed = feature_table.position()
    if pending := [
        version for version in later_versions if version.number > last_processed
    ]:
        affected_ids = (
            project_events(log.read_versions(pending))
            .select("subscriber_id")
            .distinct()
        )
        events = join_lookup(
            project_events(log.read()), affected_ids, ["subscriber_id"], "left_semi"
        )
        feature_table.upsert(compute_features(events, True), pending[-1].number)


def _get_or_create_log_table(
    spark: SparkSession, data_dir: str, output: Output
) -> Table:
    log = output.table("activity_log", STORED_LOG)
    if not log.exists():
        decoded = decode_payloads(inputs.read_activity_log(spark, data_dir))
        log.replace(decoded.withColumn("origin", lit("stored")))
    return log
