"""Flag link scanners using the threshold rules, and report on who was flagged and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from clicksieve.concurrency import map_concurrently
from clicksieve.config import DEFAULTS, HIGH, TIERS, Settings
from clicksieve.operators import activity
from clicksieve.operators.features import FeatureSet
from clicksieve.operators.labels import FLAG_COLUMNS, RULE_NAMES, count_rule_hits
from clicksieve.operators.metrics import confusion_matrix
from clicksieve.operators.profiling import aggregate_rows
from clicksieve.operators.subscribers import attach_ctor, is_eligible
from clicksieve.plans.features import build_all_subscriber_features
from clicksieve.schemas import CLICK_COUNT, CLICK_GAP
from clicksieve.sources.inputs import read_activity_log, read_subscribers
from clicksieve.sources.scratch import workspace


def flag_bots_by_rules(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag subscribers who behave like link scanners, showing which of the four rules matched."""
    features = build_all_subscriber_features(spark, data_dir, settings)
    return features.flagged(settings.thresholds).select(*FLAG_COLUMNS)


def rule_hit_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the subscribers flagged by each rule, and those flagged by that rule only."""
    return count_rule_hits(flag_bots_by_rules(spark, data_dir, settings=settings))


def single_signal_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each rule and the high click-to-open tier as sole predictors of ``rule_bot``."""
    signals = {name: col(name) for name in RULE_NAMES}
    signals["high_tier"] = col("tier").eqNullSafe(HIGH)

    def build_metrics(name: str, signal: Column) -> dict[str, object]:
        matrix = confusion_matrix(col("rule_bot"), signal.cast("int"))
        return {
            "predictor": name,
            **matrix._asdict(),
            "bot_precision": matrix.precision(),
            "bot_recall": matrix.recall(),
            "bot_f1": matrix.f1(),
        }

    flags = _flags_with_tier(spark, data_dir, settings)
    return aggregate_rows(
        flags, [build_metrics(name, signal) for name, signal in signals.items()]
    )


def bot_rate_by_tier(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bot rate per click-to-open tier, to check that tiers correlate with scanners."""
    is_flagged = col("rule_bot") == 1

    def build_metrics(tier: str | None) -> dict[str, object]:
        in_tier = col("tier").eqNullSafe(tier)
        scored = count_if(in_tier)
        flagged = count_if(in_tier & is_flagged)
        return {
            "tier": tier or "none",
            "scored": scored,
            "with_clicks": count_if(in_tier & col("has_click_signal")),
            "flagged": flagged,
            "bot_rate": try_divide(flagged, scored),
            "share_of_bots": try_divide(flagged, count_if(is_flagged)),
        }

    flags = _flags_with_tier(spark, data_dir, settings)
    return aggregate_rows(flags, map(build_metrics, [*TIERS, None])).filter(
        "scored > 0"
    )


def bot_rate_by_source(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bot rate per sign-up source for subscribers on the list."""
    flags = flag_bots_by_rules(spark, data_dir, settings=settings)
    return (
        read_subscribers(spark, data_dir)
        .join(flags, col("id") == col("subscriber_id"), "left")
        .groupBy("source")
        .agg(
            count("*").alias("subscribers"),
            count("subscriber_id").alias("scored"),
            count_if(col("rule_bot") == 1).alias("flagged"),
            avg("rule_bot").alias("bot_rate"),
        )
    )


def scoring_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers by eligibility and logged activity, to show how many can be scored."""
    log = read_activity_log(spark, data_dir)
    engagement_payload = when(activity.is_engagement(), col("properties")).otherwise(
        "{}"
    )
    activity_flags = activity.decode_payloads(
        log.withColumn("properties", engagement_payload)
    ).select(
        "subscriber_id",
        lit(True).alias("logged"),
        activity.is_campaign_event().alias("engaged"),
        (activity.is_campaign_event() & activity.is_click()).alias("clicked"),
    )
    subscribers = read_subscribers(spark, data_dir).select(
        col("id").alias("subscriber_id"),
        is_eligible(settings.min_sent).eqNullSafe(True).alias("eligible"),
    )
    eligible = bool_or("eligible")
    list_status = (
        when(eligible, "eligible").when(~eligible, "ineligible").otherwise("unlisted")
    )
    activity_level = (
        when(bool_or("clicked"), "clicks")
        .when(bool_or("engaged"), "opens_only")
        .when(bool_or("logged"), "other_events")
        .otherwise("no_log")
    )
    return (
        activity_flags.unionByName(subscribers, allowMissingColumns=True)
        .groupBy("subscriber_id")
        .agg(list_status.alias("listing"), activity_level.alias("evidence"))
        .groupBy("listing", "evidence")
        .agg(count("*").alias("subscribers"))
    )


def repeated_event_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the subscribers whose bot flag would change if events were deduplicated.

    A click that was fetched twice looks like two clicks with the same timestamp.
    """
    decoded = activity.decode_engagement(read_activity_log(spark, data_dir))
    output_cols = ["rule_bot", CLICK_GAP, CLICK_COUNT]

    def compute_flags(df: DataFrame) -> DataFrame:
        flags = FeatureSet.from_events(df, settings).flagged(settings.thresholds)
        return flags.select("subscriber_id", *output_cols)

    with workspace(spark) as materialize:
        events = materialize(activity.project_events(decoded, keep=["id"]))
        original, deduped = map_concurrently(
            spark, compute_flags, [events, events.distinct()]
        )
    deduped = deduped.withColumnsRenamed({name: f"{name}_once" for name in output_cols})
    return original.join(deduped, "subscriber_id").filter("rule_bot != rule_bot_once")


def _flags_with_tier(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    flags = flag_bots_by_rules(spark, data_dir, settings=settings)
    return attach_ctor(flags, read_subscribers(spark, data_dir), settings.ctor_cutoff)
