"""Engagement metrics with and without bots, the end goal of bot detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
)

from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.aggregates import sum_if
from clicksieve.functions.rates import pooled_ctor
from clicksieve.operators.features import FeatureSet, subscriber_features
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.profiling import aggregate_rows
from clicksieve.operators.sessions import build_detailed_sessions
from clicksieve.operators.subscribers import is_eligible
from clicksieve.plans.activity import clean_campaign_events
from clicksieve.plans.sessions import SIGNALS
from clicksieve.plans.verdicts import flag_bots_by_rules
from clicksieve.schemas import SESSION_KEY
from clicksieve.sources.inputs import read_subscribers
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import materialize, workspace

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per sketch.
REACH_SKETCH_BITS = 14


def ctor_before_after_bots(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute eligible subscribers' click-to-open rate overall, for bots and excluding bots."""
    flags = flag_bots_by_rules(spark, data_dir, settings=settings)
    eligible_df = read_subscribers(spark, data_dir).filter(
        is_eligible(settings.min_sent)
    )
    flagged_df = eligible_df.join(
        _filter_bots(flags), col("id") == col("subscriber_id"), "left"
    )
    is_bot = isnotnull("rule_bot")

    def build_totals(population: str, condition: Column) -> dict[str, object]:
        sums = {
            name: sum_if(condition, name)
            for name in ("sent", "opens_count", "clicks_count")
        }
        return {
            "population": population,
            "subscribers": count_if(condition),
            **sums,
            "ctor": pooled_ctor(sums["clicks_count"], sums["opens_count"]),
        }

    rows = [
        build_totals("all", lit(True)),
        build_totals("bots", is_bot),
        build_totals("without_bots", ~is_bot),
    ]
    return aggregate_rows(flagged_df, rows)


def campaign_clean_engagement(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute openers, clickers and click-to-open rate per campaign, with and without bots."""
    sessions = materialize(
        build_detailed_sessions(clean_campaign_events(spark, data_dir)).select(
            *SESSION_KEY, *SIGNALS, (col("open_counts") > 0).alias("opened")
        )
    )
    features = FeatureSet.from_stored(
        materialize(subscriber_features(sessions)), settings
    )
    bots = _filter_bots(features.flagged(settings.thresholds))

    def build_engagement_aggs(prefix: str, condition: Column) -> list[Column]:
        openers = count_if(condition & col("opened"))
        clickers = count_if(condition & isnotnull("click_counts"))
        metrics = {
            "openers": openers,
            "clickers": clickers,
            "ctor": pooled_ctor(clickers, openers),
        }
        return [metric.alias(prefix + name) for name, metric in metrics.items()]

    return (
        join_lookup(sessions, bots, ["subscriber_id"], "left")
        .groupBy("email_id")
        .agg(
            *build_engagement_aggs("", lit(True)),
            *build_engagement_aggs("human_", isnull("rule_bot")),
        )
    )


def remove_bot_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the campaign events of subscribers not flagged as bots, for downstream analysis."""
    with workspace(spark) as materialize_temp:
        events = materialize_temp(clean_campaign_events(spark, data_dir))
        bots = _filter_bots(
            FeatureSet.from_events(events, settings).flagged(settings.thresholds)
        )
        human_events = join_lookup(events, bots, ["subscriber_id"], "left_anti")
        return Output(spark, output_dir).save_table("human_events", human_events)


def approx_event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct openers and clickers per campaign and overall (null ``email_id``).

    Only HyperLogLog sketches are shuffled, and the overall counts merge the per-campaign sketches.
    """
    campaign_sketches = (
        clean_campaign_events(spark, data_dir)
        .groupBy("subject_type", "email_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("subscriber_id", REACH_SKETCH_BITS).alias("sketch"),
        )
    )
    grouping_sets = [["subject_type", "email_id"], ["subject_type"]]
    return campaign_sketches.groupingSets(
        grouping_sets, "subject_type", "email_id"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("subscribers"),
    )


def _filter_bots(flags: DataFrame) -> DataFrame:
    return flags.filter("rule_bot = 1").select("subscriber_id", "rule_bot")
