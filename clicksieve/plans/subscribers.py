"""Clean, profile and sample the subscriber list."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators import profiling, subscribers
from clicksieve.operators.sampling import short_tiers, stratified_sample
from clicksieve.schemas import CLEAN_SUBSCRIBERS, COUNTERS
from clicksieve.sources.inputs import read_subscribers
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import cached, materialize

SAMPLE = "subscriber_sample"

RATE_METRICS = ["open_rate", "click_rate", "ctor"]
METRICS = COUNTERS + RATE_METRICS
HISTOGRAM_BINS = {"ctor": 60, "sent": 100}


def clean_subscribers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate by email, keep eligible subscribers, and add click-to-open rate and tier."""
    return subscribers.clean(read_subscribers(spark, data_dir), settings)


def eligible_subscribers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return subscribers to fetch logs for: those who meet ``min_sent`` and have a defined CTOR."""
    return subscribers.eligible_ids(
        read_subscribers(spark, data_dir), settings.min_sent
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers dropped by email deduplication, each with the subscriber retained."""
    return subscribers.dropped_duplicates(read_subscribers(spark, data_dir))


def subscriber_cleaning_funnel(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the subscribers retained and dropped at each cleaning step."""
    filter_flags = struct(
        subscribers.meets_min_sent(settings.min_sent).alias("sent"),
        subscribers.is_eligible(settings.min_sent).alias("eligible"),
    )
    by_email = read_subscribers(spark, data_dir).groupBy("email")
    by_email = by_email.agg(
        count("*").alias("listed"), min_by(filter_flags, "id").alias("kept")
    )
    counts = {
        "raw": coalesce(F.sum("listed"), lit(0)),
        "unique_email": count("*"),
        "sent": count_if("kept.sent"),
        "defined_ctor": count_if("kept.eligible"),
    }
    rows = [
        {
            "step_no": n,
            "step": step,
            "row_count": counts[step],
            "dropped": counts[prev_step] - counts[step],
        }
        for n, (prev_step, step) in enumerate(pairwise(["raw", *counts]), 1)
    ]
    return profiling.aggregate_rows(by_email, rows)


def high_ctor_subscribers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned subscribers whose click-to-open rate is strictly above the cutoff."""
    cleaned = clean_subscribers(spark, data_dir, settings=settings)
    return cleaned.filter(col("ctor") > settings.ctor_cutoff)


def subscriber_metrics_long(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot each cleaned subscriber's counts and rates to long format for plotting."""
    cleaned = clean_subscribers(spark, data_dir, settings=settings)
    long_df = profiling.melt(cleaned, METRICS, "variable", keep=["id"])
    metric_family = when(col("variable").isin(COUNTERS), "count").otherwise("rate")
    return long_df.select(
        "id",
        "variable",
        metric_family.alias("family"),
        col("value").alias("metric_value"),
    )


def subscriber_metric_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each count and rate, per tier and for ``all`` cleaned subscribers."""
    return _describe_by_tier(clean_subscribers(spark, data_dir, settings=settings))


def sample_metric_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each count and rate in the sample, to check tier sizes and value ranges."""
    with cached(clean_subscribers(spark, data_dir, settings=settings)) as candidates:
        return _describe_by_tier(_draw_sample(candidates, settings))


def subscriber_box_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each count and rate."""
    metrics = materialize(
        clean_subscribers(spark, data_dir, settings=settings).select(*METRICS)
    )
    return profiling.box_stats(profiling.melt(metrics, METRICS, "variable"), "variable")


def subscriber_histograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute histograms of click-to-open rates and send counts for choosing the tier cutoff.

    Infinite rates cannot be binned, so they are excluded and their count is reported.
    """
    cleaned = clean_subscribers(spark, data_dir, settings=settings)
    metrics = materialize(cleaned.select(*HISTOGRAM_BINS))
    infinite_count = metrics.filter(F.abs("ctor") == float("inf")).count()
    Output(spark, output_dir).report(
        "subscriber_histograms", {"infinite_rates_left_out": infinite_count}
    )
    long_df = profiling.melt(metrics, list(HISTOGRAM_BINS), "variable")
    return profiling.histogram(long_df, "variable", HISTOGRAM_BINS)


def reload_saved_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the cleaned subscribers as CSV, and read them back as the next stage would."""
    output = Output(spark, output_dir)
    output.save_csv(
        "clean_subscribers", clean_subscribers(spark, data_dir, settings=settings)
    )
    return output.load_csv("clean_subscribers", CLEAN_SUBSCRIBERS)


def build_subscriber_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the subscriber list, then draw and export a sample stratified by tier.

    Most subscribers never click, so a simple random sample would contain too few link scanners to
    train on. Tiers below their quota are included in full and reported.
    """
    return publish_sample(
        read_subscribers(spark, data_dir), Output(spark, output_dir), settings
    )


def publish_sample(
    raw_subscribers: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Clean the raw subscribers, draw a stratified sample, and save it as a table and as CSV."""
    with cached(subscribers.clean(raw_subscribers, settings)) as candidates:
        sample = output.save_table(SAMPLE, _draw_sample(candidates, settings))
    output.save_csv(SAMPLE, sample)
    output.report(SAMPLE, {"short_tiers": short_tiers(sample, "tier", settings.quotas)})
    return sample


def _draw_sample(candidates: DataFrame, settings: Settings) -> DataFrame:
    return stratified_sample(candidates, "tier", settings.quotas, "id", settings.seed)


def _describe_by_tier(cleaned: DataFrame) -> DataFrame:
    metrics = materialize(cleaned.select("tier", *METRICS))
    tier_metrics = metrics.withColumn("tier", explode(array("tier", lit("all"))))
    summary = profiling.describe(
        profiling.melt(
            tier_metrics.dropna(subset="tier"), METRICS, "variable", keep=["tier"]
        ),
        ["tier", "variable"],
        always=[("all", metric) for metric in METRICS],
    )
    return summary.select("tier", "variable", "n_infinite", *profiling.STATISTICS)
