"""Build and profile the four click-timing features of each subscriber."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, percentile_approx

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators import activity, profiling
from clicksieve.operators.features import (
    SKETCH_ACCURACY,
    FeatureSet,
    estimated_fill_values,
    feature_quantiles,
    subscriber_features,
)
from clicksieve.operators.subscribers import filter_activity_by_subscribers, attach_ctor
from clicksieve.plans.activity import clean_campaign_events
from clicksieve.plans.sessions import email_sessions
from clicksieve.plans.subscribers import publish_sample
from clicksieve.schemas import CLICK_COUNT, CLICK_GAP, FEATURE_NAMES, FEATURES, LATENCY
from clicksieve.sources.inputs import read_activity_log, read_subscribers
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import materialize

SUBSCRIBER_FEATURES = "subscriber_features"
SAMPLE_FEATURES = "sample_features"

HISTOGRAM_BINS = 50
REPORTED_PERCENTILES = [25, 50, 75, 97, 99]

_MISSING_FLAGS = {
    "latency_missing": LATENCY,
    "gap_missing": CLICK_GAP,
    "clicks_missing": CLICK_COUNT,
}


def build_all_subscriber_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> FeatureSet:
    """Build features and exact fill values for all subscribers with at least one session."""
    return FeatureSet.from_events(clean_campaign_events(spark, data_dir), settings)


def raw_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's four features, averaged over their sessions, before imputation."""
    return subscriber_features(email_sessions(spark, data_dir))


def build_subscriber_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and export four imputed features per subscriber from the raw activity log.

    Also reports the fill values and the number of opens and clicks that were skipped
    because of a malformed payload.
    """
    output = Output(spark, output_dir)
    decoded = activity.decode_engagement(read_activity_log(spark, data_dir))
    count_exprs = [
        count("*").alias("opens_and_clicks"),
        count_if(activity.is_malformed()).alias("malformed"),
    ]
    observation = Observation()
    events = activity.project_events(decoded.observe(observation, *count_exprs))
    imputed = publish_features(SUBSCRIBER_FEATURES, events, output, settings)
    # Spark discards observed metrics when a stage produces no output, so recompute them if empty.
    metrics = (
        decoded.agg(*count_exprs).first().asDict()
        if imputed.isEmpty()
        else observation.get
    )
    output.report("payloads", metrics)
    return imputed


def build_sample_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draw the sample and export its features, imputed with the sample's own percentiles."""
    output = Output(spark, output_dir)
    sample = publish_sample(read_subscribers(spark, data_dir), output, settings)
    log = filter_activity_by_subscribers(read_activity_log(spark, data_dir), sample)
    return publish_features(
        SAMPLE_FEATURES, activity.campaign_events(log), output, settings
    )


def publish_features(
    name: str, events: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Build imputed features from campaign events, save them as CSV, and report the fill values."""
    features = FeatureSet.from_events(events, settings)
    imputed = features.filled().select(*FEATURES.names)
    output.save_csv(name, imputed)
    output.report(name, {"fill_values": asdict(features.fill)})
    return imputed


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact percentiles used for imputation, and the null counts of imputed features.

    The click gap's 97th percentile is included for comparison only.
    """
    raw_features = materialize(raw_subscriber_features(spark, data_dir))
    quantiles = feature_quantiles(raw_features, [LATENCY, CLICK_GAP], [0.5, 0.97, 0.99])
    percentiles = {
        "latency_median": quantiles[LATENCY][0.5],
        "gap_p97": quantiles[CLICK_GAP][0.97],
        "gap_p99": quantiles[CLICK_GAP][0.99],
    }
    return raw_features.agg(
        count("*").alias("subscribers"),
        *[
            count_if(isnull(feature)).alias(name)
            for name, feature in _MISSING_FLAGS.items()
        ],
        *[lit(value).cast("double").alias(name) for name, value in percentiles.items()],
    )


def feature_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriber counts and feature statistics for each combination of null features."""
    raw_features = materialize(raw_subscriber_features(spark, data_dir))
    with_null_flags = raw_features.withColumns(
        {name: isnull(feature) for name, feature in _MISSING_FLAGS.items()}
    )
    long_df = profiling.melt(
        with_null_flags, FEATURE_NAMES, "feature", keep=list(_MISSING_FLAGS)
    )
    group_cols = [*_MISSING_FLAGS, "feature"]
    return profiling.describe(long_df, group_cols).select(
        *group_cols, col("row_count").alias("subscribers"), *profiling.STATISTICS
    )


def clickers_without_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who click but never after an open, so have no open-to-click latency."""
    raw_features = raw_subscriber_features(spark, data_dir)
    return profiling.filter_null_pattern(raw_features, [LATENCY], [CLICK_COUNT]).drop(
        LATENCY
    )


def feature_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare summary statistics of the four features before and after imputation."""
    features = build_all_subscriber_features(spark, data_dir, settings)
    stages = {"raw": features.raw, "filled": features.filled()}
    raw, imputed = (
        profiling.melt(df, FEATURE_NAMES, "feature").withColumn("stage", lit(stage))
        for stage, df in stages.items()
    )
    groups = [(stage, name) for stage in stages for name in FEATURE_NAMES]
    summary = profiling.describe(
        raw.union(imputed), ["stage", "feature"], always=groups
    )
    return summary.select("stage", "feature", *profiling.STATISTICS)


def feature_histograms(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of each imputed feature to show its skew before scaling."""
    imputed = build_all_subscriber_features(spark, data_dir, settings).filled()
    long_df = profiling.melt(imputed, FEATURE_NAMES, "feature")
    return profiling.histogram(
        long_df, "feature", dict.fromkeys(FEATURE_NAMES, HISTOGRAM_BINS)
    )


def features_with_ctor(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each subscriber's imputed features to their click-to-open rate and tier, if any."""
    imputed = (
        build_all_subscriber_features(spark, data_dir, settings)
        .filled()
        .select(*FEATURES.names)
    )
    return attach_ctor(imputed, read_subscribers(spark, data_dir), settings.ctor_cutoff)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles used for imputation and scaling in a single pass."""
    probabilities = [pct / 100 for pct in REPORTED_PERCENTILES]
    estimates = {
        name: percentile_approx(name, probabilities, SKETCH_ACCURACY)
        for name in FEATURE_NAMES
    }
    return profiling.aggregate_rows(
        raw_subscriber_features(spark, data_dir),
        [
            {
                "feature": name,
                "pct": pct,
                "n": count(name),
                "estimate": estimates[name][i],
            }
            for name in FEATURE_NAMES
            for i, pct in enumerate(REPORTED_PERCENTILES)
        ],
    )


def approx_filled_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute features with approximate fill values, and add imputation flags and rule labels."""
    raw_features = materialize(raw_subscriber_features(spark, data_dir)).withColumns(
        {"latency_filled": isnull(LATENCY), "gap_filled": isnull(CLICK_GAP)}
    )
    flagged = FeatureSet(
        raw_features, estimated_fill_values(raw_features, settings)
    ).flagged(settings.thresholds)
    return flagged.select(*raw_features.columns, "rule_bot")
