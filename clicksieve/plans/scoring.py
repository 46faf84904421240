"""Score every subscriber with a random forest trained on a sample stratified by tier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from clicksieve.concurrency import run_concurrently
from clicksieve.config import DEFAULTS, Settings
from clicksieve.functions.aggregates import sum_if
from clicksieve.functions.rates import percent_text, pooled_ctor
from clicksieve.operators.features import FeatureSet, fill_features
from clicksieve.operators.forest import Detector, TrainingResult
from clicksieve.operators.labels import apply_rules
from clicksieve.operators.sampling import short_tiers, stratified_sample
from clicksieve.operators.subscribers import attach_ctor, is_eligible
from clicksieve.plans.activity import clean_campaign_events
from clicksieve.plans.features import build_all_subscriber_features
from clicksieve.plans.training import (
    SAMPLE_DETECTORS,
    report_metrics,
    train_detectors,
    train_on_consensus,
    train_on_rules,
)
from clicksieve.schemas import FEATURES, SCORES
from clicksieve.sources.inputs import read_subscribers
from clicksieve.sources.models import load_detectors
from clicksieve.sources.output import Output
from clicksieve.sources.scratch import materialize

BOT_SCORES = "bot_scores"
TRAINING_SAMPLE = "training_sample"


def draw_training_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Draw a stratified sample of the imputed features, and report tiers below their quota."""
    raw_subscribers = read_subscribers(spark, data_dir)
    _, sample = _assign_tiers_and_sample(
        build_all_subscriber_features(spark, data_dir, settings),
        raw_subscribers,
        settings,
    )
    _report_undersized_tiers(sample, Output(spark, output_dir), settings)
    return sample


def score_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features from the full log, train on a stratified sample, and export all scores.

    Scores come from the model trained on rule labels. A second model is trained on consensus
    labels for comparison. Reports the clusters, both models' metrics and the bot rate.
    """
    raw_subscribers = read_subscribers(spark, data_dir)
    events = clean_campaign_events(spark, data_dir)
    return publish_scores(events, raw_subscribers, Output(spark, output_dir), settings)


def publish_scores(
    events: DataFrame, raw_subscribers: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Score all subscribers with campaign events, and save the scores as a table and as CSV."""
    features = FeatureSet.from_events(events, settings)
    population, sample = _assign_tiers_and_sample(features, raw_subscribers, settings)

    def train_and_score() -> tuple[TrainingResult, DataFrame]:
        training_result = train_on_rules(sample, features.fill, settings)
        scored = training_result.detector.score(population)
        return training_result, output.save_table(
            BOT_SCORES, scored.select(*SCORES.names)
        )

    (rules_result, scores), consensus_result, _ = run_concurrently(
        output.spark,
        train_and_score,
        lambda: train_on_consensus(
            TRAINING_SAMPLE, sample, features.fill, output, settings
        ),
        lambda: _report_undersized_tiers(sample, output, settings),
    )
    run_concurrently(
        output.spark,
        lambda: output.save_csv(BOT_SCORES, scores),
        lambda: output.report(
            BOT_SCORES, scores.agg(*_bot_rate_aggregates()).first().asDict()
        ),
        lambda: report_metrics(
            TRAINING_SAMPLE, {"A": consensus_result, "B": rules_result}, output
        ),
    )
    return scores


def bot_rate_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bot rate among scored subscribers, and its effect on the click-to-open rate.

    ``reported_ctor`` is the click-to-open rate of all eligible subscribers; ``cleaned_ctor``
    excludes those flagged as bots.
    """
    raw_subscribers = read_subscribers(spark, data_dir)
    features = build_all_subscriber_features(spark, data_dir, settings)
    population, sample = _assign_tiers_and_sample(features, raw_subscribers, settings)
    scores = train_on_rules(sample, features.fill, settings).detector.score(population)
    eligible = raw_subscribers.filter(is_eligible(settings.min_sent))
    joined = scores.join(eligible, col("subscriber_id") == col("id"), "full")

    def compute_ctor(condition: Column) -> Column:
        return pooled_ctor(
            sum_if(condition, "clicks_count"), sum_if(condition, "opens_count")
        )

    return joined.agg(
        *_bot_rate_aggregates(),
        compute_ctor(lit(True)).alias("reported_ctor"),
        compute_ctor(~col("bot_score").eqNullSafe(1)).alias("cleaned_ctor"),
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all subscribers with both saved models, and include the rule label.

    Each model imputes features with its own saved fill values. The models are trained first only
    if none exist in the output directory.
    """
    output = Output(spark, output_dir)

    def load_or_train_detectors() -> dict[str, Detector]:
        if not output.models(SAMPLE_DETECTORS).published():
            train_detectors(spark, data_dir, output.folder.path, settings=settings)
        return load_detectors(output.models(SAMPLE_DETECTORS))

    detectors, features = run_concurrently(
        spark,
        load_or_train_detectors,
        lambda: build_all_subscriber_features(spark, data_dir, settings),
    )
    scored, prediction_cols = features.raw, []
    for label_set, detector in sorted(detectors.items()):
        renames = {
            f"bot_{field}": f"{field}_{label_set.lower()}"
            for field in ("score", "probability")
        }
        scored = detector.score(scored).withColumnsRenamed(renames)
        prediction_cols += renames.values()
    flagged = apply_rules(fill_features(scored, features.fill), settings.thresholds)
    return flagged.select("subscriber_id", "rule_bot", *prediction_cols)


def _assign_tiers_and_sample(
    features: FeatureSet, raw_subscribers: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return all subscribers' imputed features with tiers, and a stratified training sample."""
    population = materialize(
        attach_ctor(features.filled(), raw_subscribers, settings.ctor_cutoff)
    )
    candidates = population.select(*FEATURES.names, "ctor", "tier")
    sample = stratified_sample(
        candidates, "tier", settings.quotas, "subscriber_id", settings.seed
    )
    return population, materialize(sample)


def _report_undersized_tiers(
    sample: DataFrame, output: Output, settings: Settings
) -> None:
    output.report(
        TRAINING_SAMPLE, {"short_tiers": short_tiers(sample, "tier", settings.quotas)}
    )


def _bot_rate_aggregates() -> list[Column]:
    """Return the bot rate aggregates. The denominator is scored subscribers, not the full list."""
    scored_count = count("subscriber_id")
    flagged_count = count_if(col("bot_score") == 1)
    return [
        scored_count.alias("scored"),
        flagged_count.alias("flagged"),
        try_divide(flagged_count, scored_count).alias("bot_rate"),
        percent_text(flagged_count, scored_count).alias("bot_rate_text"),
    ]
