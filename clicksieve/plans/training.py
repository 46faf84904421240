"""Split labelled subscribers into train and test sets; train, evaluate and save random forests.

The labels are derived from the same features that the models are trained on. High scores
therefore show that a model has learnt its labels, not that the labels are correct.
"""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.concurrency import run_concurrently
from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators import forest
from clicksieve.operators.features import FillValues
from clicksieve.operators.labels import LABEL_COLUMNS, apply_rules
from clicksieve.plans.clusters import report_labels, with_both_labels
from clicksieve.plans.features import (
    SAMPLE_FEATURES,
    build_sample_features,
    build_all_subscriber_features,
)
from clicksieve.plans.verdicts import flag_bots_by_rules
from clicksieve.schemas import FEATURES
from clicksieve.small import collect_as_dicts, create_literal_df
from clicksieve.sources.models import save_detectors
from clicksieve.sources.output import Output

SAMPLE_DETECTORS = "sample_detectors"
FULL_LIST_DETECTOR = "full_list_detector"


def stratified_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subscriber's rule label and train/test assignment, stratified by label."""
    flags = flag_bots_by_rules(spark, data_dir, settings=settings)
    split_df = forest.split_labelled_features(flags, "rule_bot", settings).rows
    return split_df.select("subscriber_id", "label", "split")


def balanced_class_weights(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training weights that offset the class imbalance between bots and humans."""
    flags = flag_bots_by_rules(spark, data_dir, settings=settings)
    weights = forest.balanced_weights(
        forest.split_labelled_features(flags, "rule_bot", settings).sizes
    )
    return create_literal_df(spark, weights, forest.CLASS_WEIGHTS_SCHEMA)


def train_forest_on_full_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a forest on the full list's rule labels; return train and test predictions."""
    features = build_all_subscriber_features(spark, data_dir, settings)
    result = train_on_rules(features.filled(), features.fill, settings)
    save_detectors(
        Output(spark, output_dir).models(FULL_LIST_DETECTOR), {"B": result.detector}
    )
    return result.predictions().select(
        "subscriber_id", "label", "split", "bot_score", "bot_probability"
    )


def evaluate_full_list_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the two label sets by the held-out metrics of forests trained on the full list."""
    output = Output(spark, output_dir)
    features = build_all_subscriber_features(spark, data_dir, settings)
    results = train_both("list", features.filled(), features.fill, output, settings)
    return report_metrics("list", results, output)


def train_detectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the sample's features, then train, save and evaluate a forest per label set."""
    output = Output(spark, output_dir)
    build_sample_features(spark, data_dir, output.folder.path, settings=settings)
    return publish_detectors(output, settings)


def publish_detectors(output: Output, settings: Settings) -> DataFrame:
    """Train on the sample features saved in ``output``, save the forests, return their metrics."""
    filled = output.load_csv(SAMPLE_FEATURES, FEATURES)
    fill_values = FillValues(**output.load_report(SAMPLE_FEATURES)["fill_values"])
    results = train_both("sample", filled, fill_values, output, settings)
    detectors = {label_set: result.detector for label_set, result in results.items()}
    _, metrics = run_concurrently(
        output.spark,
        lambda: save_detectors(output.models(SAMPLE_DETECTORS), detectors),
        lambda: report_metrics("sample", results, output),
    )
    return metrics


def train_on_rules(
    filled: DataFrame, fill_values: FillValues, settings: Settings
) -> forest.TrainingResult:
    """Train a forest on the rule-based labels (label set B)."""
    return forest.train_forest(
        apply_rules(filled, settings.thresholds), fill_values, "rule_bot", settings
    )


def train_on_consensus(
    population: str,
    filled: DataFrame,
    fill_values: FillValues,
    output: Output,
    settings: Settings,
) -> forest.TrainingResult:
    """Train a forest on label set A while concurrently reporting the clusters and label counts."""
    labelled = with_both_labels(filled, settings)
    result, _ = run_concurrently(
        output.spark,
        lambda: forest.train_forest(
            labelled, fill_values, LABEL_COLUMNS["A"], settings
        ),
        lambda: report_labels(f"{population}_labels", labelled, output),
    )
    return result


def train_both(
    population: str,
    filled: DataFrame,
    fill_values: FillValues,
    output: Output,
    settings: Settings,
) -> dict[str, forest.TrainingResult]:
    """Train one forest per label set concurrently. Only label set A depends on clustering."""
    consensus_result, rules_result = run_concurrently(
        output.spark,
        lambda: train_on_consensus(population, filled, fill_values, output, settings),
        lambda: train_on_rules(filled, fill_values, settings),
    )
    return {"A": consensus_result, "B": rules_result}


def report_metrics(
    population: str, results: dict[str, forest.TrainingResult], output: Output
) -> DataFrame:
    """Report and return the evaluation metrics, and report why any model could not be trained."""
    metrics = forest.evaluate(output.spark, results)
    records = collect_as_dicts(metrics, len(results))
    skip_reasons = {
        name: r.detector.problem for name, r in results.items() if r.detector.problem
    }
    output.report(
        f"{population}_metrics", {"metrics": records, "not_trained": skip_reasons}
    )
    return create_literal_df(
        output.spark, [tuple(row.values()) for row in records], metrics.schema
    )
