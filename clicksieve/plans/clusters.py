"""Cluster all subscribers, choose the number of clusters, and derive the two label sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import ArrayType

from clicksieve.config import DEFAULTS, Settings
from clicksieve.operators import clustering
from clicksieve.operators.cells import Cells
from clicksieve.operators.kmeans import fit_kmeans
from clicksieve.operators.labels import (
    LABEL_COLUMNS,
    RULE_NAMES,
    apply_rules,
    count_labels,
    count_rule_hits,
    with_label_sets,
)
from clicksieve.operators.silhouette import mean_silhouettes, select_k
from clicksieve.plans.features import (
    build_sample_features,
    build_all_subscriber_features,
)
from clicksieve.plans.subscribers import SAMPLE
from clicksieve.schemas import BOOLEAN, DOUBLE, FEATURE_NAMES, INT, schema
from clicksieve.small import collect_as_dicts, create_literal_df
from clicksieve.sources.output import Output

LABELLED_SAMPLE = "labelled_sample"

_FIT_SCHEMA = schema(k=INT, centers=ArrayType(ArrayType(DOUBLE)), inertia=DOUBLE)


def robust_scaled_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three clustering features, scaled by median and interquartile range.

    They are too heavy-tailed to standardize by mean and standard deviation.
    """
    scaled_df = clustering.robust_scale(
        build_all_subscriber_features(spark, data_dir, settings).filled()
    )
    return scaled_df.select("subscriber_id", *clustering.SCALED_FEATURES)


def kmeans_bot_clusters(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign subscribers to one of two behavioural clusters and flag the bot cluster."""
    clustered_df = _assign_bot_clusters(spark, data_dir, settings).filter(
        isnotnull("kmeans_label")
    )
    return clustered_df.select("subscriber_id", "kmeans_label", "kmeans_bot")


def cluster_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size and feature means of the bot and human clusters."""
    return clustering.profile_clusters(
        _assign_bot_clusters(spark, data_dir, settings), "kmeans_bot"
    )


def elbow_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the centroids and inertia for each k, for use with the elbow method."""
    _, clusterings = _fit_kmeans_sweep(
        build_all_subscriber_features(spark, data_dir, settings).filled(), settings
    )
    rows = [(k, fit.centers.tolist(), fit.inertia) for k, fit in clusterings.items()]
    return create_literal_df(spark, rows, _FIT_SCHEMA)


def choose_k_by_silhouette(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean silhouette score for each k, flagging the best as ``chosen``."""
    imputed_df = build_all_subscriber_features(spark, data_dir, settings).filled()
    return _evaluate_kmeans_sweep(imputed_df, settings).drop("inertia")


def choose_k_for_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the inertia and silhouette score for each k on the sample used for labelling."""
    imputed_df = build_sample_features(spark, data_dir, output_dir, settings=settings)
    return _evaluate_kmeans_sweep(imputed_df, settings)


def consensus_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label all subscribers: label B from the rules, and label A where the clustering agrees."""
    imputed_df = build_all_subscriber_features(spark, data_dir, settings).filled()
    labelled_df = with_both_labels(imputed_df, settings)
    report_labels("list_labels", labelled_df, Output(spark, output_dir))
    return labelled_df.select(
        "subscriber_id", "kmeans_bot", "rule_bot", *LABEL_COLUMNS.values()
    )


def label_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the sample with its random forest training labels and the rules each bot triggered.

    Subscribers whose cluster and rule labels disagree are kept with a null ``ver_a_bot``. Also
    reports the hits per rule and the label counts.
    """
    output = Output(spark, output_dir)
    imputed_df = build_sample_features(
        spark, data_dir, output.folder.path, settings=settings
    )
    tiers = output.load_table(SAMPLE).select(col("id").alias("subscriber_id"), "tier")
    labelled_df = with_both_labels(imputed_df, settings).join(tiers, "subscriber_id")
    label_cols = [
        *RULE_NAMES,
        "rule_bot",
        "kmeans_label",
        "kmeans_bot",
        *LABEL_COLUMNS.values(),
    ]
    saved_df = output.save_table(
        LABELLED_SAMPLE,
        labelled_df.select("subscriber_id", "tier", *FEATURE_NAMES, *label_cols),
    )
    output.report(
        "sample_rule_hits",
        collect_as_dicts(count_rule_hits(saved_df), len(RULE_NAMES) + 1),
    )
    report_labels("sample_labels", saved_df, output)
    return saved_df


def with_both_labels(imputed_df: DataFrame, settings: Settings) -> DataFrame:
    """Add cluster assignments, rule flags and both label sets to the imputed features."""
    clustered_df = clustering.with_bot_cluster(imputed_df, settings)
    return with_label_sets(apply_rules(clustered_df, settings.thresholds))


def report_labels(name: str, labelled_df: DataFrame, output: Output) -> None:
    """Report the cluster profiles and label counts."""
    metrics = {
        "clusters": collect_as_dicts(
            clustering.profile_clusters(labelled_df, "kmeans_bot"), 2
        ),
        "labels": collect_as_dicts(count_labels(labelled_df), len(LABEL_COLUMNS)),
    }
    output.report(name, metrics)


def _assign_bot_clusters(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    imputed_df = build_all_subscriber_features(spark, data_dir, settings).filled()
    return clustering.with_bot_cluster(imputed_df, settings)


def _fit_kmeans_sweep(
    imputed_df: DataFrame, settings: Settings
) -> tuple[DataFrame, dict[int, Cells]]:
    points = clustering.distinct_points(clustering.robust_scale(imputed_df))
    return points, fit_kmeans(points, range(2, settings.max_clusters + 1), settings)


def _evaluate_kmeans_sweep(imputed_df: DataFrame, settings: Settings) -> DataFrame:
    points, clusterings = _fit_kmeans_sweep(imputed_df, settings)
    silhouettes = mean_silhouettes(points, clusterings)
    rows = [
        (
            k,
            fit.centers.tolist(),
            fit.inertia,
            silhouettes[k],
            k == select_k(silhouettes),
        )
        for k, fit in clusterings.items()
    ]
    return create_literal_df(
        imputed_df.sparkSession,
        rows,
        schema(_FIT_SCHEMA, silhouette=DOUBLE, chosen=BOOLEAN),
    )
