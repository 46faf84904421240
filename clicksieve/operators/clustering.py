"""Cluster subscribers by behaviour with k-means and identify the bot cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, bround, col, count, isnotnull, lit

from clicksieve.config import Settings
from clicksieve.operators.cells import Cells
from clicksieve.operators.features import feature_quantiles
from clicksieve.operators.kmeans import fit_kmeans
from clicksieve.schemas import CLICK_COUNT, CLICK_GAP, EARLY_CLICK_SHARE, FEATURE_NAMES
from clicksieve.sources.scratch import materialize

# Latency is excluded: its long tail would separate late readers rather than scanners.
SCALED_FEATURE_SOURCES = {
    "prop_scaled": EARLY_CLICK_SHARE,
    "gap_scaled": CLICK_GAP,
    "clicks_scaled": CLICK_COUNT,
}
SCALED_FEATURES = list(SCALED_FEATURE_SOURCES)


def robust_scale(features: DataFrame) -> DataFrame:
    """Add the three clustering features, each scaled as ``(x - median) / IQR``.

    An IQR of 0 is treated as 1. That is the usual case for clicks before opens, and MLlib's scaler
    would zero out the feature that distinguishes scanners.
    """
    quartiles = feature_quantiles(
        features, list(SCALED_FEATURE_SOURCES.values()), [0.25, 0.5, 0.75]
    )

    def scale_feature(name: str) -> Column:
        p25, median, p75 = quartiles[name].values()
        return (
            col(name) if median is None else (col(name) - median) / (p75 - p25 or 1.0)
        )

    return features.withColumns(
        {alias: scale_feature(name) for alias, name in SCALED_FEATURE_SOURCES.items()}
    )


def distinct_points(scaled_df: DataFrame) -> DataFrame:
    """Materialize each distinct ``point`` with its count as ``weight``. Non-clickers share a point."""
    point_counts = scaled_df.groupBy(*SCALED_FEATURES).agg(count("*").alias("weight"))
    points = point_counts.select(array(*SCALED_FEATURES).alias("point"), "weight")
    # Clustering costs far more than reading, so write one file per core even if the files are small.
    return materialize(
        points.repartition(scaled_df.sparkSession.sparkContext.defaultParallelism)
    )


def with_bot_cluster(features: DataFrame, settings: Settings) -> DataFrame:
    """Split imputed features into two clusters, adding ``kmeans_label`` and ``kmeans_bot``.

    Cluster labels are arbitrary, so the bot cluster is the one with the higher click-before-open
    rate, with ties broken by the higher click count. Both columns are null if the features
    can't be clustered.
    """
    scaled_df = robust_scale(features)
    clusterings = fit_kmeans(distinct_points(scaled_df), [2], settings)
    if not clusterings:
        null_label = lit(None).cast("int")
        return features.withColumns(
            {"kmeans_label": null_label, "kmeans_bot": null_label}
        )
    sq_dist_0, sq_dist_1 = (
        sum(
            (col(name) - coordinate) ** 2
            for name, coordinate in zip(SCALED_FEATURES, center)
        )
        for center in clusterings[2].centers.tolist()
    )
    labelled_df = scaled_df.select(
        *features.columns, (sq_dist_1 < sq_dist_0).cast("int").alias("kmeans_label")
    )
    is_bot = col("kmeans_label") == bot_cluster_label(clusterings[2])
    return labelled_df.withColumn("kmeans_bot", is_bot.cast("int"))


def bot_cluster_label(cells: Cells) -> int:
    """Return the label of the most scanner-like cluster, breaking ties by lowest label.

    Scaling preserves the order of means, and the cells already aggregate all points, so no extra
    pass is needed. Rounding prevents floating-point summation order from deciding a tie.
    """

    def get_ranking_key(cluster: int) -> tuple[float, float]:
        mask = cells.cluster == cluster
        means = dict(
            zip(
                SCALED_FEATURES,
                np.average(cells.mean[mask], 0, cells.weight[mask]).round(12),
            )
        )
        return means["prop_scaled"], means["clicks_scaled"]

    return max(np.unique(cells.cluster).tolist(), key=get_ranking_key)


def profile_clusters(features: DataFrame, cluster_col: str) -> DataFrame:
    """Return each cluster's size and unscaled feature means, rounded to four decimals."""
    means = [bround(avg(name), 4).alias(name) for name in FEATURE_NAMES]
    clustered_df = features.filter(isnotnull(cluster_col))
    return clustered_df.groupBy(cluster_col).agg(
        count("*").alias("subscribers"), *means
    )
