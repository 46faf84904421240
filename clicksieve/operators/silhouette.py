"""Approximate mean Euclidean silhouette scores without computing all pairwise distances.

MLlib's evaluator uses squared distances, which is a different metric. The Euclidean score needs
each point's mean distance to every cluster. Here each point is compared with the cells that
summarise the clusters, which takes linear time and has an error of a few thousandths.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.cells import Cells
from clicksieve.small import collect_bounded

_DISTANCES_PER_STEP = 100_000


def mean_silhouettes(
    points: DataFrame, clusterings: Mapping[int, Cells]
) -> dict[int, float]:
    """Return the mean silhouette score per k for the clustered ``point`` and ``weight`` rows."""
    if not clusterings:
        return {}
    broadcast_summaries = points.sparkSession.sparkContext.broadcast(
        {
            k: (
                c.centers,
                c.mean,
                c.spread,
                np.eye(len(c.centers))[c.cluster] * c.weight[:, None],
            )
            for k, c in clusterings.items()
        }
    )

    # Nested functions are serialized with the task, so executors don't need this package.
    def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(rows.T, others.T))

    def compute_scores(rows: np.ndarray, k: int) -> np.ndarray:
        centers, means, spreads, membership = broadcast_summaries.value[k]
        sizes = membership.sum(axis=0)
        dist_sums = np.sqrt(squared_distances(rows, means) + spreads) @ membership
        labels = squared_distances(rows, centers).argmin(axis=1)
        is_assigned = labels[:, None] == np.arange(len(sizes))
        intra_dist = dist_sums[is_assigned] / np.maximum(sizes[labels] - 1, 1)
        inter_dist = np.where(
            is_assigned | (sizes == 0), np.inf, dist_sums / np.maximum(sizes, 1)
        ).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & (max_dist > 0) & np.isfinite(max_dist)
        return np.divide(
            inter_dist - intra_dist, max_dist, out=np.zeros(len(rows)), where=is_defined
        )

    def sum_batch_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            weights = batch["weight"].to_numpy()
            for k, (_, means, _, _) in broadcast_summaries.value.items():
                chunk_size = max(1, _DISTANCES_PER_STEP // len(means))
                total = math.fsum(
                    compute_scores(rows[i : i + chunk_size], k)
                    @ weights[i : i + chunk_size]
                    for i in range(0, len(rows), chunk_size)
                )
                yield pa.record_batch(
                    {"k": [k], "total": [total], "weight": [weights.sum()]}
                )

    try:
        score_sums = points.mapInArrow(
            sum_batch_scores, "k long, total double, weight long"
        )
        mean_scores = score_sums.groupBy("k").agg(F.sum("total") / F.sum("weight"))
        return dict(collect_bounded(mean_scores, len(clusterings)))
    finally:
        broadcast_summaries.destroy()


def select_k(silhouettes: Mapping[int, float]) -> int | None:
    """Return the k with the highest silhouette score, breaking ties by the lowest k."""
    return min(silhouettes, key=lambda k: (-silhouettes[k], k), default=None)
