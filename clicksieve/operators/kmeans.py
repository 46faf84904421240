"""K-means with multiple initializations and values of k, in a few passes over the data.

MLlib fits one initialization of one k at a time, so ten restarts for nine values of k would scan
the points about two thousand times, and its initialization ignores their weights. Here all values
of k share each pass. A pass assigns every point to its nearest centre and aggregates the clusters
into cells. Restarts and iterations run on that small set of cells, and the next pass evaluates
the best result on all points, until the inertia stops decreasing.
"""

import logging
import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, size

from clicksieve.config import Settings
from clicksieve.operators.cells import Cells, aggregate_into_cells

logger = logging.getLogger(__name__)

# Minimum relative decrease in inertia required to run another pass.
_MIN_GAIN = 1e-4


def fit_kmeans(
    points: DataFrame, k_values: Iterable[int], settings: Settings
) -> dict[int, Cells]:
    """Fit k-means for each k on materialized rows of a distinct ``point`` and its ``weight``.

    Any k above the number of points is skipped, and the result is empty if a coordinate is null.
    A fit that hasn't converged after ``settings.kmeans_iterations`` passes logs a warning,
    and is omitted if it still has fewer than k centres.
    """
    sq_norm = aggregate("point", lit(0.0), lambda acc, x: acc + x * x)
    point_count, non_null_count, dimensions, mean_sq_norm = points.agg(
        count("*"),
        count(sq_norm),
        F.max(size("point")),
        F.sum(sq_norm * col("weight")) / F.sum("weight"),
    ).first()
    pending_ks = [k for k in k_values if k <= point_count == non_null_count]
    if not pending_ks:
        return {}

    initial_cells = aggregate_into_cells(
        points, {1: (np.zeros((1, dimensions)), mean_sq_norm)}
    )[1]
    fits = dict.fromkeys(pending_ks, initial_cells)
    passes = 0
    while candidates := {
        k: refined
        for k in pending_ks
        if (refined := _refine_centers(fits[k], k, settings))
    }:
        pending_ks = list(candidates)
        if passes == settings.kmeans_iterations:
            logger.warning(
                "k-means had not settled after %d passes for k in %s",
                passes,
                pending_ks,
            )
            break
        fits |= aggregate_into_cells(points, candidates)
        passes += 1
    return {k: fit for k, fit in fits.items() if len(fit.centers) == k}


def _refine_centers(
    cells: Cells, k: int, settings: Settings
) -> tuple[np.ndarray, float] | None:
    """Return the best centres for the cells and their mean squared distance; ``None`` if converged.

    Coarse cells may yield fewer than k centres; the next pass then produces finer cells.
    """
    rng = np.random.default_rng([settings.seed, k])
    initializations = [cells.centers] if len(cells.centers) == k else []
    initializations += [
        _init_kmeans_plus_plus(cells, k, rng) for _ in range(settings.kmeans_starts)
    ]
    fits = [
        _run_lloyd_iterations(cells, init, settings.kmeans_iterations)
        for init in initializations
    ]
    centers, inertia = min(fits, key=lambda fit: fit[1])
    if len(cells.centers) == k and inertia >= cells.inertia * (1 - _MIN_GAIN):
        return None
    return np.array(sorted(centers.tolist())), inertia / cells.weight.sum()


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++.

    Each step samples candidates by weighted squared distance and keeps the one that minimizes cost.
    """
    center_indices = [
        rng.choice(len(cells.weight), p=cells.weight / cells.weight.sum())
    ]
    costs = _squares(cells, cells.mean[center_indices])[:, 0] * cells.weight
    while len(center_indices) < k and costs.any():
        candidates = rng.choice(len(costs), 2 + int(math.log(k)), p=costs / costs.sum())
        candidate_costs = np.minimum(
            _squares(cells, cells.mean[candidates]).T * cells.weight, costs
        )
        best_index = candidate_costs.sum(axis=1).argmin()
        center_indices.append(candidates[best_index])
        costs = candidate_costs[best_index]
    return cells.mean[center_indices]


def _run_lloyd_iterations(
    cells: Cells, centers: np.ndarray, max_iter: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm until convergence or ``max_iter``; return the centres and inertia."""
    for _ in range(max_iter):
        weights = (
            np.eye(len(centers))[_squares(cells, centers).argmin(axis=1)].T
            * cells.weight
        )
        cluster_sizes = weights.sum(axis=1, keepdims=True)
        new_centers = np.divide(
            weights @ cells.mean,
            cluster_sizes,
            out=centers.copy(),
            where=cluster_sizes > 0,
        )
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
    return centers, float(
        (_squares(cells, centers).min(axis=1) + cells.spread) @ cells.weight
    )


def _squares(cells: Cells, centers: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(cells.mean.T, centers.T))
