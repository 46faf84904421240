"""Brute-force reference implementations of the operators in plain Python."""

import ast
from collections import defaultdict
from itertools import pairwise

import numpy as np


def group_events(log: list[dict]) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in log:
        groups[
            row["subscriber_id"], ast.literal_eval(row["properties"])["campaign_id"]
        ].append(row)
    return groups


def compute_signals(rows: list[dict]) -> tuple:
    """Return the first click time, first open time and four signals for one session."""
    timestamped = [row for row in rows if row["created_at"]]
    clicks, opens = (
        sorted(
            row["created_at"]
            for row in timestamped
            if row["subject_type"] == event_type
        )
        for event_type in ("clicks", "opens")
    )
    first_click = min(clicks, default=None)
    first_open = min(opens, default=None)
    is_early_click = bool(clicks) and (not opens or first_click < first_open)
    latency = (
        (first_click - first_open).total_seconds()
        if clicks and not is_early_click
        else None
    )
    min_gap = min(((b - a).total_seconds() for a, b in pairwise(clicks)), default=None)
    click_count = sum(row["subject_type"] == "clicks" for row in rows)
    return (
        first_click,
        first_open,
        int(is_early_click),
        latency,
        min_gap,
        click_count or None,
    )


def sessions(log: list[dict]) -> list[tuple]:
    return [(*key, *compute_signals(rows)) for key, rows in group_events(log).items()]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` runs of Lloyd's algorithm seeded by k-means++."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centers = points[rng.choice(len(points), 1)]
        while len(centers) < k:
            cost = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=cost / cost.sum())]]
            )
        for _ in range(50):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def silhouette(points: np.ndarray, centers: np.ndarray) -> float:
    labels = squared_distances(points, centers).argmin(axis=1)
    scores = []
    for point, label in zip(points, labels):
        distances, size = (
            np.linalg.norm(points - point, axis=1),
            (labels == label).sum(),
        )
        intra_dist = distances[labels == label].sum() / max(size - 1, 1)
        nearest_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if size > 1
            else 0
        )
    return float(np.mean(scores))


def f1(labels, predictions) -> float:
    true_positives = sum(a == b == 1 for a, b in zip(labels, predictions, strict=True))
    return 2 * true_positives / (sum(labels) + sum(predictions))
