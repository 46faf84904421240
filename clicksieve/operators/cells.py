"""Aggregate weighted points into a coreset: a bounded number of grid cells around given centres.

Each point is assigned to its nearest centre. The space around a centre is divided into shells that
widen with distance and are split by direction. A cell stores the weight, mean and variance of all
its points, so nothing is sampled and outliers keep their influence. Because a cell is small
relative to its distance from the centre, the cells approximate the points well for k-means and
silhouette scoring. This is the exponential grid of Har-Peled and Mazumdar, "On coresets for k-means
and k-median clustering".
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    log,
    rint,
    sqrt,
    transform,
)

from clicksieve.small import collect_bounded

_SHELLS_PER_E = 3
_DIRECTION_STEPS = 2
# Radius of the innermost shell, as a fraction of the RMS distance to the centres.
_CORE_RADIUS = 0.01
# No point lies beyond sqrt(n) times the RMS distance, so a trillion points fill at most 56 shells,
# each with at most 125 directions in three dimensions.
_MAX_CELLS_PER_CENTER = 7000

_LAYOUTS_SCHEMA = (
    "array<struct<layout: int, centers: array<array<double>>, core: double>>"
)


@dataclass(frozen=True)
class Cells:
    """The grid cells around ``centers``, stored as parallel arrays.

    Attributes:
        cluster: The index of the centre nearest to a cell's points.
        spread: The mean squared distance of a cell's points from their ``mean``.
        inertia: The exact sum of all points' squared distances to their nearest centre.
    """

    centers: np.ndarray
    cluster: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    inertia: float


def with_nearest_center(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``cluster``, the index in ``centers`` nearest to ``point``. Ties go to the lowest index."""
    sq_distances, nearest_index = _build_assignment_columns(dimensions)
    return df.withColumn("_squares", sq_distances).select(*df.columns, nearest_index)


def aggregate_into_cells(
    points_df: DataFrame, layouts: Mapping[int, tuple[np.ndarray, float]]
) -> dict[int, Cells]:
    """Aggregate ``point`` and ``weight`` rows into cells for several sets of centres in one pass.

    Each layout is a set of centres with the points' approximate mean squared distance to them.
    """
    layout_specs = [
        {
            "layout": key,
            "centers": centers.tolist(),
            "core": _CORE_RADIUS * math.sqrt(mean_sq_distance or 1),
        }
        for key, (centers, mean_sq_distance) in layouts.items()
    ]
    dimensions = len(layout_specs[0]["centers"][0])
    offset_cols, cell_keys, sums = _build_grid_columns(dimensions)
    exploded_df = points_df.select(
        "*", inline(from_json(lit(json.dumps(layout_specs)), _LAYOUTS_SCHEMA))
    )
    assigned_df = with_nearest_center(exploded_df, dimensions).withColumns(offset_cols)
    cells_df = assigned_df.groupBy("layout", "cluster", *cell_keys).agg(sums)
    max_cells = _MAX_CELLS_PER_CENTER * sum(
        len(layout["centers"]) for layout in layout_specs
    )
    rows_by_layout = defaultdict(list)
    for cell in sorted(collect_bounded(cells_df, max_cells)):
        rows_by_layout[cell.layout].append([cell.cluster, *cell.sums])
    return {
        key: _cells_from_sums(layouts[key][0], np.array(rows))
        for key, rows in rows_by_layout.items()
    }


@cache
def _build_assignment_columns(dimensions: int) -> tuple[Column, Column]:
    """Build columns for the squared distances to the centres and the argmin of ``_squares``."""

    def squared_distance(center: Column) -> Column:
        return reduce(
            add,
            [(col("point")[axis] - center[axis]) ** 2 for axis in range(dimensions)],
        )

    nearest_index = array_position("_squares", array_min("_squares")).cast("int") - 1
    return transform("centers", squared_distance), nearest_index.alias("cluster")


@cache
def _build_grid_columns(
    dimensions: int,
) -> tuple[dict[str, Column], list[Column], Column]:
    """Build the offsets from the centre, the cell keys (shell, direction) and the per-cell sums."""
    point = col("point")
    center = col("centers")[col("cluster")]
    weight = col("weight")
    offset_cols = {
        f"offset_{axis}": point[axis] - center[axis] for axis in range(dimensions)
    }
    offsets = [col(name) for name in offset_cols]
    sq_distance = sum(offset * offset for offset in offsets)
    radius = greatest(sqrt(sq_distance), "core")
    shell = floor(log(radius / col("core")) * _SHELLS_PER_E)
    direction = [
        rint(offset / radius * _DIRECTION_STEPS).cast("int") for offset in offsets
    ]
    sums = array(*[F.sum(weight * term) for term in [1.0, sq_distance, *offsets]])
    return offset_cols, [shell, *direction], sums.alias("sums")


def _cells_from_sums(centers: np.ndarray, sums: np.ndarray) -> Cells:
    cluster = sums[:, 0].astype(int)
    weight = sums[:, 1]
    sum_squares = sums[:, 2]
    mean_offset = sums[:, 3:] / weight[:, None]
    variance = np.maximum(sum_squares / weight - (mean_offset**2).sum(axis=1), 0)
    return Cells(
        centers,
        cluster,
        weight,
        centers[cluster] + mean_offset,
        variance,
        float(sum_squares.sum()),
    )
