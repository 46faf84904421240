"""Exact order statistics over any number of rows, without sorting them.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module
uses iterative histogram refinement instead. Each pass counts values per bucket, and the next
subdivides only the buckets that contain a target rank. Each pass is a map-side aggregation that
shuffles only bucket counts and narrows the range 4096-fold, so two or three passes are
typical and seven fully resolve a 64-bit value.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log, signum

from clicksieve.functions.parsing import is_finite
from clicksieve.schemas import INT, schema
from clicksieve.small import collect_bounded, create_literal_df

Group = tuple

# Bounds are unknown in the first pass, so its buckets are logarithmic: 16 per factor of e.
# The offset just exceeds abs(log(smallest double)), so opposite signs never share a bucket.
_BUCKETS_PER_E = 16
_LOG_OFFSET = 746
_FAN_OUT = 4096
_MAX_BUCKETS = 1_000_000


class _Bucket(NamedTuple):
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if self.low == self.high or rank == self.first_rank:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


class OrderStatistics:
    """Order statistics of a numeric column's finite values, for a small number of non-null groups.

    The input is read once per pass, so it should be materialized or cheap to recompute.

    Attributes:
        counts: The number of finite values per group. Groups with none are omitted.
    """

    def __init__(
        self, df: DataFrame, value: str, group_cols: Sequence[str] = ()
    ) -> None:
        self._by = list(group_cols)
        self._values = df.filter(is_finite(col(value).cast("double"))).select(
            *group_cols, col(value).alias("_value")
        )
        histograms = _collect_histograms(
            self._values, self._by, _coarse_bucket(col("_value"))
        )
        self._coarse = {
            group: _build_ranked_buckets(bins, 0) for group, bins in histograms.items()
        }
        self.counts = {
            group: sum(b.size for b in buckets)
            for group, buckets in self._coarse.items()
        }

    def values_at(
        self, ranks: Mapping[Group, Iterable[int]]
    ) -> dict[tuple[Group, int], float]:
        """Return values keyed by group and zero-based rank, omitting out-of-range ranks."""
        candidates = {
            (group, rank): _find_bucket_by_rank(self._coarse[group], rank)
            for group, target_ranks in ranks.items()
            for rank in target_ranks
            if 0 <= rank < self.counts.get(group, 0)
        }
        while unresolved := {
            (group, rank): bucket
            for (group, rank), bucket in candidates.items()
            if bucket.value_at(rank) is None
        }:
            children = self._divide(
                {(group, bucket) for (group, _), bucket in unresolved.items()}
            )
            for (group, rank), bucket in unresolved.items():
                candidates[group, rank] = _find_bucket_by_rank(
                    children[group, bucket], rank
                )
        return {
            (group, rank): bucket.value_at(rank)
            for (group, rank), bucket in candidates.items()
        }

    def quantiles(self, probabilities: Sequence[float]) -> dict[Group, list[float]]:
        """Return each group's quantiles, linearly interpolated at ``probability * (n - 1)``."""
        positions = {
            group: [p * (n - 1) for p in probabilities]
            for group, n in self.counts.items()
        }
        values = self.values_at(
            {
                group: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for group, ranks in positions.items()
            }
        )

        def interpolate(group: Group, position: float) -> float:
            lower = values[group, math.floor(position)]
            upper = values[group, math.ceil(position)]
            span, fraction = upper - lower, position % 1
            # Interpolate from the nearer value so the result cannot overshoot either bound.
            return (
                lower + span * fraction
                if fraction < 0.5
                else upper - span * (1 - fraction)
            )

        return {
            group: [interpolate(group, r) for r in ranks]
            for group, ranks in positions.items()
        }

    def _divide(
        self, buckets: Iterable[tuple[Group, _Bucket]]
    ) -> dict[tuple[Group, _Bucket], list[_Bucket]]:
        parents = list(buckets)
        value_type = self._values.schema["_value"].dataType
        ranges = create_literal_df(
            self._values.sparkSession,
            [
                (*group, i, bucket.low, bucket.high)
                for i, (group, bucket) in enumerate(parents)
            ],
            schema(
                self._values.schema[:-1], _parent=INT, _low=value_type, _high=value_type
            ),
        ).withColumn("_coarse", _coarse_bucket(col("_low")))
        value = col("_value")
        low = col("_low")
        high = col("_high")
        in_range_df = (
            self._values.withColumn("_coarse", _coarse_bucket(value))
            .join(broadcast(ranges), [*self._by, "_coarse"])
            .filter(value.between(low, high))
        )
        child_bucket = floor((value - low) / (high - low) * _FAN_OUT)
        return {
            parents[i]: _build_ranked_buckets(bins, parents[i][1].first_rank)
            for (i,), bins in _collect_histograms(
                in_range_df, ["_parent"], child_bucket
            ).items()
        }


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    group_cols: Sequence[str] = (),
) -> dict[Group, list[float]]:
    """Return exact, interpolated quantiles of finite values, omitting groups that have none."""
    return OrderStatistics(df, value, group_cols).quantiles(probabilities)


def _coarse_bucket(value: Column) -> Column:
    """Return the signed logarithmic bucket index. Zero maps to null, so it gets its own bucket."""
    number = value.cast("double")
    magnitude = floor((log(F.abs(number)) + _LOG_OFFSET) * _BUCKETS_PER_E)
    return signum(number).cast("long") * magnitude


def _collect_histograms(
    df: DataFrame, group_cols: list[str], bucket: Column
) -> dict[Group, list[tuple]]:
    """Collect the min, max and count of each non-empty bucket, keyed by group."""
    bucket_stats = df.groupBy(*group_cols, bucket).agg(
        F.min("_value"), F.max("_value"), count("*")
    )
    histograms = defaultdict(list)
    for *group, _, low, high, size in collect_bounded(bucket_stats, _MAX_BUCKETS):
        histograms[tuple(group)].append((low, high, size))
    return histograms


def _build_ranked_buckets(bins: Iterable[tuple], first_rank: int) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(bins):
        buckets.append(_Bucket(first_rank, size, low, high))
        first_rank += size
    return buckets


def _find_bucket_by_rank(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
