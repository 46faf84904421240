"""Exact-size random sampling that is deterministic across runs and partitionings.

Rows are ranked by a seeded hash of their key, and the lowest hashes are selected. Spark's
own ``sampleBy`` and ``randomSplit`` give only approximate sizes and depend on the partitioning.
"""

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from clicksieve.operators.quantiles import OrderStatistics
from clicksieve.small import collect_bounded

TRAIN, TEST = "train", "test"


class Split(NamedTuple):
    """Rows with a ``split`` column, and the (train, test) row counts per label."""

    rows: DataFrame
    sizes: dict[int, tuple[int, int]]


def stratified_sample(
    df: DataFrame, tier_col: str, quotas: Mapping[str, int], key_col: str, seed: int
) -> DataFrame:
    """Sample each tier's quota without replacement. Tiers below their quota are kept in full."""
    row_hash = _sampling_hash("sample", key_col, seed)
    samples = [
        df.filter(col(tier_col) == tier).orderBy(row_hash, key_col).limit(quota)
        for tier, quota in quotas.items()
    ]
    return reduce(DataFrame.union, samples)


def short_tiers(
    sample: DataFrame, tier_col: str, quotas: Mapping[str, int]
) -> dict[str, dict]:
    """Return the quota and sampled row count of each tier that is below its quota."""
    tier_counts = dict(collect_bounded(sample.groupBy(tier_col).count(), len(quotas)))
    return {
        tier: {"quota": quota, "drawn": tier_counts.get(tier, 0)}
        for tier, quota in quotas.items()
        if tier_counts.get(tier, 0) < quota
    }


def split_by_class(
    df: DataFrame, label_col: str, key_col: str, test_fraction: float, seed: int
) -> Split:
    """Add a ``split`` column (``train`` or ``test``), stratified by label.

    ``key_col`` must hold unique integers. The hash of a single integer is one-to-one, so there
    are no ties, and a hash threshold per class determines the split without a sort.
    """
    row_hash = _sampling_hash("split", key_col, seed)
    hash_stats = OrderStatistics(
        df.select(label_col, row_hash.alias("ticket")), "ticket", [label_col]
    )
    quotas = allocate_test_quotas(hash_stats.counts, test_fraction)
    thresholds = hash_stats.values_at(
        {group: [quota - 1] for group, quota in quotas.items()}
    )
    test_conditions = [
        (col(label_col) == label) & (row_hash <= threshold)
        for ((label,), _), threshold in thresholds.items()
    ]
    split_expr = when(reduce(or_, test_conditions, lit(False)), TEST).otherwise(TRAIN)
    sizes = {
        label: (hash_stats.counts[(label,)] - n_test, n_test)
        for (label,), n_test in quotas.items()
    }
    return Split(df.withColumn("split", split_expr), sizes)


def allocate_test_quotas(
    class_counts: Mapping[Hashable, int], test_fraction: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(test_fraction * n)`` rows by largest remainder, ties to the lower label."""
    total = sum(class_counts.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * total)
    exact_quotas = {
        label: Fraction(n_test * count, total) for label, count in class_counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (-(exact_quotas[label] % 1), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _sampling_hash(salt: str, key_col: str, seed: int) -> Column:
    """Hash the key independently for each salt, so that the sample doesn't bias the split."""
    return xxhash64(lit(f"{salt}:{seed}"), key_col)
