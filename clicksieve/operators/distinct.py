"""Exact distinct-value counts for key columns of any cardinality."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

ROWS_PER_TASK = 500_000

# Upper and lower bounds on the ``freqItems`` support. The lower bound is Spark's minimum.
_HOT_KEY_SHARE = 0.01
_MIN_KEY_SHARE = 0.0001


def count_by_key(
    df: DataFrame,
    key_aggs: Mapping[str, Column],
    total_aggs: Sequence[Column] = (),
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``df.agg(*total_aggs, *key_aggs.values())`` with bounded memory per task.

    A plain aggregation holds every distinct value of every key in a fixed number of tasks. Here
    each key column is hash-partitioned, with the partition count scaled to the row count. Hot keys
    would cause skew, so they are counted separately without repartitioning and added to the result.

    ``df`` is read more than once, so it should be materialized or cheap to recompute.

    Args:
        key_aggs: For each ID column, an aliased count that reads only that column and is additive
            over disjoint sets of its values, such as ``count_distinct`` or ``duplicate_count``.
        total_aggs: Aliased counts that don't depend on distinct values.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / rows_per_task))
    support = max(min(1 / num_partitions, _HOT_KEY_SHARE), _MIN_KEY_SHARE)
    frequent_items = df.freqItems(list(key_aggs), support).first()
    partial_counts = [df.agg(*total_aggs)] if total_aggs else []
    for (key, count_expr), hot_values in zip(
        key_aggs.items(), frequent_items, strict=True
    ):
        is_hot_key = isnull(key) | col(key).isin(
            [v for v in hot_values if v is not None]
        )
        partial_counts.append(df.filter(is_hot_key).agg(count_expr))
        partial_counts.append(
            df.filter(~is_hot_key)
            .select(key)
            .repartition(num_partitions, key)
            .agg(count_expr)
        )
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return counts.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns]
    )
