"""Deduplicate, number and repartition rows without processing a whole group in one task."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clicksieve.schemas import INT, LONG, schema
from clicksieve.small import collect_bounded, create_literal_df
from clicksieve.sources.scratch import materialize

MAX_SORTED_RUNS = 1_000_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys compare equal.

    Spark also applies the rank limit before the shuffle, so each input partition shuffles at
    most one row per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based row number within each of a small number of non-null groups.

    A window would sort each group in one task. Instead, rows are range-partitioned, sorted and
    indexed within each partition, then offset by the cumulative partition sizes.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_run": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_run", *within).agg(
        F.min("_index"), count("*")
    )
    rows_before: Counter = Counter()
    offsets = []
    for partition_id, *group, first_index, size in sorted(
        collect_bounded(partition_stats, MAX_SORTED_RUNS)
    ):
        offsets.append(
            (*group, partition_id, rows_before[tuple(group)] + 1 - first_index)
        )
        rows_before[tuple(group)] += size
    offset_schema = schema(df.select(*within).schema, _run=INT, _shift=LONG)
    offsets_df = broadcast(create_literal_df(df.sparkSession, offsets, offset_schema))
    joined_df = sorted_df.join(offsets_df, [*within, "_run"])
    return joined_df.select(
        *df.columns, (col("_index") + col("_shift")).alias(output_col)
    )


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort so that the layout depends only on the unique key and the row count.

    MLlib generates random numbers per partition, so a seed alone doesn't make a fit reproducible.
    Partition count and size grow at the same rate: one partition for 1,000 rows, 800 for a billion.
    """
    num_partitions = max(1, math.ceil(math.sqrt(row_count) / 40))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
