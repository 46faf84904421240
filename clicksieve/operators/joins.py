"""Join a large, skewed table to a lookup table with one row per key."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from clicksieve.schemas import TEXT

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
LOOKUP_BYTES_PER_TASK = 16 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 2_000_000

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    lookup_bytes_per_task: int = LOOKUP_BYTES_PER_TASK,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup_df`` that is unique on the join key.

    The lookup is broadcast if its estimated size is small. Otherwise it is repartitioned so that
    each partition fits in a hash table. Either way ``df`` is the streamed side and is not sorted,
    so task memory does not grow with either table. Without a broadcast, hot keys are salted to
    spread them across tasks, and only those keys' lookup rows are replicated.
    Adaptive query execution is not enough: it doesn't split a skewed join that follows or
    precedes an aggregation on the same key.

    Both inputs may be read more than once, so they should be materialized or cheap to recompute.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_bytes = _estimate_size_in_bytes(lookup_df)
    if lookup_bytes <= max_broadcast_bytes:
        joined_df = df.join(broadcast(lookup_df), list(key), how)
    else:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            shuffle_partitions, math.ceil(lookup_bytes / lookup_bytes_per_task)
        )
        joined_df = _salted_join(
            df, lookup_df, list(key), how, rows_per_piece, num_partitions
        )
    return joined_df.select(*dict.fromkeys(df.columns + joined_df.columns))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    rows_per_piece: int,
    num_partitions: int,
) -> DataFrame:
    bucket_counts = df.groupBy(*key).agg(
        ceil(count("*") / rows_per_piece).alias("_pieces")
    )
    # There is at most one hot key per ``rows_per_piece`` rows: half a million in a trillion rows.
    hot_keys = broadcast(bucket_counts.filter("_pieces > 1"))
    num_buckets = coalesce("_pieces", lit(1))
    # Salt by source partition ID, since no column value can distinguish exact duplicates.
    salted_df = df.withColumn("_source", spark_partition_id()).join(
        hot_keys, key, "left"
    )
    # Null keys never match, so their rows can go to any partition.
    has_null_key = reduce(or_, map(isnull, key))
    salt = when(has_null_key, col("_source")).otherwise(pmod("_source", num_buckets))
    salted_df = salted_df.withColumn("_piece", salt)
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    build_side = (
        replicated_df.drop("_pieces")
        .repartition(num_partitions, *key, "_piece")
        .hint("shuffle_hash")
    )
    return (
        salted_df.drop("_source", "_pieces")
        .join(build_side, [*key, "_piece"], how)
        .drop("_piece")
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as a hash table, assuming only scalars and numeric arrays."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if field.dataType == TEXT:
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += coalesce(array_size(field.name), lit(0)) * _BYTES_PER_FIELD
    return df.agg(F.sum(row_bytes)).first()[0] or 0
