"""Salted joins for skewed join keys.

Each row is hashed into one of 64 salt buckets by a second column. During the per-key aggregation,
a bitmask records which salts occur for each key, and the aggregated side of the join is replicated
for only those salts. Rare keys cost nothing extra, and hot keys are split 64 ways without skew
detection or a broadcast. Both sides reach the join through plain shuffles, which adaptive query
execution (AQE) can split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SALT_BUCKETS = 64


def observed_salts(salt_by: str) -> Column:
    """Aggregate a key's salts into the bitmask required by :func:`salted_join_aggregate`."""
    salt_bit = call_function("shiftleft", lit(1).cast("long"), _piece(salt_by))
    return bit_or(salt_bit).alias("pieces")


def salted_join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its per-key aggregate, which must include :func:`observed_salts`."""
    salt_mask = col("pieces")
    salts = F.filter(
        sequence(lit(0), lit(_SALT_BUCKETS - 1)),
        lambda salt: getbit(salt_mask, salt) == 1,
    )
    replicated_df = agg_df.withColumn("piece", explode(salts)).drop("pieces")
    salted_df = df.withColumn("piece", _piece(salt_by))
    return salted_df.join(replicated_df, [*join_keys, "piece"], how).drop("piece")


def salted_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting to mitigate skew."""
    salt_masks_df = df.groupBy(*join_keys).agg(observed_salts(salt_by))
    return salted_join_aggregate(
        df, salt_masks_df.join(lookup_df, list(join_keys)), join_keys, salt_by, how
    )


def _piece(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)).cast("int")
