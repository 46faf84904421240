"""Bounded sampling for model training and rule profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, key: str, most: int, seed: int = 0) -> DataFrame:
    """Sample up to ``most`` rows by a hash of ``key``, independently of partitioning.

    Rows are first filtered map-side to about twice that number, so only those need sorting.
    """
    key_hash = xxhash64(lit(seed), key)
    modulus = max(1, df.count() // (2 * most))
    return df.filter(pmod(key_hash, lit(modulus)) == 0).orderBy(key_hash).limit(most)
