import pytest
from pyspark.sql.functions import spark_partition_id

from clicksieve.operators.joins import join_lookup
from tests.building import table
from tests.comparing import assert_same_rows

SALTED = {"max_broadcast_bytes": 0, "rows_per_piece": 100}


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 has a third of the rows (all identical); key 1 is also hot.

    Some keys are null.
    """
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN 1 WHEN id % 7 > 0 THEN id END"
    )
    return spark.range(0, 2400, 1, 8).selectExpr(
        "sign(id % 3) AS value", f"{key_expr} AS key"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return table(
        spark, "key long, label string", [(key, str(key)) for key in range(0, 3000, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("options", [{}, SALTED], ids=["broadcast", "salted"])
def test_result_matches_plain_join(rows, lookup, how, options):
    joined_df = join_lookup(rows, lookup, ["key"], how, **options)
    assert joined_df.columns[:2] == rows.columns
    assert_same_rows(
        joined_df, rows.join(lookup, "key", how).select(*joined_df.columns).collect()
    )


def test_skewed_key_is_salted_across_partitions(spark, rows, lookup):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_lookup(rows, lookup, ["key"], **SALTED)
        by_partition = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
        )
        partition_sizes = [size for _, size in by_partition.count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) <= 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_uses_shuffled_hash_join_without_sort(rows, lookup, how, capsys):
    join_lookup(rows, lookup, ["key"], how, **SALTED).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "BuildLeft" not in plan
    assert "Sort" not in plan


@pytest.mark.parametrize("keys", [2000, 8000])
def test_partition_size_stays_bounded_as_lookup_grows(spark, keys):
    ids_df = spark.range(keys)
    # Each key is estimated at 40 bytes, giving about 100 keys per partition.
    joined_df = join_lookup(
        ids_df, ids_df, ["id"], "left_semi", lookup_bytes_per_task=4000, **SALTED
    )
    by_partition = joined_df.select(spark_partition_id().alias("task")).groupBy("task")
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == keys
    assert max(partition_sizes) <= 150


def test_null_keys_are_distributed_across_partitions(spark, lookup):
    null_keys_df = spark.range(0, 800, 1, 8).selectExpr("if(id < 0, id, null) AS key")
    joined_df = join_lookup(null_keys_df, lookup, ["key"], "left", **SALTED)
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) <= 400
