import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from clicksieve.functions.aggregates import duplicate_count
from clicksieve.operators.distinct import count_by_key
from tests.comparing import assert_same_rows

KEYS = {
    "unique": "id",
    "constant": "7L",
    "absent": "if(id < 0, id, null)",
    "mixed": "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 > 0 THEN id DIV 2 + 170000000000000000 END",
}


@pytest.mark.parametrize("size", [0, 1, 3000])
@pytest.mark.parametrize("count", [duplicate_count, count_distinct])
def test_counts_match_plain_aggregation(spark, size, count):
    df = spark.range(0, size, 1, 4).selectExpr(
        *[f"{v} AS {key}" for key, v in KEYS.items()]
    )
    aggs_by_key = {key: count(key).alias(key) for key in KEYS}
    row_count = F.count("*").alias("rows")
    actual_df = count_by_key(df, aggs_by_key, [row_count], rows_per_task=500)
    expected_df = df.agg(row_count, *aggs_by_key.values())
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize("size, tasks", [(1000, 10), (5000, 50)])
def test_partition_count_for_non_skewed_keys_scales_with_row_count(
    spark, capsys, size, tasks
):
    df = spark.range(size).selectExpr("if(id % 2 = 0, -1, id) AS key").checkpoint()
    count_by_key(
        df, {"key": duplicate_count("key").alias("n")}, rows_per_task=100
    ).explain()
    repartition_match = re.search(
        r"(\d+)\), REPARTITION_BY_NUM.*\n(.*)", capsys.readouterr().out
    )
    assert int(repartition_match[1]) == max(
        tasks, spark.sparkContext.defaultParallelism
    )
    assert re.search(r"Filter .*NOT .*-1\b", repartition_match[2])
