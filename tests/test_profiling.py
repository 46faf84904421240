import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from clicksieve.operators import profiling
from clicksieve.operators.ranking import add_row_number
from clicksieve.small import collect_bounded
from tests.building import table
from tests.comparing import assert_same_rows

INF, NAN = float("inf"), float("nan")


def long_table(spark, **groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return table(spark, "name string, value double", rows)


def test_describe_accounts_for_every_row(spark):
    df = long_table(spark, mixed=[1.0, 2.0, 3.0, 10.0, None, NAN, INF], one=[7.0])
    stddev = float(np.std([1, 2, 3, 10], ddof=1))
    assert_same_rows(
        profiling.describe(df, ["name"], always=[("one",), ("absent",)]),
        [
            ("mixed", 7, 1, 1, 4, 4.0, stddev, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("one", 1, 0, 0, 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("absent", 0, 0, 0, 0, *[None] * 7),
        ],
    )


def test_histogram_includes_max_value_and_empty_bins(spark):
    df = long_table(
        spark, wide=[0.0, 1.0, 9.0, INF, None], constant=[2.0, 2.0], void=[NAN]
    )
    assert_same_rows(
        profiling.histogram(df, "name", {"wide": 3, "constant": 2, "void": 2}),
        [
            ("wide", 0, 0.0, 3.0, 2),
            ("wide", 1, 3.0, 6.0, 0),
            ("wide", 2, 6.0, 9.0, 1),
            ("constant", 0, 1.5, 2.0, 0),
            ("constant", 1, 2.0, 2.5, 2),
        ],
    )


def test_box_plot_whiskers_lie_between_quartiles_and_iqr_fences(spark):
    df = long_table(
        spark, usual=[-9.0, 2.0, 3.0, 4.0, 7.0], lopsided=[0.0, 0.0, 0.0, 100.0]
    )
    assert_same_rows(
        profiling.box_stats(df, "name"),
        [
            ("usual", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1),
            ("lopsided", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ],
    )


def test_profile_counts_empty_strings_but_not_nan(spark):
    df = table(spark, "text string, rate double", [("", NAN), (None, None)])
    assert_same_rows(
        profiling.table_profile(df),
        [("text", "text", 2, 1, False), ("rate", "float", 2, 0, True)],
    )


def test_duplicate_rows_get_consecutive_positions_in_preview(spark):
    df = table(spark, "id long, text string", [(9, "c"), (5, "b"), (5, "b"), (1, "a")])
    preview_df = profiling.get_rows_at_positions(df, "id", [1, 2, 3, 4])
    assert_same_rows(preview_df, [(1, 5, "b"), (2, 5, "b"), (3, 9, "c")])


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(900).withColumn("group", col("id") >= 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = add_row_number(df, "place", [desc("id")], within=["group"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        ranked_df, [(n, n >= 200, (900 if n >= 200 else 200) - n) for n in range(900)]
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3)
