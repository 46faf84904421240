"""Data profiling: column profiles, frequencies, summary statistics, histograms and box plots.

The statistics take long-format tables, as produced by :func:`melt`: a ``value`` column and one or
more low-cardinality grouping columns. One pass then covers any number of measures. The input is
read more than once, so it should be materialized or cheap to recompute.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from clicksieve.functions.parsing import is_finite
from clicksieve.operators.quantiles import OrderStatistics, quantiles
from clicksieve.operators.ranking import add_row_number
from clicksieve.schemas import DOUBLE, INT, LONG, TEXT, schema
from clicksieve.small import collect_bounded, create_literal_df

STATISTICS = [
    "n",
    "mean_value",
    "std_dev",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
]
WHISKER_IQR_MULTIPLIER = 1.5

_TYPE_NAMES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampNTZType, TimestampType), "timestamp"),
)


def melt(
    df: DataFrame, columns: Sequence[str], var_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, with each column's name in ``var_name`` and its ``value`` as a double."""
    double_cols = [col(column).cast("double").alias(column) for column in columns]
    return df.select(*keep, *double_cols).unpivot(
        list(keep), list(columns), var_name, "value"
    )


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a report with a fixed set of rows, all computed in one pass over ``df``.

    Each row spec maps column names to a literal or an aggregate expression.
    """
    structs = [
        struct(*[lit(expr).alias(name) for name, expr in spec.items()])
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column, with its type category and count of non-null, non-NaN values."""

    def profile_column(name: str, data_type: DataType) -> dict[str, object]:
        column = col(name)
        is_float = isinstance(data_type, FractionalType)
        non_null_count = count(when(~isnan(column), column) if is_float else column)
        type_names = (
            type_name
            for types, type_name in _TYPE_NAMES
            if isinstance(data_type, types)
        )
        return {
            "column_name": name,
            "data_type": next(type_names, data_type.simpleString()),
            "row_count": count("*"),
            "non_null": non_null_count,
            "is_empty": non_null_count == 0,
        }

    return aggregate_rows(
        df, [profile_column(field.name, field.dataType) for field in df.schema]
    )


def filter_null_pattern(
    df: DataFrame, null_cols: Sequence[str], non_null_cols: Sequence[str]
) -> DataFrame:
    """Return the rows where all ``null_cols`` are null and all ``non_null_cols`` are non-null."""
    conditions = [isnull(name) for name in null_cols] + [
        isnotnull(name) for name in non_null_cols
    ]
    return df.filter(reduce(and_, conditions, lit(True)))


def value_counts(
    df: DataFrame, columns: Sequence[str], count_name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null combination. ``place`` ranks by descending count, then by value."""
    counts = df.dropna(subset=list(columns)).groupBy(*within, *columns)
    counts = counts.agg(count("*").alias(count_name))
    return add_row_number(counts, "place", [desc(count_name), *columns], within)


def most_frequent(df: DataFrame, column: str) -> object | None:
    """Return a column's most frequent non-null value, breaking ties by lowest value."""
    counts = df.filter(isnotnull(column)).groupBy(column).count()
    top_row = counts.orderBy(desc("count"), column).first()
    return top_row[column] if top_row else None


def get_rows_at_positions(
    df: DataFrame, key: str, positions: Iterable[int]
) -> DataFrame:
    """Return the rows at the given zero-based positions when sorted by a numeric key.

    Rows with the same key must be exact duplicates. Only the key column is searched; the matching
    rows are then fetched with a filter that is pushed down to the scan.
    """
    keys_by_position = OrderStatistics(df, key).values_at({(): positions})
    positions_df = create_literal_df(
        df.sparkSession,
        [(value, position) for (_, position), value in keys_by_position.items()],
        schema(df.select(key).schema, position=LONG),
    )
    matched_df = df.filter(col(key).isin(*keys_by_position.values())).distinct()
    return matched_df.join(broadcast(positions_df), key).select("position", *df.columns)


def describe(
    df: DataFrame, group_cols: Sequence[str], always: Iterable[tuple] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each group's finite values.

    ``row_count``, ``n_missing`` and ``n_infinite`` account for the other rows. The groups in
    ``always`` are included even if they are absent from the input.
    """
    value = col("value")
    finite_value = when(is_finite(value), value)
    placeholder_df = create_literal_df(
        df.sparkSession, always, df.select(*group_cols).schema
    )
    padded_df = df.withColumn("_real", lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    stats_df = padded_df.groupBy(*group_cols).agg(
        count("_real").alias("row_count"),
        (count("_real") - count(value)).alias("n_missing"),
        count_if(F.abs(value) == float("inf")).alias("n_infinite"),
        count(finite_value).alias("n"),
        avg(finite_value).alias("mean_value"),
        stddev_samp(finite_value).alias("std_dev"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    summary_df = stats_df.join(
        _compute_quartiles(df, group_cols), list(group_cols), "left"
    )
    return summary_df.select(
        *group_cols, "row_count", "n_missing", "n_infinite", *STATISTICS
    )


def box_stats(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each group's finite values.

    A whisker ends at the farthest value within 1.5 interquartile ranges of the box.
    """
    value = col("value")
    p25 = col("p25")
    p75 = col("p75")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (p75 - p25)
    inlier = when(
        value.between(p25 - max_whisker_length, p75 + max_whisker_length), value
    )
    return (
        df.filter(is_finite(value))
        .join(_compute_quartiles(df, [group_col]), group_col)
        .groupBy(group_col, "p25", "p50", "p75")
        .agg(
            count("*").alias("n"),
            least(F.min(inlier), p25).alias("whisker_low"),
            greatest(F.max(inlier), p75).alias("whisker_high"),
            count_if(inlier.isNull()).alias("outliers"),
        )
        .select(
            group_col,
            "n",
            "p25",
            "p50",
            "p75",
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def histogram(df: DataFrame, group_col: str, bins: Mapping[str, int]) -> DataFrame:
    """Count each group's finite values in ``bins[group]`` equal-width bins, including empty bins.

    The bins span the values, and the last includes the maximum. A constant group gets a range of 1.
    """
    finite_df = df.filter(is_finite(col("value")) & col(group_col).isin(*bins))
    bounds = collect_bounded(
        finite_df.groupBy(group_col).agg(F.min("value"), F.max("value")), len(bins)
    )
    bin_specs = [
        (name, bins[name], *((low, high) if low < high else (low - 0.5, high + 0.5)))
        for name, low, high in bounds
    ]
    bin_specs_df = create_literal_df(
        df.sparkSession,
        bin_specs,
        schema(**{group_col: TEXT}, bins=INT, low=DOUBLE, high=DOUBLE),
    )
    low = col("low")
    num_bins = col("bins")
    value_range = col("high") - col("low")
    bin_index = least(
        floor((col("value") - low) * num_bins / value_range), num_bins - 1
    ).cast("int")
    counts = (
        finite_df.join(broadcast(bin_specs_df), group_col)
        .groupBy(group_col, bin_index.alias("bin"))
        .count()
    )
    all_bins = bin_specs_df.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return all_bins.join(counts, [group_col, "bin"], "left").select(
        group_col,
        "bin",
        (low + col("bin") * value_range / num_bins).alias("bin_start"),
        (low + (col("bin") + 1) * value_range / num_bins).alias("bin_end"),
        coalesce("count", lit(0)).alias("n"),
    )


def _compute_quartiles(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    quartiles_by_group = quantiles(df, "value", [0.25, 0.5, 0.75], group_cols)
    rows = [(*group, *quartiles) for group, quartiles in quartiles_by_group.items()]
    output_schema = schema(
        df.select(*group_cols).schema, p25=DOUBLE, p50=DOUBLE, p75=DOUBLE
    )
    return broadcast(create_literal_df(df.sparkSession, rows, output_schema))
