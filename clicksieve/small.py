"""Helpers for creating small DataFrames and collecting bounded results to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the plan, so Spark knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, most: int) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``most`` rows."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"expected at most {most} rows of {', '.join(df.columns)}")
    return rows


def collect_as_dicts(df: DataFrame, most: int) -> list[dict]:
    """Collect a bounded DataFrame as dicts for reporting, sorted by the first column."""
    return [
        row.asDict()
        for row in sorted(collect_bounded(df, most), key=lambda row: row[0])
    ]
