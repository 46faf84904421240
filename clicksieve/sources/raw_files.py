"""Read directories of text files as DataFrames of numbered lines or API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    xxhash64,
)
from pyspark.sql.types import StructType

from clicksieve.operators.joins import join_lookup
from clicksieve.schemas import TEXT, schema
from clicksieve.sources.pages import HTTP_OK
from clicksieve.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a directory's files with 1-based line numbers. ``file_id`` is the file path.

    Large files are read in parallel blocks, and line numbers are derived from per-block counts.
    """
    block_key = ["file_id", "block_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("index"),
            col("value").alias("line"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = lines.groupBy(*block_key).agg(
        (running_count - F.max("index")).alias("shift")
    )
    numbered = join_lookup(lines, offsets, block_key).withColumn(
        "line_no", expr("index + shift")
    )
    return numbered.select(*columns.names)


def read_responses(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read each file as a successful response, using its modification time as ``fetched_at``.

    Request parameters come from the partition path, e.g. ``subscriber_id=7/page=2/a.json`` or
    ``export_id=3/page_cursor=abc/a.json``. A listing's first page is under ``page_cursor=start``.
    """
    modified_at = col("_metadata.file_modification_time")
    derived_cols = {
        "request_id": xxhash64("_metadata.file_path"),
        "fetched_at": convert_timezone(None, lit("UTC"), modified_at),
        "http_status": lit(HTTP_OK),
        "body": col("value"),
    }
    partition_schema = StructType(
        [field for field in columns if field.name not in derived_cols]
    )
    if "page_cursor" in columns.names:
        derived_cols["page_cursor"] = nullif("page_cursor", lit("start"))
    files = spark.read.schema(schema(partition_schema, value=TEXT)).text(
        path, wholetext=True
    )
    return files.withColumns(derived_cols).select(*columns.names)
