"""Helpers for streaming from a landing directory and starting checkpointed queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clicksieve.schemas import TEXT, schema
from clicksieve.sources.output import Output


def read_landing(
    spark: SparkSession,
    path: str,
    input_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream."""
    reader = spark.readStream.schema(input_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, output: Output, name: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints alongside its tables, so it can resume after a restart.

    Args:
        every: The trigger interval, such as ``"1 minute"``. If ``None``, the query processes
            all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = f"{output.folder.path}/checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class RoutedSink:
    """An exactly-once Parquet sink partitioned by ``outcome``.

    Valid and quarantined rows are written in one pass and committed together.
    """

    def __init__(self, output: Output, name: str) -> None:
        self._output = output
        self._name = name
        self._path = f"{output.folder.path}/streams/{name}"

    def start(self, df: DataFrame, every: str | None) -> StreamingQuery:
        writer = df.writeStream.format("parquet").partitionBy("outcome")
        return start(writer.option("path", self._path), self._output, self._name, every)

    def read(self, outcome: str, read_schema: StructType) -> DataFrame:
        """Read the committed rows with the given outcome."""
        df = self._output.spark.read.schema(schema(read_schema, outcome=TEXT)).parquet(
            self._path
        )
        return df.filter(col("outcome") == outcome).select(*read_schema.names)
