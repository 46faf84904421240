"""The output folder for a job's tables, CSV exports, models and reports."""

import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.schemas import enforce_schema
from clicksieve.sources.csv_files import read_stage, write_csv
from clicksieve.sources.folder import Folder
from clicksieve.sources.scratch import fresh_path
from clicksieve.sources.table import Table
from clicksieve.sources.versions import Versions

logger = logging.getLogger(__name__)

_REPORT_FILE = "report.json"


class Output:
    """A job's output folder. Defaults to a new subfolder of the session's shared folder.

    All outputs are versioned, so a rerun replaces each one atomically.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, path or fresh_path(spark, "output"))

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        return Table(self.folder / f"tables/{name}", schema, key)

    def save_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a Parquet table and return a DataFrame that reads from the written files."""
        with Versions(self.folder / f"tables/{name}").publish() as folder:
            df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def load_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest version written by :meth:`save_table`, enforcing ``schema`` if given."""
        df = self.spark.read.parquet(
            Versions(self.folder / f"tables/{name}").latest().path
        )
        return enforce_schema(df, schema, name) if schema else df

    def save_csv(self, name: str, df: DataFrame) -> None:
        """Replace a CSV export."""
        with Versions(self.folder / f"csv/{name}").publish() as folder:
            write_csv(df, folder.path)
        logger.info("wrote %s", folder.path)

    def load_csv(self, name: str, schema: StructType) -> DataFrame:
        return read_stage(
            self.spark, Versions(self.folder / f"csv/{name}").latest().path, schema
        )

    def models(self, name: str) -> Versions:
        return Versions(self.folder / f"models/{name}")

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and save them as a JSON report."""
        logger.info("%s: %s", name, json.dumps(metrics))
        with Versions(self.folder / f"reports/{name}").publish() as folder:
            folder.write_text(_REPORT_FILE, json.dumps(metrics, indent=2))

    def load_report(self, name: str) -> Any:
        folder = Versions(self.folder / f"reports/{name}").latest()
        return json.loads(folder.read_text(_REPORT_FILE))
