"""Load CSV exports into typed tables, and track every rejected record."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from clicksieve.operators.activity import decode_payloads, is_campaign_event
from clicksieve.schemas import ACTIVITY, SUBSCRIBERS
from clicksieve.sources.csv_files import read_export
from clicksieve.sources.csv_lines import ACCEPTED, OUTCOMES, validate_lines
from clicksieve.sources.inputs import read_activity_log, read_input, read_subscribers
from clicksieve.sources.output import Output


class ExportKind(NamedTuple):
    """A CSV export type: its input table of raw lines, schema and required columns."""

    name: str
    lines_table: str
    columns: StructType
    required: tuple[str, ...]


SUBSCRIBER_EXPORT = ExportKind(
    "subscribers", "subscriber_csv_lines", SUBSCRIBERS, ("id",)
)
ACTIVITY_EXPORT = ExportKind(
    "activity", "activity_csv_lines", ACTIVITY, ("id", "subscriber_id")
)


def load_subscriber_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load subscriber exports with any column order, and quarantine malformed records."""
    lines = read_input(spark, data_dir, SUBSCRIBER_EXPORT.lines_table)
    return load_lines(lines, SUBSCRIBER_EXPORT, Output(spark, output_dir))


def load_activity_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load activity exports with any column order, and quarantine malformed records."""
    lines = read_input(spark, data_dir, ACTIVITY_EXPORT.lines_table)
    return load_lines(lines, ACTIVITY_EXPORT, Output(spark, output_dir))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each exported file by validation outcome."""

    def count_outcomes(kind: ExportKind) -> DataFrame:
        lines = read_input(spark, data_dir, kind.lines_table)
        outcomes = validate_lines(lines, kind.columns, kind.required).select(
            "file_id", "outcome"
        )
        file_ids = lines.select("file_id").distinct()
        counts = (
            outcomes.unionByName(file_ids, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                count("outcome").alias("record_count"),
                *[count_if(col("outcome") == name).alias(name) for name in OUTCOMES],
            )
        )
        return counts.select(lit(kind.name).alias("file_kind"), "*")

    return count_outcomes(SUBSCRIBER_EXPORT).union(count_outcomes(ACTIVITY_EXPORT))


def import_exports(
    spark: SparkSession, subscribers_csv: str, activity_csv: str, data_dir: str
) -> DataFrame:
    """Convert the subscriber and activity CSV exports to Parquet input tables in a new directory.

    Both headers are validated before anything is written. The result has a row for each subscriber
    in either export, with the subscriber columns, ``log_rows`` and ``campaign_events``.
    """
    exports = {
        "subscribers_raw": read_export(spark, subscribers_csv, SUBSCRIBERS),
        "activity_raw": read_export(spark, activity_csv, ACTIVITY),
    }
    for name, df in exports.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    count_exprs = {
        "log_rows": count("*"),
        "campaign_events": count_if(is_campaign_event()),
    }
    activity_counts = (
        decode_payloads(read_activity_log(spark, data_dir))
        .groupBy(col("subscriber_id").alias("id"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        read_subscribers(spark, data_dir)
        .join(activity_counts, "id", "full")
        .fillna(0, list(count_exprs))
    )


def load_lines(lines: DataFrame, kind: ExportKind, output: Output) -> DataFrame:
    """Parse the lines once into the table ``loaded_<kind>``, and return the accepted records.

    The table is partitioned by outcome. ``accepted`` holds the typed records; the other
    partitions quarantine each rejected line with its file id, line number and raw text.
    """
    is_accepted = col("outcome") == ACCEPTED
    validated = validate_lines(lines, kind.columns, kind.required)
    validated = validated.withColumn("line", when(~is_accepted, col("line")))
    saved = output.save_table(
        f"loaded_{kind.name}", validated, partition_by=["outcome"]
    )
    return saved.filter(is_accepted).select("file_id", "line_no", *kind.columns.names)
