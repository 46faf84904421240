"""Build sessions per subscriber and campaign, and profile their timing signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clicksieve.functions.timing import null_if_negative
from clicksieve.operators import profiling
from clicksieve.operators.sessions import build_sessions, click_gaps
from clicksieve.plans.activity import clean_campaign_events
from clicksieve.sources.scratch import materialize

SIGNALS = ["clks_b4_opn", "opn_to_first_clk_gap", "min_clk_time_gap", "click_counts"]

_SECONDS_DECIMAL_TYPE = "decimal(20,6)"


def click_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each session's clicks in time order, and add the seconds since the previous click."""
    return click_gaps(clean_campaign_events(spark, data_dir))


def email_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one session per subscriber and campaign, with first event times and timing signals."""
    return build_sessions(clean_campaign_events(spark, data_dir))


def session_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the click-before-open flag and latency with and without negatives."""
    latency = (col("first_clk_time") - col("first_opn_time")).cast(
        _SECONDS_DECIMAL_TYPE
    )
    measures = email_sessions(spark, data_dir).select(
        col("clks_b4_opn").cast(_SECONDS_DECIMAL_TYPE),
        latency.alias("signed_latency"),
        null_if_negative(latency).alias("opn_to_first_clk_gap"),
    )
    long_df = measures.unpivot([], measures.columns, "measure", "observed")
    return profiling.value_counts(long_df, ["observed"], "sessions", within=["measure"])


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and missing value counts for the four session signals."""
    signals = materialize(email_sessions(spark, data_dir).select(*SIGNALS))
    long_df = profiling.melt(signals, SIGNALS, "measure")
    summary = profiling.describe(
        long_df, ["measure"], always=[(name,) for name in SIGNALS]
    )
    return summary.select("measure", "n_missing", *profiling.STATISTICS)


def sessions_without_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that have clicks but a null click gap, grouped by click count.

    This is expected for single-click sessions. A higher click count indicates null timestamps.
    """
    sessions = email_sessions(spark, data_dir)
    null_gap_sessions = profiling.filter_null_pattern(
        sessions, ["min_clk_time_gap"], ["click_counts"]
    )
    return null_gap_sessions.groupBy("click_counts").agg(count("*").alias("sessions"))
