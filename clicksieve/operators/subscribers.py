"""Clean the subscriber list and join other tables to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from clicksieve.config import Settings
from clicksieve.functions.rates import ctor, ctor_tier
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ranking import first_per_key
from clicksieve.schemas import CLEAN_SUBSCRIBERS
from clicksieve.sources.scratch import materialize


def subscriber_ctor() -> Column:
    """Compute a subscriber's click-to-open rate (CTOR) from the provider's lifetime counters."""
    return ctor(col("clicks_count"), col("opens_count"))


def meets_min_sent(min_sent: int) -> Column:
    return col("sent") >= min_sent


def is_eligible(min_sent: int) -> Column:
    """Check for enough history to classify: at least ``min_sent`` e-mails and a non-null CTOR."""
    return meets_min_sent(min_sent) & subscriber_ctor().isNotNull()


def filter_status(subscribers: DataFrame, status: str = "active") -> DataFrame:
    return subscribers.filter(col("status") == status)


def with_ctor(subscribers: DataFrame, cutoff: float) -> DataFrame:
    """Add the ``ctor`` and ``tier`` columns."""
    ctor_df = subscribers.withColumn("ctor", subscriber_ctor())
    return ctor_df.withColumn("tier", ctor_tier(col("ctor"), cutoff))


def dedup_subscribers(subscribers: DataFrame) -> DataFrame:
    """Deduplicate by exact e-mail match, keeping the lowest id. Null e-mails compare equal."""
    return first_per_key(subscribers, ["email"], ["id"])


def clean(subscribers: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate by e-mail, filter to eligible subscribers and select the analysis columns."""
    eligible_df = dedup_subscribers(subscribers).filter(is_eligible(settings.min_sent))
    return with_ctor(eligible_df, settings.ctor_cutoff).select(*CLEAN_SUBSCRIBERS.names)


def eligible_ids(subscribers: DataFrame, min_sent: int) -> DataFrame:
    """Return ``id`` and ``ctor`` for every eligible subscriber, including duplicate e-mails."""
    return subscribers.filter(is_eligible(min_sent)).select(
        "id", subscriber_ctor().alias("ctor")
    )


def dropped_duplicates(subscribers: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, each with the retained id and its group size."""
    join_keys = ["_no_email", "_email"]
    keyed_df = subscribers.select(
        "id",
        "email",
        isnull("email").alias("_no_email"),
        coalesce("email", lit("")).alias("_email"),
    )
    groups = keyed_df.groupBy(*join_keys).agg(
        F.min("id").alias("kept_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    return (
        join_lookup(keyed_df, duplicate_groups, join_keys)
        .filter("id != kept_id")
        .drop(*join_keys)
    )


def attach_ctor(
    features: DataFrame, subscribers: DataFrame, cutoff: float
) -> DataFrame:
    """Add ``is_listed``, ``ctor`` and ``tier`` to a table with one row per subscriber."""
    ctor_df = with_ctor(subscribers, cutoff).select("id", "ctor", "tier")
    joined_df = features.join(ctor_df, col("subscriber_id") == col("id"), "left")
    return joined_df.select(
        *features.columns, isnotnull("id").alias("is_listed"), "ctor", "tier"
    )


def filter_activity_by_subscribers(
    activity_df: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Keep the events or pages whose ``subscriber_id`` matches an ``id`` in ``subscribers``."""
    subscriber_ids = subscribers.select(col("id").alias("subscriber_id"))
    return join_lookup(activity_df, subscriber_ids, ["subscriber_id"], "left_semi")
