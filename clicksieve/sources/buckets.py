"""A hash-bucketed table for streaming jobs that access only a few keys per batch."""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ranking import first_per_key
from clicksieve.schemas import LONG, enforce_schema, schema
from clicksieve.small import collect_bounded, create_literal_df
from clicksieve.sources.folder import Folder
from clicksieve.sources.table import CHANGES
from clicksieve.sources.versions import FULL, Version, Versions

MAX_PARTS = 16


class BucketSegment(NamedTuple):
    """A reference to one bucket's data within one table version."""

    version: Version
    bucket: int


class BucketedTable:
    """A versioned Parquet table, partitioned by bucket and sorted by ``key`` within each bucket.

    The hash of the first key column determines the bucket. A lookup scans only the buckets of the
    requested keys, a write adds files only to the affected buckets, and each bucket is compacted
    independently once it has ``MAX_PARTS`` segments.

    Args:
        unique: If true, writes are upserts: a later row replaces an earlier one with the same key.
    """

    def __init__(
        self,
        folder: Folder,
        columns: StructType,
        key: Sequence[str],
        buckets: int,
        *,
        unique: bool,
    ) -> None:
        self._folder = folder
        self._columns = columns
        self._key = list(key)
        self._buckets, self._unique = buckets, unique
        self._label = f"bucket_of_{buckets}"
        self._versions = Versions(folder)
        self._listed: dict[Version, list[int]] = {}

    def position(self) -> int | None:
        """Return the ID of the last batch written, or ``None`` if there is none."""
        return max(
            (version.position for version in self._versions.published()), default=None
        )

    def read(self) -> DataFrame:
        return self._current(self._scan(self._parts())).drop("_batch")

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match the distinct keys in ``keys_df``."""
        bucket_rows = collect_bounded(
            keys_df.select(self._bucket()).distinct(), self._buckets
        )
        df = self._scan(self._parts({bucket for (bucket,) in bucket_rows}))
        matching = join_lookup(df, keys_df.select(*self._key), self._key, "left_semi")
        return self._current(matching).drop("_batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of rows. ``batch_id`` must be greater than all previous batch IDs."""
        self._remove_replaced()
        df = enforce_schema(df, self._columns, self._folder.path)
        self._publish(
            df.withColumn("_batch", lit(batch_id).cast(LONG)), CHANGES, batch_id
        )
        segment_counts = Counter(segment.bucket for segment in self._parts())
        if to_compact := {
            bucket for bucket, count in segment_counts.items() if count >= MAX_PARTS
        }:
            self._publish(
                self._current(self._scan(self._parts(to_compact))), FULL, batch_id
            )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key[0]), lit(self._buckets))

    def _parts(self, buckets: Collection[int] | None = None) -> list[BucketSegment]:
        """Return the segments for each bucket's latest full snapshot and subsequent changes."""
        segments = []
        pending = set(range(self._buckets) if buckets is None else buckets)
        for version in reversed(self._versions.published()):
            version_buckets = pending.intersection(self._buckets_in(version))
            segments += [BucketSegment(version, bucket) for bucket in version_buckets]
            if version.kind == FULL:
                pending -= version_buckets
            if not pending:
                break
        return segments

    def _buckets_in(self, version: Version) -> list[int]:
        if version not in self._listed:
            names = [
                name for name in (self._folder / version.name).names() if "=" in name
            ]
            if not all(name.startswith(f"{self._label}=") for name in names):
                raise ValueError(
                    f"{self._folder.path} doesn't have {self._buckets} buckets"
                )
            self._listed[version] = [int(name.partition("=")[2]) for name in names]
        return self._listed[version]

    def _scan(self, segments: Sequence[BucketSegment]) -> DataFrame:
        spark = self._folder.spark
        storage_schema = schema(self._columns, _batch=LONG)
        if not segments:
            return create_literal_df(spark, [], storage_schema)
        paths = [
            f"{self._folder.path}/{v.name}/{self._label}={bucket}"
            for v, bucket in segments
        ]
        return spark.read.schema(storage_schema).parquet(*paths)

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._key, [desc("_batch")]) if self._unique else df

    def _publish(self, df: DataFrame, kind: str, batch_id: int) -> None:
        # Rebalancing coalesces a small bucket into one file and splits a skewed one across tasks.
        rebalanced = df.withColumn(self._label, self._bucket()).hint(
            "rebalance", self._label
        )
        writer = rebalanced.sortWithinPartitions(
            self._label, *self._key
        ).write.partitionBy(self._label)
        with self._versions.publish(kind, batch_id) as folder:
            writer.mode("append").parquet(folder.path)

    def _remove_replaced(self) -> None:
        """Delete superseded versions.

        Runs one batch after compaction, since a reader may still have been using them.
        """
        for latest in self._versions.published()[-1:]:
            in_use = {segment.version for segment in self._parts()}
            self._versions.remove_own_before(latest.number, in_use)
