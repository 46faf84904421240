"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from clicksieve.operators.ranking import first_per_key
from clicksieve.schemas import enforce_schema
from clicksieve.small import create_literal_df
from clicksieve.sources.folder import Folder
from clicksieve.sources.versions import FULL, Version, Versions

CHANGES = "changes"
MAX_VERSIONS = 16


class Table:
    """A merge-on-read table: the latest full snapshot plus the changes published since.

    With a ``key``, a later row replaces an earlier row with the same key. Changes are merged
    at read time, so write cost depends only on the size of the change.
    """

    def __init__(
        self, folder: Folder, schema: StructType, key: Sequence[str] = ()
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._versions = Versions(folder)

    def versions(self) -> list[Version]:
        """Return the versions that make up the current table, oldest first."""
        published = self._versions.published()
        snapshot_number = max(
            (v.number for v in published if v.kind == FULL), default=0
        )
        return [version for version in published if version.number >= snapshot_number]

    def exists(self) -> bool:
        return bool(self.versions())

    def position(self) -> int | None:
        """Return the highest committed input offset, if any. Writers resume from it."""
        return max(
            (v.position for v in self.versions() if v.position is not None),
            default=None,
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        versions = self.versions()
        if not self.key or len(versions) < 2:
            return self.read_versions(versions)
        base = self.read_versions(versions[:1])
        changes = self._numbered(versions[1:])
        return self._latest(changes).unionByName(
            base.join(changes, self.key, "left_anti")
        )

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows written in the given versions."""
        spark = self.folder.spark
        if not versions:
            return create_literal_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._path, versions))

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        previous_versions = self.versions()
        self._write(df, FULL, position)
        if previous_versions:
            # Retain the versions just replaced, since a reader may still be using them.
            self._versions.remove_own_before(previous_versions[0].number)

    def append(self, df: DataFrame, position: int | None = None) -> None:
        self._write(df, CHANGES, position)

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Upsert ``df``, whose keys must be unique, and compact if ``MAX_VERSIONS`` is exceeded."""
        self.append(df, position)
        if len(self.versions()) > MAX_VERSIONS:
            self.replace(self.read(), self.position())

    def _numbered(self, versions: Sequence[Version]) -> DataFrame:
        dfs = [
            self.read_versions([v]).withColumn("_number", lit(v.number))
            for v in versions
        ]
        return reduce(DataFrame.union, dfs)

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return first_per_key(versioned_df, self.key, [desc("_number")]).drop("_number")

    def _write(self, df: DataFrame, kind: str, position: int | None) -> None:
        df = enforce_schema(df, self.schema, self.folder.path)
        with self._versions.publish(kind, position) as folder:
            df.write.mode("append").parquet(folder.path)

    def _path(self, version: Version) -> str:
        return f"{self.folder.path}/{version.name}"
