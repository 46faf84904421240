"""Materialize intermediate tables to shared storage so they survive executor loss."""

import atexit
import contextlib
import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from clicksieve.sources.folder import Folder, OwnFolder

Store = Callable[[DataFrame], DataFrame]

_scratch_folders: dict[str, OwnFolder] = {}
_creating = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(-cluster)?(\[.*\])?", context.master):
        with _creating:
            return _local_root().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for output with no explicit location."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table that is deleted at process exit, and read it back.

    Downstream reads benefit from column pruning, and joins are planned from the actual size.
    """
    return _store(_scratch_folder(df.sparkSession), df)


@contextlib.contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped :func:`materialize` whose tables are deleted when the context exits."""
    folder = _scratch_folder(spark).make(uuid.uuid4().hex)
    try:
        yield functools.partial(_store, folder)
    finally:
        _try_remove_folder(folder)


@contextlib.contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _store(folder: OwnFolder, df: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> OwnFolder:
    root = shared_root(spark)
    with _creating:
        if root not in _scratch_folders:
            _scratch_folders[root] = Folder(spark, root).make(
                f"scratch-{uuid.uuid4().hex}"
            )
            atexit.register(_try_remove_folder, _scratch_folders[root])
        return _scratch_folders[root]


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clicksieve-", ignore_cleanup_errors=True)


def _try_remove_folder(folder: OwnFolder) -> None:
    with contextlib.suppress(Py4JError, OSError):
        folder.remove()
