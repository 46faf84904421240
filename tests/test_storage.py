from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from clicksieve.schemas import LONG, TEXT, SchemaError, enforce_schema, schema
from clicksieve.sources import buckets
from clicksieve.sources import table as table_module
from clicksieve.sources.folder import Folder
from clicksieve.sources.inputs import read_activity_log
from clicksieve.sources.scratch import materialize, shared_root, workspace
from clicksieve.sources.versions import Versions
from tests.building import table
from tests.comparing import assert_same_rows

COLUMNS = schema(id=LONG, text=TEXT)


def test_schema_error_lists_every_invalid_column(spark):
    with pytest.raises(
        SchemaError, match="notes: id is double, not bigint; text is missing"
    ):
        enforce_schema(table(spark, "id double", []), COLUMNS, "notes")


def test_enforce_schema_widens_numeric_types_and_drops_extra_columns(spark):
    notes_df = table(spark, "text string, x int, id int", [])
    assert enforce_schema(notes_df, COLUMNS, "notes").schema == COLUMNS


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="activity_raw.parquet"):
        read_activity_log(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_partially_written_version_is_ignored(output):
    versions = Versions(output.folder)
    with versions.publish() as folder:
        folder.write_text("note", "first")
    with pytest.raises(InterruptedError), versions.publish() as folder:
        folder.write_text("note", "second")
        raise InterruptedError
    assert Versions(output.folder).latest().read_text("note") == "first"


def test_failed_write_preserves_existing_data(spark, output):
    notes_table = output.table("notes", COLUMNS)
    notes_table.replace(table(spark, COLUMNS, [(1, "old")]))
    with pytest.raises(PySparkException):
        notes_table.replace(
            spark.range(1).withColumn("text", raise_error("lost").cast("string"))
        )
    notes_table.append(table(spark, COLUMNS, [(1, "added")]))
    assert_same_rows(notes_table.read(), [(1, "old"), (1, "added")])


def test_upsert_keeps_latest_row_per_key(spark, output):
    notes_table = output.table("notes", COLUMNS, key=["id"])
    assert notes_table.read().isEmpty()
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (3, "b")],
        [],
        [(3, None), (4, "c")],
    ):
        notes_table.upsert(table(spark, COLUMNS, rows))
    assert_same_rows(notes_table.read(), [(1, "a"), (2, "b"), (3, None), (4, "c")])


def test_compaction_removes_only_versions_from_current_run(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 1)
    output.table("notes", COLUMNS).replace(table(spark, COLUMNS, [(0, "earlier run")]))
    notes_table = output.table("notes", COLUMNS, key=["id"])
    for position in (1, 2, 3):
        notes_table.upsert(table(spark, COLUMNS, [(1, str(position))]), position)
    assert_same_rows(notes_table.read(), [(0, "earlier run"), (1, "3")])
    assert notes_table.position() == 3
    assert [int(name[:6]) for name in notes_table.folder.names()] == [1, 5, 6, 7]


def test_load_table_validates_schema(spark, output):
    output.save_table("notes", spark.range(1))
    with pytest.raises(SchemaError, match="text is missing"):
        output.load_table("notes", COLUMNS)


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as store:
        file = Folder(spark, store(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_only_bucket_with_too_many_parts_is_compacted(spark, output, monkeypatch):
    def open_table(num_buckets=64):
        return buckets.BucketedTable(
            output.folder, COLUMNS, ["id"], num_buckets, unique=True
        )

    monkeypatch.setattr(buckets, "MAX_PARTS", 3)
    open_table().write(table(spark, COLUMNS, [(1, "quiet"), (2, "0")]), 0)
    initial_files = set(open_table().read().inputFiles())
    writer = open_table()
    for batch_id in (1, 2, 3):
        writer.write(table(spark, COLUMNS, [(2, str(batch_id))]), batch_id)
    assert [int(name[:6]) for name in output.folder.names()] == [1, 4, 5]
    files = set(open_table().read().inputFiles())
    assert (len(files), len(files & initial_files), open_table().position()) == (
        3,
        1,
        3,
    )
    assert_same_rows(open_table().read(), [(1, "quiet"), (2, "3")])
    with pytest.raises(ValueError, match="doesn't have 8 buckets"):
        open_table(8).read()
