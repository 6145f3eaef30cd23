"""Tests for lake tables: overwrite, append, schema evolution, time travel and atomic writes."""

from __future__ import annotations

import time
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from popstrata.sources.files import Folder
from popstrata.sources.lake import Lake, SchemaConflictError
from popstrata.workspace import get_scratch_folder, side_by_side
from tests.building import failing, frame, inject_task_failure, settings
from tests.comparing import assert_same_rows

SCHEMA = "part string, amount int"
FIRST_ROWS = [("007", 1), ("a/b c=%*", 2), ("z", None)]
SECOND_ROWS = [("007", 3)]
CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def first(spark):
    return frame(spark, FIRST_ROWS, SCHEMA)


@pytest.fixture
def second(spark):
    return frame(spark, SECOND_ROWS, SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
@pytest.mark.parametrize("partition_by", [None, "part"])
def test_overwrite_is_idempotent(spark, tmp_path, first, file_format, partition_by):
    table = Lake(spark, str(tmp_path), file_format).table("t", partition_by)
    assert_same_rows(table.overwrite(first).overwrite(first).read(), FIRST_ROWS)


@pytest.mark.parametrize("write", ["overwrite", "append", "replace_partitions"])
def test_failed_write_preserves_previous_version(lake, first, second, write):
    table = lake.table("t", "part").overwrite(first)
    with pytest.raises(PySparkException, match="made to fail"):
        getattr(table, write)(failing(table.read()))
    assert_same_rows(table.read(), FIRST_ROWS)
    assert_same_rows(table.overwrite(second).read(), SECOND_ROWS)


def test_task_retry_does_not_duplicate_rows(spark, lake):
    table = lake.table("t").overwrite(
        inject_task_failure(spark.range(100, numPartitions=2))
    )
    assert_same_rows(table.read(), [(i,) for i in range(100)])


@pytest.mark.parametrize("open_files", ["0", "8"])
def test_partitioned_write_opens_files_before_consuming_all_rows(
    spark, lake, open_files
):
    root = Path(lake.root)

    def wait_for_output_files(batches):
        yield from batches
        deadline = time.monotonic() + 10
        while len(list(root.rglob("part-*.parquet"))) < 12:
            assert time.monotonic() < deadline, "the task holds its rows back"
            time.sleep(0.05)

    df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(id % 12) as part", "id"
    )
    with settings(spark, {CONCURRENT_WRITERS_KEY: open_files}):
        table = lake.table("t", "part").overwrite(
            df.mapInArrow(wait_for_output_files, df.schema)
        )
        assert spark.conf.get(CONCURRENT_WRITERS_KEY) == open_files
    assert_same_rows(
        table.read().groupBy("part").count(), [(str(n), 10_000) for n in range(12)]
    )


def test_concurrent_and_failed_writes_restore_session_config(spark, lake, first):
    dfs_by_table = {"a": first, "b": failing(first), "c": first.repartition(3)}
    writes = [
        partial(lake.table(name, "part").overwrite, df)
        for name, df in dfs_by_table.items()
    ]
    with settings(spark, {CONCURRENT_WRITERS_KEY: "0"}):
        spark.conf.unset(CONCURRENT_WRITERS_KEY)
        with pytest.raises(PySparkException, match="made to fail"):
            side_by_side(spark, writes)
        assert spark.conf.get(CONCURRENT_WRITERS_KEY, None) is None
    assert_same_rows(
        lake.table("a").read().union(lake.table("c").read()), FIRST_ROWS * 2
    )


def test_self_overwrite_preserves_reader_snapshot(lake, first):
    table = lake.table("t").overwrite(first)
    snapshot_df = table.read()
    table.overwrite(table.read().filter(F.col("amount") == 1))
    assert_same_rows(table.read(), FIRST_ROWS[:1])
    assert_same_rows(snapshot_df, FIRST_ROWS)


def test_time_travel_by_version_or_timestamp_and_restore(lake, first, second):
    table = lake.table("t").overwrite(first)
    between_writes = datetime.now(timezone.utc)
    table.overwrite(second)
    assert_same_rows(table.read(0), FIRST_ROWS)
    assert_same_rows(table.read(between_writes), FIRST_ROWS)
    assert_same_rows(table.restore(0).read(), FIRST_ROWS)
    assert_same_rows(table.read(1), SECOND_ROWS)
    assert [Path(folder).name[:3] for folder in table.superseded_folders()] == ["v1-"]


def test_current_version_is_resolved_without_directory_listing(lake):
    table = lake.table("t")
    with patch.object(Folder, "names", side_effect=AssertionError):
        version_numbers = [table.clear(SCHEMA).current().number for _ in range(20)]
    assert (
        version_numbers
        == [version.number for version in table.history()]
        == list(range(20))
    )


@pytest.mark.parametrize("at", [None, 0, datetime(2000, 1, 1, tzinfo=timezone.utc)])
def test_reading_missing_version_raises(lake, at):
    with pytest.raises(FileNotFoundError):
        lake.table("t").read(at)


def test_overwrite_with_merge_schema_appends_columns_and_replaces_rows(
    spark, lake, first
):
    table = lake.table("t").overwrite(first)
    evolved_df = frame(spark, [(0.5, "n")], "share double, PART string")
    with pytest.raises(SchemaConflictError, match="share"):
        table.append(evolved_df)
    merged_df = table.overwrite(evolved_df, merge_schema=True).read()
    assert merged_df.dtypes == [
        ("part", "string"),
        ("amount", "int"),
        ("share", "double"),
    ]
    assert_same_rows(merged_df, [("n", None, 0.5)])


def test_full_overwrite_replaces_schema(spark, lake, first):
    table = (
        lake.table("t")
        .overwrite(first)
        .overwrite(frame(spark, [("1",)], "amount string"))
    )
    assert table.read().dtypes == [("amount", "string")]
    assert_same_rows(table.read(0), FIRST_ROWS)


def test_merge_schema_rejects_column_type_mismatch(spark, lake, first):
    table = lake.table("t").overwrite(first)
    with pytest.raises(SchemaConflictError, match="amount"):
        table.overwrite(frame(spark, [("1",)], "amount string"), merge_schema=True)
    assert_same_rows(table.read(), FIRST_ROWS)


def test_replace_partitions_does_not_rewrite_other_partitions(lake, first, second):
    table = lake.table("t", "part").overwrite(first)
    untouched_folders = table.folders([FIRST_ROWS[1][0]])
    table.replace_partitions(second, ["z"])
    assert_same_rows(table.read(), [*SECOND_ROWS, FIRST_ROWS[1]])
    assert table.folders([FIRST_ROWS[1][0]]) == untouched_folders != []
    assert_same_rows(table.read(partitions=["007", "absent"]), SECOND_ROWS)


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("part", 3)])
def test_append_compacts_when_folder_limit_is_exceeded(
    lake, first, second, partition_by, folders
):
    table = lake.table("t", partition_by)
    for df in (first, second, second):
        table.append(df, most_folders=2)
    assert_same_rows(table.read(), FIRST_ROWS + SECOND_ROWS * 2)
    assert len(table.folders()) == folders


def test_append_rejects_mismatched_partitioning(lake, first):
    lake.table("t").overwrite(first)
    with pytest.raises(ValueError, match="overwrite it first"):
        lake.table("t", "part").append(first)


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "primeira versão")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "another")
    assert (folder.names(), folder.read_text("note")) == (["note"], "primeira versão")


def test_default_lake_root_is_under_checkpoint_dir(spark, tmp_path):
    get_scratch_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(Lake(spark).root).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(mock_spark)
