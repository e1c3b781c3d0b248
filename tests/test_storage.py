"""Tests for table publishing, scratch directories and deletion safeguards."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, local_path, values
from tillhouse.errors import PublishConflictError, SchemaChangeError
from tillhouse.storage import changes
from tillhouse.storage.files import ManagedDirectories
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "id int, part string", pairs)


@pytest.fixture
def table(lake, rows):
    return lake.table("t", partition_by=["part"]).replace(
        rows((1, "a"), (2, "b"), (3, "c"))
    )


@pytest.fixture
def reopened(spark, lake):
    return lambda: Lake(spark, lake.root).table("t", partition_by=["part"])


def test_changes_are_invisible_until_published(table, rows, reopened):
    snapshot_df = table.read()
    staged_version = table.prepare(rows((9, "a")))
    assert values(reopened().read(), "id") == [1, 2, 3]
    table.publish(staged_version)
    assert values(reopened().read(), "id") == [9]
    assert values(snapshot_df, "id") == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(table, reopened):
    failing_expr = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(0)
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("id", failing_expr))
    assert values(reopened().read(), "id") == [1, 2, 3]


def test_replace_overwrites_or_clears_only_listed_partitions(table, rows):
    unaffected_files = table.read(["c"]).inputFiles()
    table.replace(rows((7, "a")), ["a", "b"])
    assert values(table.read()) == [(3, "c"), (7, "a")]
    assert table.read(["c"]).inputFiles() == unaffected_files


def test_concurrent_publish_raises_conflict(table, rows, reopened):
    stale_version = table.prepare(rows((8, "a")))
    reopened().replace(rows((9, "a")))
    with pytest.raises(PublishConflictError):
        table.publish(stale_version)
    assert values(table.read(), "id") == [9]


def test_new_reader_finds_latest_version(table, rows, reopened):
    for version in range(2, 12):
        table.replace(rows(), partitions=[])
        assert reopened().current().number == version


def test_partition_values_round_trip_unchanged(lake, rows):
    edge_case_rows = list(
        enumerate(["007", "a/b", "50%+1", "k=v", "[*]", " x", "{a,b}"])
    )
    table = lake.table("t", partition_by=["part"]).replace(rows(*edge_case_rows))
    assert values(table.read()) == edge_case_rows
    assert values(table.read(["a/b", "007"]), "id") == [0, 1]


def test_append_allows_added_and_widened_columns_but_rejects_incompatible_types(
    spark, table
):
    table.append(
        make_df(spark, "id bigint, note string, part string", [(2**40, "new", "a")])
    )
    assert values(table.read(["a"]), "id", "note") == [(1, None), (2**40, "new")]
    with pytest.raises(SchemaChangeError, match="id is stored as bigint"):
        table.append(make_df(spark, "id string, part string", [("x", "a")]))


def test_replayed_micro_batch_is_appended_once(table, rows, reopened):
    table.append(rows((4, "a")), epoch=0)
    reopened().append(rows((4, "a")), epoch=0)
    table.append(rows((5, "a")), epoch=1)
    assert values(table.read(), "id") == [1, 2, 3, 4, 5]


def test_row_changes_are_idempotent_and_move_rows_between_partitions(table, rows):
    for _ in range(2):
        changes.upsert(table, rows((1, "b")), ["id"])
        changes.append_new(table, rows((2, "z"), (4, "d")), ["id"])
        changes.delete(table, rows((3, "c")).select("id"))
        assert values(table.read()) == [(1, "b"), (2, "b"), (4, "d")]
    assert table.partitions() == ["b", "d"]


def test_vacuum_preserves_files_written_by_other_runs(table, rows, reopened):
    table.replace(rows((9, "a")), ["a"])
    (unreferenced_path,) = map(local_path, table.unused())
    reopened().vacuum()
    assert unreferenced_path.exists()
    table.vacuum()
    assert not unreferenced_path.exists()
    assert values(table.read(), "id") == [2, 3, 9]


def test_only_managed_directories_can_be_removed(spark, tmp_path):
    directories = ManagedDirectories(spark, str(tmp_path))
    for path in (str(tmp_path), f"{tmp_path}/{directories.new_name('own-')}/.."):
        with pytest.raises(PermissionError):
            directories.remove(path)


def test_scratch_directory_is_under_checkpoint_dir_and_removed_on_exit(spark, rows):
    with ScratchDirectory(spark) as scratch:
        assert values(scratch.keep(rows((1, "a")))) == [(1, "a")]
        assert scratch.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not local_path(scratch.root).exists()
