"""Tests for the table store and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmart.session import map_concurrently
from reelmart.storage.scratch import materialize, scratch_scope, get_shared_folder
from reelmart.storage.store import TableStore
from tests.comparison import collect_sorted_rows


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_replacing_table_does_not_affect_existing_readers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"numbers": spark.range(2), "others": spark.range(1)})
    previous_df = store.read("numbers")
    previous_dirs = store.folders(store.snapshots["numbers"])
    store.replace({"numbers": spark.range(5, 6)})
    reopened_store = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_store.read("numbers")) == [(5,)]
    assert collect_sorted_rows(reopened_store.read("others")) == [(0,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert reopened_store.unused_folders() == previous_dirs


def test_multi_table_replace_is_atomic_on_write_failure(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"good": spark.range(1), "bad": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            {
                "good": spark.range(9),
                "bad": spark.range(9).filter("id < 5 OR raise_error('disk full')"),
            }
        )
    reopened_store = TableStore(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reopened_store.read("good"))
        == collect_sorted_rows(reopened_store.read("bad"))
        == [(0,)]
    )


def test_concurrent_write_to_same_table_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.replace({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.replace({"numbers": spark.range(2)})
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 1


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.replace({"numbers": spark.range(1)})
    second_writer.replace({"others": spark.range(2)})
    assert set(TableStore(spark, str(tmp_path)).snapshots) == {"numbers", "others"}
    with pytest.raises(FileExistsError, match="numbers"):
        second_writer.publish(
            second_writer.write_all({"numbers": spark.range(3)}), based_on={}
        )


def test_append_preserves_existing_rows_and_store_is_relocatable(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/here")
    for start in (0, 1):
        store.publish(
            {
                "numbers": store.write(
                    "numbers", spark.range(start, start + 1), append=True
                )
            }
        )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = TableStore(spark, f"{tmp_path}/there").read("numbers")
    assert collect_sorted_rows(copied_df) == [(0,), (1,)]
    assert all(
        path.is_relative_to(tmp_path / "there") for path in get_input_paths(copied_df)
    )


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelmart.storage.store.MAX_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path))
    for start in range(4):
        store.publish(
            {
                "numbers": store.write(
                    "numbers", spark.range(start, start + 1), append=True
                )
            }
        )
    compacted, latest = store.snapshots["numbers"].split_last()
    assert len(compacted.paths) == 1
    assert (
        collect_sorted_rows(store.open(compacted)),
        collect_sorted_rows(store.open(latest)),
    ) == ([(0,), (1,), (2,)], [(3,)])


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("numbers", "id bigint").isEmpty()
    with pytest.raises(LookupError):
        store.read("numbers")


def test_scratch_data_uses_checkpoint_directory_and_is_deleted_on_scope_exit(spark):
    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        paths_by_size = map_concurrently(
            spark, lambda size: get_input_paths(materialize(spark.range(size))), [1, 2]
        )
        scoped_paths = paths_by_size[1] + paths_by_size[2]
        assert all(
            path.exists()
            and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
