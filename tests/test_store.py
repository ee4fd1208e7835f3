"""Tests for table storage and scratch directories."""

from __future__ import annotations

import pytest

from parcelflow.plans.maintenance import compact_tables, list_unused_parts
from parcelflow.sources import store as store_module
from parcelflow.sources.files import materialize, create_scratch_folder
from parcelflow.sources.store import WriteMode, Store, Table
from tests.support import collect_by_key, create_df

COLUMNS = "id int, value string"
LOG, KEYED, SNAPSHOT = (Table(mode.value, mode, ("id",), COLUMNS) for mode in WriteMode)


def read_values_by_id(store: Store, table: Table) -> dict:
    return collect_by_key(Store(store.spark, store.root).read(table), "id", "value")


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (LOG, {1: "a", 2: "b", 3: "c"}),
        (KEYED, {1: "a", 2: None, 3: "c"}),
        (SNAPSHOT, {2: None, 3: "c"}),
    ],
    ids=list(WriteMode),
)
def test_second_save_respects_write_mode(spark, tmp_path, table, expected):
    store = Store(spark, str(tmp_path))
    assert (
        store.read(table).schema == table.schema
        and read_values_by_id(store, table) == {}
    )
    store.save(table, create_df(spark, COLUMNS, [(1, "a"), (2, "b")]))
    store.save(table, create_df(spark, COLUMNS, [(2, None), (3, "c")]))
    assert read_values_by_id(store, table) == expected


def test_failed_load_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = create_df(spark, COLUMNS, [(1, "a")])
    with pytest.raises(Exception, match="simulated failure"), store.load(
        step="done"
    ) as load:
        load.write_all(
            {
                LOG: df,
                KEYED: df.where("assert_true(id = 0, 'simulated failure') IS NULL"),
            }
        )
    assert read_values_by_id(store, LOG) == {} and store.notes == {}
    store.save(LOG, df)
    assert read_values_by_id(store, LOG) == {1: "a"}


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.save(LOG, create_df(spark, COLUMNS, [(1, "first")]))
    with pytest.raises(FileExistsError):
        second_writer.save(LOG, create_df(spark, COLUMNS, [(1, "second")]))
    assert read_values_by_id(first_writer, LOG) == {1: "first"}


def test_tiered_compaction_preserves_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    initial_snapshot_df = store.save(
        KEYED, create_df(spark, COLUMNS, [(1, "a"), (2, "b")])
    )
    for value in "xyz":
        store.save(KEYED, create_df(spark, COLUMNS, [(3, value)]))
    [oldest_part] = store.parts(KEYED)
    with store.load() as load:
        load.write(
            KEYED,
            create_df(spark, COLUMNS, [(3, "c")]),
            removed=create_df(spark, "id int", [(1,)]),
        )
    assert read_values_by_id(store, KEYED) == {2: "b", 3: "c"}
    store.save(KEYED, create_df(spark, COLUMNS, [(2, "B")]))
    assert store.parts(KEYED)[:-1] == [oldest_part]
    assert read_values_by_id(store, KEYED) == {2: "B", 3: "c"}
    store.compact(KEYED)
    assert len(store.parts(KEYED)) == 1 and read_values_by_id(store, KEYED) == {
        2: "B",
        3: "c",
    }
    assert collect_by_key(initial_snapshot_df, "id", "value") == {1: "a", 2: "b"}


def test_append_tables_are_compacted_on_demand(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for row in [(1, "a"), (2, "b")]:
        store.save(LOG, create_df(spark, COLUMNS, [row]))
    assert collect_by_key(compact_tables(spark, store.root), "name", "parts") == {
        LOG.name: 1
    }
    assert read_values_by_id(store, LOG) == {1: "a", 2: "b"}
    unused_paths = [row.path for row in list_unused_parts(spark, store.root).collect()]
    assert unused_paths == [
        f"{tmp_path}/{LOG.name}/{part}" for part in store.parts(LOG)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.master": "yarn"}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
