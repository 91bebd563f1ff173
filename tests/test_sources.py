from pathlib import Path
from urllib.parse import urlparse

import pytest

from duebook.sources import folders
from duebook.sources import store as stores
from duebook.sources.store import Store, Table
from tests.support import make_dataframe, values

COLUMNS = {"key": "int", "value": "string"}
APPEND_TABLE = Table("appended", COLUMNS)
SNAPSHOT_TABLE = Table("replaced", COLUMNS, snapshot=True)
UPSERT_TABLE = Table("upserted", COLUMNS, upsert_on=["key"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def rows(spark, **keys_by_value):
    return make_dataframe(
        spark,
        [{"key": key, "value": value} for value, key in keys_by_value.items()],
        COLUMNS,
    )


def test_append_snapshot_and_upsert_write_modes(spark, store):
    tables = (APPEND_TABLE, SNAPSHOT_TABLE, UPSERT_TABLE)
    store.commit(dict.fromkeys(tables, rows(spark, a=1, b=2)))
    store.commit(dict.fromkeys(tables, rows(spark, c=2)))
    assert [values(store.read(table), "value") for table in tables] == [
        ["a", "b", "c"],
        ["c"],
        ["a", "c"],
    ]


def test_tombstone_deletes_key_and_is_purged_by_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "LOADS_PER_REWRITE", 2)
    table = Table("voidable", COLUMNS, upsert_on=["key"], void_without="value")
    store.commit({table: rows(spark, a=1, b=2)})
    store.commit({table: make_dataframe(spark, [{"key": 1, "value": None}], COLUMNS)})
    assert values(store.read(table), "value") == ["b"]
    assert values(store.read_keys(table), "key") == [2]
    store.commit({table: rows(spark, c=3)})
    assert values(store.read_loads(table, [3]), "key") == [2, 3]
    store.commit({table: rows(spark, again=1)})
    assert values(store.read(table), "value") == ["again", "b", "c"]


def test_uncommitted_load_stays_invisible_after_later_commit(spark, store):
    with pytest.raises(ZeroDivisionError), store.load(1) as load:
        load.write(APPEND_TABLE, rows(spark, lost=1))
        raise ZeroDivisionError
    assert store.read(APPEND_TABLE).isEmpty()
    store.commit({APPEND_TABLE: rows(spark, kept=1)}, 10)
    assert values(store.read(APPEND_TABLE), "value") == ["kept"]


def test_committed_load_cannot_be_overwritten(spark, store):
    store.commit({APPEND_TABLE: rows(spark, first=1)}, 5)
    with pytest.raises(ValueError, match="cannot follow"):
        store.commit({APPEND_TABLE: rows(spark, second=1)}, 5)
    assert values(store.read(APPEND_TABLE), "value") == ["first"]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = folders.materialize(rows(spark, a=1), "trial")
    assert all(
        urlparse(file).path.startswith(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_is_deleted_on_error_without_affecting_other_data(spark):
    unrelated_df = folders.materialize(rows(spark, a=1), "trial")
    with pytest.raises(ZeroDivisionError), folders.scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        folders.write_table(unrelated_df, f"{scratch_dir}/copy")
        raise ZeroDivisionError
    assert not Path(scratch_dir).exists()
    assert unrelated_df.count() == 1


def test_read_merges_only_upserts_since_last_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "LOADS_PER_REWRITE", 2)
    expected = {}
    for load_index, key in enumerate([1, 2, 1, 3, 2]):
        expected[key] = f"load_{load_index}"
        store.commit(
            {UPSERT_TABLE: rows(spark, **{expected[key]: key})}, load_index * 10
        )
        assert dict(values(store.read(UPSERT_TABLE), "key", "value")) == expected
        scanned_load_dirs = {
            Path(file).parent for file in store.read(UPSERT_TABLE).inputFiles()
        }
        assert len(scanned_load_dirs) == load_index % 2 + 1


@pytest.mark.parametrize("taken", ["output", "output/notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, taken):
    existing_file = tmp_path / taken
    existing_file.parent.mkdir(exist_ok=True)
    existing_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        folders.write_table(rows(spark, a=1), str(tmp_path / "output"))
    assert existing_file.read_text() == "keep me"
