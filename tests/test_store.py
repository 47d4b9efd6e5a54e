import random
from pathlib import Path

import pytest

from starsift.sources import store as store_module
from starsift.sources.store import Store, Table, compute_changes
from tests.support import assert_rows, create_df, collect_sorted_rows

STOCK = Table("stock", "item bigint, n bigint", ("item",))
LOG = Table("log", "item bigint, n bigint")


def stock(spark, rows):
    return create_df(spark, STOCK.schema, rows)


def test_unwritten_table_is_empty(spark, tmp_path):
    df = Store(spark, str(tmp_path / "new")).read(STOCK)
    assert (df.columns, df.count()) == (["item", "n"], 0)


@pytest.mark.parametrize("change_share", [0.0, 1000.0])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, change_share
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(store_module, "MAX_CHANGE_SHARE", change_share)
    rng, expected, store = random.Random(1), {}, Store(spark, str(tmp_path))
    for step in range(6):
        changes = [
            (item, step, rng.random() < 0.3) for item in rng.sample(range(12), 6)
        ]
        with store.commit():
            store.upsert(
                STOCK, create_df(spark, f"{STOCK.schema}, deleted boolean", changes)
            )
        expected |= {item: None if deleted else n for item, n, deleted in changes}
        active_rows = [row for row in expected.items() if row[1] is not None]
        assert_rows(Store(spark, str(tmp_path)).read(STOCK), active_rows)


def test_small_appends_are_compacted_without_rewriting_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = Store(spark, str(tmp_path))
    for n_rows in (50_000, 1, 1, 1, 1, 1):
        with store.commit():
            store.append(
                LOG, spark.range(0, n_rows, 1, 1).selectExpr("id AS item", "id AS n")
            )
    data_dirs = {Path(path).parent.name for path in store.read(LOG).inputFiles()}
    assert (len(data_dirs), store.read(LOG).count()) == (3, 50_005)
    assert int(min(data_dirs).split("-")[0]) == 1


def test_interrupted_commit_rolls_back_and_can_be_retried(spark, tmp_path):
    def write_batch(store, rows, interrupt=False):
        with store.commit():
            store.append(LOG, stock(spark, rows))
            store.upsert(STOCK, stock(spark, rows))
            if interrupt:
                raise InterruptedError

    store = Store(spark, str(tmp_path))
    write_batch(store, [(1, 1)])
    with pytest.raises(InterruptedError):
        write_batch(store, [(1, 2)], interrupt=True)
    for reader in (store, Store(spark, str(tmp_path))):
        assert (
            collect_sorted_rows(reader.read(LOG))
            == collect_sorted_rows(reader.read(STOCK))
            == [(1, 1)]
        )

    store = Store(spark, str(tmp_path))
    write_batch(store, [(1, 2)])
    assert (
        collect_sorted_rows(store.read(LOG)),
        collect_sorted_rows(store.read(STOCK)),
    ) == ([(1, 1), (1, 2)], [(1, 2)])


def test_write_outside_commit_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError, match="commit"):
        Store(spark, str(tmp_path)).replace(STOCK, stock(spark, []))


def test_only_latest_batch_can_be_replayed(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit(batch_id=3):
        pass
    store = Store(spark, str(tmp_path))
    assert (store.has_batch(3), store.has_batch(4)) == (True, False)
    with pytest.raises(ValueError, match="checkpoint"):
        store.has_batch(0)


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit():
        first_writer.replace(STOCK, stock(spark, [(1, 1)]))
    with pytest.raises(FileExistsError), second_writer.commit():
        second_writer.replace(STOCK, stock(spark, [(2, 2)]))
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(STOCK)) == [(1, 1)]


def test_cleanup_removes_only_superseded_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "RETAINED_COMMITS", 1)
    for values in ([1], [2, 3, 4, 5]):
        store = Store(spark, str(tmp_path))
        for value in values:
            with store.commit():
                store.replace(STOCK, stock(spark, [(value, value)]))
                if value == 2:
                    store.keep_copy(STOCK, LOG)
    versions = sorted(
        int(path.name.split("-")[0]) for path in tmp_path.glob("tables/stock/*")
    )
    assert versions == [1, 2, 4, 5]
    assert collect_sorted_rows(store.read(LOG)) == [(2, 2)]
    assert sorted(
        int(Path(path).name.split("-")[0]) for path in store.unused_paths()
    ) == [1, 4]


def test_compute_changes_returns_only_changed_rows(spark):
    old_df = stock(spark, [(1, 1), (2, 2), (3, 3), (5, None)])
    new_df = stock(spark, [(1, 1), (2, None), (4, 4), (5, None)])
    expected = [(2, None, False), (3, None, True), (4, 4, False)]
    assert_rows(compute_changes(old_df, new_df, STOCK.keys), expected)
