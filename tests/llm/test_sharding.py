import random

import numpy as np
import pytest

from starsift.llm.sharding import SlotMap, plan_shards, write_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = ["x" * int(rng.lognormvariate(4, 1)) for _ in range(2000)]
    return documents(spark, [*texts, *["one text in a third of the rows"] * 1000])


def assert_contiguous_positions(manifest):
    for _, positions in manifest.groupby("shard").position:
        assert sorted(positions) == list(range(len(positions)))


def test_adding_shard_creates_new_version_with_limited_data_movement(
    spark, docs, tmp_path
):
    map_dir = str(tmp_path / "maps")
    manifests = [plan_shards(docs, n, map_dir) for n in (8, 8, 9)]
    initial, rerun, expanded = (
        df.toPandas().set_index("doc_id").sort_index() for df in manifests
    )
    assert initial.equals(rerun)
    for manifest, n_shards, version in ((initial, 8, 1), (expanded, 9, 2)):
        sizes = manifest.groupby("shard")["size"].sum()
        assert (len(sizes), set(manifest.map_version)) == (n_shards, {version})
        assert sizes.max() < 1.01 * sizes.min()
        assert_contiguous_positions(manifest)
    reassigned = expanded[initial.shard != expanded.shard]
    assert initial.virtual_slot.equals(expanded.virtual_slot)
    assert reassigned["size"].sum() < 1.2 * expanded["size"].sum() / 9

    old_map = SlotMap.load(spark, map_dir, version=1)
    new_map = SlotMap.load(spark, map_dir)
    write_shards(docs, old_map, str(tmp_path / "all"))
    write_shards(docs, new_map, str(tmp_path / "moved"), since=old_map)
    for name, expected in (("all", initial), ("moved", reassigned)):
        written_df = spark.read.parquet(str(tmp_path / name)).select("doc_id", "shard")
        assert sorted(collect_sorted_rows(written_df)) == list(expected.shard.items())


def test_positions_are_deterministic_for_heavily_duplicated_rows(
    spark, docs, tmp_path, as_if_large
):
    skewed_df = docs.union(documents(spark, [(None, None)] * 1500))
    first, second = (
        plan_shards(skewed_df.repartition(n), 4, f"{tmp_path}/{n}", 64) for n in (1, 7)
    )
    assert_same_rows(first, second)
    assert len(manifest := first.toPandas()) == 4500
    assert_contiguous_positions(manifest)


def test_edited_document_keeps_slot_when_keyed_by_id(docs, tmp_path):
    before, after = (
        plan_shards(df, 3, str(tmp_path), key="doc_id").select("doc_id", "virtual_slot")
        for df in (docs, docs.selectExpr("doc_id", "upper(text) AS text"))
    )
    assert_same_rows(before, after)
    with pytest.raises(ValueError, match="keyed by doc_id"):
        plan_shards(docs, 3, str(tmp_path))


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    edge_case_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    manifest = plan_shards(edge_case_df, 4, str(tmp_path))
    write_shards(
        edge_case_df, SlotMap.load(spark, str(tmp_path)), str(tmp_path / "all")
    )
    write_shards(
        edge_case_df.limit(0),
        SlotMap.load(spark, str(tmp_path)),
        str(tmp_path / "none"),
    )
    written_df = spark.read.parquet(f"{tmp_path}/all")
    columns = ("doc_id", "virtual_slot", "shard")
    assert_same_rows(written_df.select(*columns), manifest.select(*columns))
    assert_same_rows(
        written_df.select("text", "`a.b`"), edge_case_df.select("text", "`a.b`")
    )
    assert not list((tmp_path / "none").glob("shard=*"))


def test_rebalancing_handles_oversized_slot():
    sizes = np.array([1000] + [1] * 120)
    for n_shards in (4, 2):
        rebalanced_map = SlotMap(1, 3, [0] * 61 + [2] * 60).rebalanced(
            sizes.tolist(), n_shards
        )
        loads = sorted(np.bincount(rebalanced_map.shard_of_slot, sizes))
        assert loads[-1] == 1000
        assert loads[-2] - loads[0] <= 1


def test_rejects_invalid_counts_and_duplicate_map_version(spark, docs, tmp_path):
    SlotMap(1, 1, [0] * 16).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="has 16 slots"):
        plan_shards(docs, 2, str(tmp_path))
    with pytest.raises(ValueError, match="number of shards"):
        plan_shards(docs, 0, str(tmp_path))
    with pytest.raises(FileExistsError):
        SlotMap(1, 2, [1] * 16).save(spark, str(tmp_path))
