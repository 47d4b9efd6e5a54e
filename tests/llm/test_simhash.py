import numpy as np
import pytest

from starsift.llm import bk_tree
from starsift.llm.simhash import (
    assign_candidate_shards,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from starsift.operators.graph import connected_components
from tests.llm import brute_force
from tests.llm.corpora import documents, prose
from tests.support import assert_rows, create_df, collect_sorted_rows


def generate_clustered_fingerprints(seed, n, n_centres, n_variable_bits, n_flips):
    """Generate distinct fingerprints by flipping a few variable bits of random cluster centres."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.choice(rng.integers(-(2**63), 2**63 - 1, n_centres), n)
    variable_bits = rng.permutation(64)[:n_variable_bits]
    for _ in range(n_flips):
        fingerprints ^= 1 << rng.choice(variable_bits, n)
    return np.unique(fingerprints)


def create_fingerprint_df(spark, fingerprints):
    return create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints.tolist()]
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_linear_scan(radius):
    fingerprints = np.append(generate_clustered_fingerprints(0, 400, 5, 64, 2), [0, -1])
    probes = np.append(
        generate_clustered_fingerprints(0, 100, 5, 64, 3), fingerprints[-50:]
    )
    matches = bk_tree.search_tree(*bk_tree.build_tree(fingerprints), probes, radius)
    pairs = [(a, b) for a in probes.tolist() for b in fingerprints.tolist()]
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    assert sorted(zip(*matches)) == sorted(expected)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = generate_clustered_fingerprints(1, 4000, 10**6, 64, 0)
    comparison_counts = []
    hamming = bk_tree.hamming
    tree = bk_tree.build_tree(fingerprints)
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    bk_tree.search_tree(*tree, fingerprints, 2)
    assert sum(comparison_counts) < 0.06 * len(fingerprints) ** 2


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 64), (3, 4096)])
def test_components_match_brute_force_for_small_and_large_buckets(
    spark, radius, bucket_limit
):
    fingerprints = np.union1d(
        generate_clustered_fingerprints(2, 500, 1, 30, 4),
        generate_clustered_fingerprints(3, 700, 100, 64, 2),
    )
    edges = link_fingerprints(
        create_fingerprint_df(spark, fingerprints), radius, bucket_limit
    )
    actual = dict(
        collect_sorted_rows(connected_components(edges).select("node", "component"))
    )
    expected = brute_force.find_connected_components(fingerprints.tolist(), radius)
    assert 100 < len(set(expected.values())) < len(fingerprints) - 100
    assert {fp: actual.get(fp, fp) for fp in expected} == expected


def test_shard_size_is_bounded_for_dense_cluster(spark):
    shards = assign_candidate_shards(
        create_fingerprint_df(
            spark, generate_clustered_fingerprints(4, 6000, 1, 15, 9)
        ),
        2,
        bucket_limit=256,
    )
    assert (
        max(n for _, n in collect_sorted_rows(shards.groupBy("shard").count()))
        < 4 * 256
    )


def test_groups_match_brute_force_when_most_rows_are_duplicates(spark, as_if_large):
    long_text = prose(0, 600)
    texts = [
        *[prose(1)] * 40,
        *(f"{long_text} {n}" for n in range(40)),
        *map(prose, range(2, 40)),
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(documents(spark, rows)).drop("fingerprint")
    expected = [
        (doc_id, component)
        for doc_id, _, component in brute_force.near_duplicates(rows)
    ]
    assert sum(component == 40 for _, component in expected) > 20
    assert_rows(groups_df, expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *[
            (5, prose(1), "b"),
            (5, prose(1), "a"),
            (5, prose(1), "a"),
            (6, prose(1).upper(), "a"),
        ],
        *[(None, prose(2), "x"), (9, prose(2), "y")],
        *[(None, prose(3), None), (None, prose(3), None)],
        *[(2, None, "x"), (1, " ", "y"), (5, prose(4), "z")],
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )
    assert_rows(deduplicated_df, [rows[1], rows[5], rows[6], rows[9], rows[10]])
