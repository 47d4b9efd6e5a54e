from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm.__main__ import main
from starsift.llm.manifest_audit import (
    ManifestConfig,
    audit_dataset,
    find_changed_records,
    publish_manifest,
    read_manifest,
)
from starsift.llm.merkle import Manifest, verify_entries
from tests.llm import brute_force
from tests.llm.corpora import prose, with_conflicting_columns, write_corpus
from tests.support import assert_rows, create_df, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
FANOUT = 16
LONG_TEXT = prose(1, 200_000)
UNCHANGED = [
    (100 + i, "web", lang, i, f"text {i}") for i, lang in enumerate(["de", "en"] * 5)
]
PUBLISHED = [
    *UNCHANGED,
    *[(1, "web", "en", 4, "copy")] * 3,
    (2, "web", "en", 0, ""),
    (3, "web", "en", 0, LONG_TEXT),
    (4, "web", "fr", 5, "moved"),
    (None, None, None, None, None),
]
# Synthetic changes covering removed, altered and added records.
DELIVERED = [
    *UNCHANGED,
    (1, "web", "en", 4, "copy"),
    (2, "web", "en", 0, None),
    (3, "web", "en", 0, f"{LONG_TEXT}."),
    (4, "web", "es", 5, "moved"),
    *[(5, "web", "en", 3, "new")] * 2,
]


def compute_expected_changes(old_records, new_records):
    removed, added = (
        Counter(record[0] for record in (Counter(left) - Counter(right)).elements())
        for left, right in ((old_records, new_records), (new_records, old_records))
    )
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "altered",
    }
    return [
        (i, change_types[i in removed, i in added], removed[i], added[i])
        for i in removed + added
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    publish_manifest(
        create_df(spark, SCHEMA, PUBLISHED), path, ManifestConfig(fanout=FANOUT)
    )
    return path


def test_published_entries_verify_against_brute_force_root(spark, folder):
    manifest, config = read_manifest(spark, folder)
    assert config.fanout == FANOUT
    assert {entry[3] for entry in brute_force.manifest(PUBLISHED, FANOUT)} == {
        manifest.root
    }
    verified_df = verify_entries(manifest.entries, manifest.root).select("verified")
    assert collect_sorted_rows(verified_df) == [(True,)] * len(PUBLISHED)


def test_audit_ignores_row_order_and_extra_columns(spark, folder):
    docs = with_conflicting_columns(create_df(spark, SCHEMA, PUBLISHED[::-1]))
    audit = audit_dataset(docs.withColumn("change", F.lit("mine")), folder)
    assert (audit.intact, collect_sorted_rows(audit.changes)) == (True, [])


def test_audit_detects_all_changes(spark, folder, as_if_large):
    audit = audit_dataset(create_df(spark, SCHEMA, DELIVERED), folder)
    assert not audit.intact
    assert_rows(audit.changes, compute_expected_changes(PUBLISHED, DELIVERED))


def test_skips_leaf_comparison_when_subroots_match(spark, folder):
    manifest, _ = read_manifest(spark, folder)
    manifest_without_entries = Manifest(
        manifest.root, manifest.subroots, manifest.entries.limit(0)
    )
    assert find_changed_records(manifest, manifest_without_entries).isEmpty()


def test_diff_from_empty_manifest_reports_all_records_as_added(spark, folder, tmp_path):
    empty_manifest = publish_manifest(create_df(spark, SCHEMA, []), str(tmp_path))
    manifest, _ = read_manifest(spark, folder)
    assert empty_manifest.root is None
    assert_rows(
        find_changed_records(empty_manifest, manifest),
        compute_expected_changes([], PUBLISHED),
    )


def test_publish_does_not_overwrite_existing_manifest(spark, folder):
    with pytest.raises(FileExistsError):
        publish_manifest(create_df(spark, SCHEMA, DELIVERED), folder)


def test_cli_audits_dataset_against_published_manifest(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    for query, docs in {
        "published_manifest": [(1, "a")],
        "changed_documents": [(2, "a")],
    }.items():
        main(
            [
                query,
                write_corpus(tmp_path_factory.mktemp("tables"), docs),
                "--output",
                output_dir,
            ]
        )
    assert_rows(
        spark.read.parquet(f"{output_dir}/result"),
        [(1, "removed", 1, 0), (2, "added", 0, 1)],
    )
