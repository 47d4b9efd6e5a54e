import pytest
from pyspark.sql import functions as F

from starsift.llm.merkle import (
    FIELDS,
    build_manifest,
    leaf_hash,
    proof_digest,
    verify_entries,
)
from starsift.session import configured
from tests.llm import brute_force
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_rows,
    create_df,
    recorded_plans,
    collect_sorted_rows,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
GROUP_SIZES = {None: 2, "": 1, "de": 9, "en": 70, "é": 16, "￿": 1, "😀": 17}
RECORDS = [
    *(
        (i * 37 % 101 - 50, "web", lang, i, f"text {i} é")
        for lang, size in GROUP_SIZES.items()
        for i in range(size)
    ),
    *[(7, "web", "en", 3, "tie")] * 3,
    (7, "", "en", 3, ""),
    (None, None, "en", None, None),
    (None, "-", "en", 0, prose(1, 200_000)),
]


def expected_entries(records, fanout):
    for record, *digests, proof in brute_force.manifest(records, fanout):
        yield record[0], *digests, [
            {"before": left, "after": right} for left, right in proof
        ]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(create_df(spark, SCHEMA, RECORDS), keep=FIELDS)


@pytest.mark.parametrize(("fanout", "page_nodes"), [(2, 8), (3, 9), (16, 256)])
def test_entries_match_brute_force(spark, as_if_large, fanout, page_nodes):
    docs = with_conflicting_columns(create_df(spark, SCHEMA, RECORDS)).withColumn(
        "node", F.lit("mine")
    )
    with configured(spark, NO_COALESCE_SETTINGS):
        result = build_manifest(docs, fanout=fanout, page_nodes=page_nodes)
        assert_rows(result.entries, list(expected_entries(RECORDS, fanout)))


def test_subroots_contain_size_and_hash_per_group(manifest):
    entries = list(brute_force.manifest(RECORDS))
    subroots = {record[2]: subroot for record, _, subroot, *_ in entries}
    sizes = GROUP_SIZES | {"en": 76}
    assert_rows(
        manifest.subroots, [(lang, sizes[lang], subroots[lang]) for lang in sizes]
    )
    assert manifest.root == entries[0][3]


def test_only_unmodified_records_pass_verification(manifest):
    tampered_source = F.when(
        F.col("doc_id") == 7, F.concat("source", F.lit(" "))
    ).otherwise(F.col("source"))
    entries = manifest.entries.withColumns(
        {"source": tampered_source, "verified": F.lit("mine")}
    )
    result_df = verify_entries(entries, manifest.root, leaf_hash(*FIELDS))
    assert_rows(
        result_df.select("doc_id", "verified"), [(r[0], r[0] != 7) for r in RECORDS]
    )


def test_verification_fails_for_wrong_root_or_null_leaf(manifest):
    entries = manifest.entries.limit(1).cache()
    null_leaf = F.lit(None).cast("string")
    for root, leaf in (("0" * 64, "leaf"), (None, "leaf"), (manifest.root, null_leaf)):
        assert collect_sorted_rows(
            verify_entries(entries, root, leaf).select("verified")
        ) == [(False,)]


def test_single_record_root_equals_leaf_hash(spark):
    docs = create_df(spark, SCHEMA, RECORDS[:1]).withColumn("ROOT", F.lit("mine"))
    entries = build_manifest(docs, keep=["ROOT"]).entries
    leaf = brute_force.leaf(RECORDS[0])
    result_df = entries.withColumn("proof", proof_digest("proof"))
    assert collect_sorted_rows(result_df) == [
        (leaf, leaf, leaf, brute_force.sha256(""))
    ]


def test_empty_table_has_no_root(spark):
    result = build_manifest(create_df(spark, SCHEMA, []))
    assert (result.root, result.subroots.count(), result.entries.count()) == (
        None,
        0,
        0,
    )


def test_tree_levels_within_page_share_one_shuffle(spark):
    with recorded_plans() as write_plans:
        build_manifest(create_df(spark, SCHEMA, RECORDS))
    assert [plan.count("Exchange") for plan in write_plans if "slot_0" in plan] == [
        1,
        1,
    ]


def test_rejects_fanout_of_one(spark):
    with pytest.raises(ValueError, match="fanout"):
        build_manifest(create_df(spark, SCHEMA, []), fanout=1)
