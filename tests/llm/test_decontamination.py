import pytest
from pyspark.sql import functions as F

from starsift.llm import decontamination
from starsift.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from starsift.llm.frames import BROADCAST_BYTES_SETTING
from starsift.session import configured
from starsift.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_BENCHMARK, EDGE_CASE_DOCUMENTS, documents
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark):
    result_df = find_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS),
        create_df(spark, ITEMS_SCHEMA, EDGE_CASE_BENCHMARK),
    )
    expected = [
        row[:4]
        for row in brute_force.contamination(EDGE_CASE_DOCUMENTS, EDGE_CASE_BENCHMARK)
    ]
    assert any(n_hit for _, _, n_hit, _ in expected)
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", F.size("item_ids")), expected
    )


def test_low_broadcast_limit_does_not_change_results(spark, as_if_large):
    with configured(spark, {BROADCAST_BYTES_SETTING: 40}):
        assert_matches_brute_force(spark)


def test_scans_documents_once_regardless_of_benchmark_size(spark):
    docs = materialize(documents(spark, EDGE_CASE_DOCUMENTS))
    with configured(spark, {BROADCAST_BYTES_SETTING: 100}), recorded_plans() as plans:
        result_df = find_contamination(
            docs, create_df(spark, ITEMS_SCHEMA, EDGE_CASE_BENCHMARK)
        )
    assert (
        "".join([*plans, get_physical_plan(result_df)]).count(
            "struct<doc_id:bigint,text:string>"
        )
        == 1
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def constant_hashes(words):
        return F.transform(words, lambda _: F.lit(0))

    monkeypatch.setattr(decontamination, "_word_hashes", constant_hashes)
    assert_matches_brute_force(spark)


@pytest.fixture
def benchmark_items(spark):
    return create_df(spark, ITEMS_SCHEMA, [(1, "One two, three four"), (2, "sixty")])


def test_drops_documents_with_at_least_five_percent_overlap(spark, benchmark_items):
    docs = documents(
        spark, ["sixty" + " x" * 19, "sixty" + " x" * 20, "sixtyone", None]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_items).select("doc_id")
    ) == [(1,), (2,), (3,)]


def test_removes_overlapping_passages_as_one_span(spark, benchmark_items):
    texts = [
        "“É” ONE two three-four! stays, Sixty",
        " (one two three) ",
        "one two",
        "",
        None,
    ]
    expected = ["“É” stays, ", " (", "one two", "", None]
    result_df = remove_benchmark_passages(
        documents(spark, texts), benchmark_items, window=3
    )
    assert collect_sorted_rows(result_df) == list(enumerate(expected))
