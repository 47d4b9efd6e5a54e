"""Test physical plan properties that affect performance at scale but do not change results."""

import pytest

from starsift.operators.sampling import Design, sample_by_key_hash
from starsift.operators.skew import KeySplit
from starsift.operators.vocabulary import usable_reviews
from starsift.plans import collections, neighbors, samples, words
from starsift.session import configured
from starsift.sources.quarantine import get_valid_rows
from starsift.sources.reviews import parse_reviews
from starsift.sources.tables import read_table
from starsift.sources.transactions import parse_transactions
from tests.support import LARGE_INPUT_SETTINGS, get_physical_plan, recorded_plans


@pytest.mark.parametrize(
    "plan",
    [
        words.word_association_report,
        words.word_effects_by_year,
        neighbors.predict_ratings,
        samples.exact_sample_stats,
        samples.hash_sample_stats,
        collections.set_overlaps,
    ],
    ids=lambda plan: plan.__name__,
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, odd_dir, plan):
    with recorded_plans() as captured_plans:
        plan_text = "".join([get_physical_plan(plan(spark, odd_dir)), *captured_plans])
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InArrow"):
        assert operator not in plan_text


@pytest.mark.parametrize(
    ("plan", "n_scans"),
    [
        (words.word_associations, 1),
        (words.word_associations_controlled, 1),
        (words.word_associations_by_item, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_ratings_and_words_are_aggregated_in_same_scan(spark, odd_dir, plan, n_scans):
    assert get_physical_plan(plan(spark, odd_dir)).count("FileScan") == n_scans


def test_filters_do_not_duplicate_parse_expressions(spark, odd_dir):
    reviews_df = get_valid_rows(
        parse_reviews(read_table(spark, odd_dir, "review_lines"))
    )
    assert get_physical_plan(usable_reviews(reviews_df)).count("from_json") == 2

    transactions_df = get_valid_rows(
        parse_transactions(read_table(spark, odd_dir, "withdrawal_lines"))
    )
    plan = get_physical_plan(sample_by_key_hash(transactions_df, Design("user_id")))
    assert (plan.count("split("), plan.count("md5("), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


def test_neighbor_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "50, Partial" in get_physical_plan(
        neighbors.target_neighbors(spark, odd_dir)
    )


@pytest.mark.parametrize("rows_per_key", [2, 50])
def test_clustered_join_avoids_extra_shuffle(spark, rows_per_key):
    with configured(spark, LARGE_INPUT_SETTINGS):
        df = spark.range(200).selectExpr(f"id DIV {rows_per_key} AS key", "id")
        key_split = KeySplit.measure(df.groupBy("key").count(), "key", ["id"], "count")
        clustered_df = key_split.cluster(df, 3).persist()
        clustered_df.count()
        joined_df = key_split.join_clustered(clustered_df, spark.range(200).toDF("key"))
        assert len(joined_df.collect()) == 200
        clustered_df.unpersist()
    assert (
        "Exchange" not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
    )
