import random
from collections import Counter

import pytest

from starsift.operators.sketches import (
    approx_set_difference,
    approx_top_tokens,
    build_hll_sketches,
    estimate_distinct,
)
from starsift.plans import collections, collections_sql, samples, words, words_sql
from starsift.session import configured
from starsift.sources.tables import SCHEMAS
from tests.support import create_df, collect_sorted_rows, run_sql


def test_merged_sketches_count_shared_keys_once(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS month", "string(id % 300000) AS key"
    )
    sketches_df = build_hll_sketches(df, "key", ["month"])
    assert max(len(row.sketch) for row in sketches_df.collect()) < 70_000
    assert collect_sorted_rows(estimate_distinct(sketches_df)) == [
        (600_000, pytest.approx(300_000, rel=0.03))
    ]


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    df = create_df(spark, "key string", [("",), ("",), (None,)])
    assert collect_sorted_rows(
        estimate_distinct(build_hll_sketches(df, "key", []))
    ) == [(2, 1)]


def test_monthly_distinct_user_estimates_are_within_tolerance(spark, odd_dir):
    exact_sql = """
        SELECT coalesce(strftime(booked_at, '%Y-%m'), 'all'), count(*), count(DISTINCT user_id)
        FROM withdrawals WHERE user_id IS NOT NULL AND booked_at IS NOT NULL
        GROUP BY ROLLUP (strftime(booked_at, '%Y-%m'))
    """
    assert collect_sorted_rows(samples.approx_distinct_users(spark, odd_dir)) == [
        (period, n_rows, pytest.approx(n_users, rel=0.03, abs=2))
        for period, n_rows, n_users in collect_sorted_rows(run_sql(exact_sql, odd_dir))
    ]


def assert_top_tokens(actual, exact_counts, expected_size, max_error):
    actual = dict(collect_sorted_rows(actual))
    assert len(actual) == expected_size
    assert all(
        exact_counts[token] - max_error <= n <= exact_counts[token]
        for token, n in actual.items()
    )
    max_omitted_count = max(
        n for token, n in exact_counts.items() if token not in actual
    )
    assert max_omitted_count <= min(exact_counts[token] for token in actual) + max_error


@pytest.mark.parametrize("skew", [0.0, 1.1])
def test_token_counts_stay_within_error_bound_when_sketch_is_full(spark, skew):
    rng = random.Random(4)
    weights = [rank**-skew for rank in range(1, 3001)]
    texts = [
        " ".join(f"t{n}" for n in rng.choices(range(3000), weights, k=50))
        for _ in range(400)
    ]
    documents_df = create_df(
        spark, "text string", [(text,) for text in [*texts, None, ""]]
    ).coalesce(2)
    exact_counts = Counter(" ".join(texts).split())
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        assert_top_tokens(
            approx_top_tokens(documents_df, size=20, counters=200),
            exact_counts,
            20,
            100,
        )


def test_approx_vocabulary_stays_within_error_bound_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact_counts = dict(collect_sorted_rows(run_sql(words_sql.TOKEN_COUNTS, data_dir)))
    max_error = sum(exact_counts.values()) / 100_000
    assert_top_tokens(
        words.approx_top_vocabulary(spark, data_dir), exact_counts, 1000, max_error
    )


def assert_high_recall(actual, expected):
    actual = [element for (element,) in collect_sorted_rows(actual)]
    assert len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    assert len(actual) >= len(expected) - max(5, 0.01 * len(expected))


@pytest.mark.parametrize("max_broadcast_blocks", [0, 10**6])
def test_bloom_difference_has_high_recall_and_perfect_precision(
    spark, max_broadcast_blocks
):
    rows = [("R", list(range(-20_000, 10_000)))] * 2 + [
        ("S", list(range(1, 50_000))),
        (None, [0]),
    ]
    sets_df = create_df(spark, SCHEMAS["labelled_sets"], rows)
    assert_high_recall(
        approx_set_difference(sets_df, "R", max_broadcast_blocks), range(-20_000, 1)
    )


def test_bloom_difference_handles_edge_case_sets(spark, odd_dir):
    expected = run_sql(collections_sql.SET_DIFFERENCE, odd_dir)["element"].to_pylist()
    assert_high_recall(collections.approx_set_difference(spark, odd_dir), expected)
