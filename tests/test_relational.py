from collections import Counter

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starsift.operators import skew
from starsift.operators.moments import (
    finalize_moments,
    build_moment_aggregates,
    merge_moments,
)
from starsift.operators.relational import (
    sum_by_key,
    get_latest_per_key,
    with_global_row_number,
    filter_by_keys,
)
from starsift.operators.skew import SALT_COLUMN, KeySplit, with_key_stats
from starsift.session import configured
from tests.support import assert_rows, assert_same_rows, create_df, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 100 + ["warm"] * 20 + ["lone", None, None]
    return create_df(
        spark, "key string, id bigint", [(key, n) for n, key in enumerate(keys)]
    )


def test_only_hot_keys_are_salted(skewed, as_if_large):
    split = KeySplit.measure(skewed.groupBy("key").count(), "key", ["id"], "count")
    bucket_sizes = Counter(
        collect_sorted_rows(split.salt(skewed).select("key", SALT_COLUMN))
    )
    assert max(bucket_sizes.values()) < 15
    assert (bucket_sizes["lone", 0], bucket_sizes[None, 0], bucket_sizes.total()) == (
        1,
        2,
        123,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    right_df = create_df(
        spark,
        "key string, tag bigint",
        [("hot", 1), ("hot", 2), ("lone", 3), (None, 4)],
    )
    split = KeySplit.measure(skewed.groupBy("key").count(), "key", ["id"], "count")
    assert_same_rows(
        split.join(skewed, right_df, how), skewed.join(right_df, "key", how)
    )


def test_key_stats_are_added_to_all_rows_of_keys_meeting_min_rows(skewed, as_if_large):
    min_id = F.min("id").alias("first")
    result_df = with_key_stats(skewed, "key", min_id, spread_by=["id"], min_rows=2)
    assert Counter(collect_sorted_rows(result_df.drop("id"))) == {
        ("hot", 0): 100,
        ("warm", 100): 20,
    }


def test_filter_by_keys_ignores_duplicate_and_null_keys(spark, skewed):
    keys_df = create_df(
        spark, "key string", [("lone",), ("lone",), (None,), ("unknown",)]
    )
    assert collect_sorted_rows(filter_by_keys(skewed, keys_df, "key")) == [
        ("lone", 120)
    ]


def test_latest_per_key_treats_null_as_oldest_and_breaks_ties_by_other_columns(spark):
    rows = [(9, "a", None), (1, "a", -5), (2, "b", 7), (3, "b", 7), (4, "c", None)]
    df = create_df(spark, "value bigint, key string, time bigint", rows)
    assert_rows(get_latest_per_key(df, ["key"], ["time"]), [rows[1], rows[3], rows[4]])


def test_sum_by_key_sums_arrays_elementwise_up_to_shortest_length(spark):
    rows = [
        ("a", [2, 4, 1]),
        ("a", [1, None]),
        ("b", []),
        ("b", [1]),
        ("c", None),
        (None, [1]),
    ]
    sums_df = sum_by_key(
        create_df(spark, "key string, vals array<bigint>", rows), "key", "vals"
    )
    assert collect_sorted_rows(sums_df) == [("a", 2, [3, 4]), ("b", 2, [])]


def test_sum_by_key_sums_scalars(spark):
    df = create_df(
        spark, "key string, value double", [("a", 0.5), ("a", 2.0), ("a", None)]
    )
    assert collect_sorted_rows(sum_by_key(df, "key", "value")) == [("a", 2, 2.5)]


def test_sum_by_key_is_exact_or_raises_on_overflow(spark):
    rows = [("a", 2**63 - 1), ("a", 2**63 - 1), ("a", 1 - 2**63)]
    df = create_df(spark, "key string, value bigint", rows).coalesce(1)
    assert collect_sorted_rows(sum_by_key(df, "key", "value")) == [("a", 3, 2**63 - 1)]
    with pytest.raises(ArithmeticException):
        sum_by_key(df.filter("value > 0"), "key", "value").collect()


def test_merged_moments_are_numerically_stable_with_large_mean(spark):
    rows = [("spread", n % 7, 1e9 + n % 2) for n in range(98)]
    rows += [("equal", n % 7, 0.1) for n in range(50)] + [("none", 0, None)]
    df = create_df(spark, "key string, part bigint, value double", rows)
    merged_df = finalize_moments(
        merge_moments(
            df.groupBy("key", "part").agg(*build_moment_aggregates("value")), ["key"]
        )
    )
    constant_stats, null_stats, varying_stats = collect_sorted_rows(merged_df)
    assert (constant_stats, null_stats) == (
        ("equal", 50, 0.1, 0.0),
        ("none", 0, None, None),
    )
    assert varying_stats[1:] == pytest.approx((98, 1e9 + 0.5, 0.5), rel=0, abs=1e-6)


def test_rows_are_numbered_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = with_global_row_number(spark.range(500), [F.desc("id")], "place")
    assert_rows(result_df, [(n, 500 - n) for n in range(500)])
