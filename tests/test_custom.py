import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starsift.operators.custom import flat_map_rows, map_then_reduce, reduce_groups
from starsift.operators.text import word_count
from starsift.session import configured
from starsift.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_flat_map_handles_empty_and_multi_batch_output(spark):
    sizes_df = create_df(
        spark, "key string, n bigint", [("none", 0), ("many", 25_000), (None, 1)]
    )
    schema = "k string, v array<int>"
    mapped_df = flat_map_rows(
        sizes_df, lambda key, n: ((key, [i]) for i in range(n)), schema
    )
    assert dict(collect_sorted_rows(mapped_df.groupBy("k").count())) == {
        "many": 25_000,
        None: 1,
    }


def test_flat_map_raises_on_column_count_mismatch(spark):
    with pytest.raises(PythonException):
        flat_map_rows(spark.range(1), lambda n: [(n, n)], "n bigint").collect()


@pytest.mark.parametrize("combined", [False, True])
def test_map_reduce_word_count_matches_builtin(spark, odd_dir, combined):
    passages = read_table(spark, odd_dir, "passages")
    word_counts = map_then_reduce(
        passages,
        lambda doc_id, text: [(word, 1) for word in (text or "").lower().split()],
        "word string, one bigint",
        lambda word, counts: (word, sum(counts)),
        "word string, n bigint",
        combine=(lambda word, counts: sum(counts)) if combined else None,
    )
    assert_same_rows(word_counts, word_count(passages))


def test_combiner_bounds_reducer_input_for_hot_key(spark):
    df = spark.range(5000).selectExpr("'hot' AS key", "id")
    totals = reduce_groups(
        df,
        "key",
        "id",
        lambda key, partial_sums: (sum(partial_sums), len(partial_sums) <= 256),
        "total bigint, bounded boolean",
        combine=lambda key, values: sum(values),
    )
    assert collect_sorted_rows(totals) == [(sum(range(5000)), True)]


def test_groups_are_complete_and_sorted_across_batches(spark):
    keys = [1.0, None, math.nan]
    rows = [(key, value) for key in keys for value in (3, None, 1, 3, 2, 0, 4)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        groups = reduce_groups(
            create_df(spark, "key double, value bigint", rows),
            "key",
            "value",
            lambda key, values: (key, len(values), list(values)),
            "key double, n bigint, seen array<bigint>",
        )
        assert_rows(groups, [(key, 7, [None, 0, 1, 2, 3, 3, 4]) for key in keys])


def test_reduce_drops_only_none_results_and_does_not_leak_unread_values(spark):
    def get_first_value(key, values):
        return None if key == 1 else (next(iter(values)),)

    df = spark.range(40).selectExpr("id % 4 AS key", "id")
    first_values = reduce_groups(df, "key", "id", get_first_value, "n bigint")
    assert collect_sorted_rows(first_values) == [(0,), (2,), (3,)]


def test_iterating_values_twice_raises(spark):
    df = spark.range(2).selectExpr("0 AS key", "id")
    spans = reduce_groups(
        df, "key", "id", lambda _, v: (max(v) - min(v),), "span bigint"
    )
    with pytest.raises(PythonException, match="already read"):
        spans.collect()


def test_mapper_must_emit_key_value_pairs(spark):
    with pytest.raises(ValueError, match="key and a value"):
        map_then_reduce(spark.range(1), list, "key bigint", list, "key bigint")


def test_hot_key_is_streamed_without_buffering(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    schema = "key bigint, n bigint, total bigint"
    totals = reduce_groups(
        skewed_df, "key", "id", lambda key, v: (key, len(v), sum(v)), schema
    )
    assert "Window" not in get_physical_plan(totals)
    assert_rows(
        totals,
        collect_sorted_rows(skewed_df.groupBy("key").agg(F.count("*"), F.sum("id"))),
    )
