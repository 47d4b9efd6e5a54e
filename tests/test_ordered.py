"""Compare window measures over groups split across partitions with Spark's native windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.operators.ordered import (
    following,
    group_sum,
    previous,
    with_window_measures,
    sum_before,
)
from starsift.session import configured
from tests.support import NO_COALESCE_SETTINGS, assert_same_rows, collect_sorted_rows


def create_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 50) END AS key",
        "IF(id < 3, NULL, id * 7919 % 10007) AS time",
        "IF(id % 5 = 0, NULL, id % 11 - 4) AS value",
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_window_measures_match_native_window_functions(spark, n_rows):
    df = create_skewed_df(spark, n_rows)
    window = Window.partitionBy("key").orderBy("time")
    measures = {
        fn.__name__: fn("value") for fn in (sum_before, group_sum, previous, following)
    }
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "sum_before": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "group_sum": F.sum("value").over(Window.partitionBy("key")),
        "previous": F.lag("value").over(window),
        "following": F.lead("value").over(window),
    }
    with configured(spark, NO_COALESCE_SETTINGS):
        windowed_df = with_window_measures(df, ["key"], ["time"], **measures)
        assert_same_rows(windowed_df, df.withColumns(expected_columns))


def test_hot_key_is_split_across_partitions(spark):
    with configured(spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": 32}):
        windowed_df = with_window_measures(
            create_skewed_df(spark, 9000), ["key"], ["time"], n=sum_before(F.lit(1))
        )
        partition_stats = collect_sorted_rows(
            windowed_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"))
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1500
    assert max(max_index for _, _, max_index in partition_stats) == 2999
