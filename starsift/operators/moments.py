"""Counts, means and standard deviations as partial aggregates that can be stored and merged.

Moments consist of five columns: count, mean, sum of squared deviations from the mean, minimum and
maximum. Unlike a raw sum of squares, they are numerically stable when the mean is much larger than
the standard deviation. The minimum and maximum provide an exact check for constant values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOMENTS_SCHEMA = "n_rows bigint, mean double, m2 double, low double, high double"


def build_moment_aggregates(value_col: str) -> list[Column]:
    """Build aggregate expressions for the moments of a column's non-null values."""
    return [
        F.expr(f"count(`{value_col}`) AS n_rows"),
        F.expr(f"avg(`{value_col}`) AS mean"),
        F.expr(f"var_pop(`{value_col}`) * count(`{value_col}`) AS m2"),
        F.expr(f"min(`{value_col}`) AS low"),
        F.expr(f"max(`{value_col}`) AS high"),
    ]


def merge_moments(
    partials: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial moments by group. All partials for a group are shuffled to one task."""
    window = Window.partitionBy(*group_by)
    pooled_mean = F.try_divide(
        F.expr("sum(n_rows * mean)").over(window), F.sum("n_rows").over(window)
    )
    return (
        partials.withColumn("_pooled", pooled_mean)
        .groupBy(*group_by)
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.expr("max(_pooled) AS mean"),
            F.expr("sum(m2 + n_rows * pow(mean - _pooled, 2)) AS m2"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            *aggregates,
        )
    )


def finalize_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to ``n_rows``, ``mean`` and population ``std``.

    ``mean`` and ``std`` are null when ``n_rows`` is 0.
    """
    return moments.selectExpr(
        "* EXCEPT (mean, m2, low, high)",
        "double(IF(low = high, low, mean)) AS mean",
        "IF(low = high, 0D, sqrt(try_divide(m2, n_rows))) AS std",
    )


def compute_mean_std(
    df: DataFrame, value_col: str, group_by: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Compute extra ``aggregates``, then ``n_rows``, ``mean`` and population ``std``, per group."""
    return finalize_moments(
        df.groupBy(*group_by).agg(*aggregates, *build_moment_aggregates(value_col))
    )
