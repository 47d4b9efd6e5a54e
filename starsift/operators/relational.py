"""Generic key-based DataFrame operations."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from starsift.functions.columns import ColumnOrName
from starsift.functions.hashing import key_hash
from starsift.operators.skew import join_skewed, with_key_stats
from starsift.sources.scratch import materialize, materialize_unless_broadcastable


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, using a left semi join.

    The key set's size is checked first. It is broadcast if small; otherwise hot keys are salted.
    """
    distinct_keys = materialize_unless_broadcastable(get_distinct_keys(keys_df, key))
    hashable_cols = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    valid_df = df.filter(F.col(key).isNotNull())
    return join_skewed(valid_df, distinct_keys, key, hashable_cols, "left_semi").select(
        *df.columns
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls sort lowest).

    Ties are broken by the remaining columns. Partial aggregation means each task shuffles one row
    per key, regardless of the number of duplicates.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank``.

    For k up to 1000, Spark limits each group to k rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Rows are range-sorted and materialized. Each row's index within its partition is then offset by
    the row count of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() % shiftleft(1L, 33) AS _row",
        )
    )
    offset = F.sum("count").over(Window.orderBy("_part")) - F.col("count") + 1
    partition_offsets = (
        sorted_df.groupBy("_part").count().select("_part", offset.alias("_start"))
    )
    row_number = (F.col("_start") + F.col("_row")).alias(output_col)
    return sorted_df.join(F.broadcast(partition_offsets), "_part").select(
        *df.columns, row_number
    )


def group_by_salted_key(
    df: DataFrame, key: str, salt_col: str, rows_per_part: int | None
) -> GroupedData:
    """Group by key and a ``part`` salt that limits groups to about ``rows_per_part`` rows.

    Intended for aggregations that collect a group into one row. If ``rows_per_part`` is None, keys
    are not salted.
    """
    if rows_per_part is None:
        return df.groupBy(key)
    n_parts = F.ceil(F.count("*") / rows_per_part).alias("_n_parts")
    with_part_counts = with_key_stats(
        materialize(df), key, n_parts, spread_by=[salt_col]
    )
    return with_part_counts.groupBy(
        key, (key_hash(salt_col) % F.col("_n_parts")).cast("int").alias("part")
    )


def sum_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``n_rows`` and ``totals`` per key, summing a numeric column or an array element-wise.

    Rows with a null key or value are skipped, and null array elements count as 0. If lengths
    differ, the totals are truncated to the key's shortest array. Integers are summed as decimals,
    so a total that fits in 64 bits is exact even if partial sums would overflow.
    """
    value_type = df.schema[value_col].dataType
    valid_df = df.filter(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    if not isinstance(value_type, ArrayType):
        sums = sum_by_key(
            valid_df.withColumn(value_col, F.array(value_col)), key, value_col
        )
        return sums.withColumn("totals", F.get("totals", 0))

    is_integral = isinstance(value_type.elementType, IntegralType)
    term_type, total_type = (
        ("decimal(28, 0)", "bigint") if is_integral else ("double", "double")
    )
    # Prepending a null gives every row a position 0, so the count there is the key's row count.
    totals_sql = "filter(_sums, sum -> sum._at > 0 AND sum._n = _sums[0]._n)._total"
    return (
        valid_df.select(
            key, F.posexplode(F.array_prepend(value_col, None)).alias("_at", "_value")
        )
        .groupBy(key, "_at")
        .agg(
            F.expr("count(*) AS _n"),
            F.expr(f"sum(CAST(coalesce(_value, 0) AS {term_type})) AS _total"),
        )
        .groupBy(key)
        .agg(F.expr("sort_array(collect_list(struct(_at, _n, _total))) AS _sums"))
        .select(
            key,
            F.expr("_sums[0]._n AS n_rows"),
            F.expr(f"CAST({totals_sql} AS array<{total_type}>) AS totals"),
        )
    )
