"""Salted and broadcast joins for data with skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.sources.scratch import (
    is_broadcastable,
    materialize,
    drop_scratch_tables,
    materialize_unless_broadcastable,
)

ROWS_PER_SLICE_SETTING = "spark.starsift.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
SALT_COLUMN = "_slice"

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 65_536
MAX_BROADCAST_ROWS = 250_000


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target row count per slice. Keys with more rows are considered hot."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, None) or DEFAULT_ROWS_PER_SLICE)


@dataclass(frozen=True)
class KeySplit:
    """Salting plan that splits hot values of ``key`` into slices that can be joined in parallel.

    A row's salt is a hash of its key and ``spread_by`` columns. The other side of the join is
    replicated once per slice, but only for hot keys. ``hot`` holds those keys and their slice
    counts; if it is None, joins are not salted.
    """

    key: str
    spread_by: Sequence[str] = ()
    hot: DataFrame | None = None

    @classmethod
    def measure(
        cls, key_counts: DataFrame, key: str, spread_by: Sequence[str], size: str = "n"
    ) -> "KeySplit":
        """Detect hot keys from a materialized table of row counts per key."""
        rows_per_slice = get_rows_per_slice(key_counts.sparkSession)
        hot_keys = key_counts.filter(F.col(size) > rows_per_slice)
        if hot_keys.isEmpty():
            return cls(key, spread_by)
        n_slices = F.least(F.ceil(F.col(size) / rows_per_slice), F.lit(MAX_SLICES))
        top_keys = hot_keys.orderBy(F.desc(size), key).limit(MAX_HOT_KEYS)
        return cls(
            key,
            spread_by,
            F.broadcast(top_keys.select(key, n_slices.alias("_n_slices"))),
        )

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one slice of its key."""
        if self.hot is None:
            return rows.withColumn(SALT_COLUMN, F.lit(0))
        return self._with_slice(rows, hash_slot(_n_slices(), self.key, *self.spread_by))

    def replicate(self, other: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.hot is None:
            return other.withColumn(SALT_COLUMN, F.lit(0))
        return self._with_slice(other, explode_slots(_n_slices()))

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join skewed ``rows`` to ``other`` on the key: inner, left, left_semi or left_anti."""
        if self.hot is None:
            return rows.join(other, self.key, how)
        return (
            self.salt(rows)
            .join(self.replicate(other), [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def cluster(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Salt, repartition and sort rows by key. Cache the result to avoid reshuffling in joins."""
        columns = [self.key] if self.hot is None else [self.key, SALT_COLUMN]
        return (
            self.salt(rows)
            .repartition(n_partitions, *columns)
            .sortWithinPartitions(*columns)
        )

    def join_clustered(self, clustered: DataFrame, other: DataFrame) -> DataFrame:
        """Inner join the already salted output of ``cluster`` to ``other``."""
        return clustered.join(self.replicate(other), [self.key, SALT_COLUMN]).drop(
            SALT_COLUMN
        )

    def _with_slice(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(self.hot, self.key, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_n_slices")
        )


def _n_slices() -> Column:
    return F.expr("coalesce(_n_slices, 1)")


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join by broadcasting ``other`` if it is small, otherwise by detecting and salting hot keys.

    Keys are counted in ``rows``, or in ``counted`` if given as a cheaper source of the same keys.
    """
    if is_broadcastable(other):
        return rows.join(F.broadcast(other), key, how)
    key_counts = (counted or rows).groupBy(key).agg(F.count("*").alias("_size"))
    hot_keys = materialize(
        key_counts.filter(F.col("_size") > get_rows_per_slice(rows.sparkSession))
    )
    split = KeySplit.measure(hot_keys, key, spread_by, "_size")
    if split.hot is None:
        drop_scratch_tables(hot_keys)
    return split.join(rows, other, how)


def with_key_stats(
    rows: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Add per-key aggregates to each row, dropping null keys and keys with under ``min_rows`` rows.

    Uses a join because a window function would send all rows of a hot key to a single task.
    """
    grouped = rows.filter(F.col(key).isNotNull()).groupBy(key)
    stats = grouped.agg(F.count("*").alias("_size"), *aggregates).filter(
        f"_size >= {min_rows:d}"
    )
    stats = materialize_unless_broadcastable(stats)
    how = "inner" if aggregates else "left_semi"
    if is_broadcastable(stats):
        # A broadcast join does not shuffle the rows, so hot keys need no salting.
        return rows.join(F.broadcast(stats.drop("_size")), key, how)
    return KeySplit.measure(stats, key, spread_by, "_size").join(
        rows, stats.drop("_size"), how
    )


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows
