"""Key-based sampling: all rows with the same key are included or excluded together.

The hash sampler filters each row independently, so it needs one pass and supports streaming, but
the fraction of keys it selects is approximate. The exact sampler selects exactly the requested
fraction, which requires computing the distinct keys first. Both are deterministic for a given seed
and exclude null keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED, KEY_HASH_BITS, key_hash
from starsift.functions.numeric import is_finite
from starsift.operators.moments import (
    finalize_moments,
    compute_mean_std,
    build_moment_aggregates,
    merge_moments,
)
from starsift.operators.relational import get_distinct_keys
from starsift.sources.scratch import materialize

DEFAULT_FRACTION = 0.01
# Target number of keys per hash range in the exact sampler, which uses at most 2**18 ranges.
RANGE_KEYS = 1024
_MAX_RANGE_BITS = 18
_DESIGN_COLUMNS = ("key", "fraction")
# A subset of rows, defined as (label columns, filter predicate).
_Subset = tuple[list[Column], Column]


@dataclass(frozen=True)
class Design:
    """The key column, fraction and seed of a sample. Only the hash sampler uses ``bucket``."""

    key: str
    fraction: float = DEFAULT_FRACTION
    seed: int = DEFAULT_SEED
    bucket: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1:
            raise ValueError(f"fraction must be in (0, 1], got {self.fraction}")
        if not 0 <= self.bucket < self.n_buckets:
            raise ValueError(
                f"bucket must be in [0, {self.n_buckets}), got {self.bucket}"
            )

    @property
    def n_buckets(self) -> int:
        """Number of hash buckets. One is sampled, so a fraction of 0.03 is effectively 1/33."""
        return int(round(1 / self.fraction, 6))

    def bucket_of_row(self) -> Column:
        """Return the hash bucket of each row's key."""
        return key_hash(self.key, self.seed) % self.n_buckets

    def takes_row(self) -> Column:
        """Return a predicate that is true for rows in the hash sample."""
        return self.bucket_of_row() == self.bucket


def filter_valid_rows(rows: DataFrame, key: str, value: str = "amount") -> DataFrame:
    """Return the rows with a non-null key and a finite value."""
    return rows.filter(F.col(key).isNotNull() & is_finite(value))


def sample_by_key_hash(rows: DataFrame, design: Design) -> DataFrame:
    """Return the rows in the design's hash bucket. Stateless, shuffle-free and streaming-safe."""
    return rows.filter(design.takes_row())


def compute_hash_sample_moments(
    rows: DataFrame,
    designs: Sequence[Design],
    value: str = "amount",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the moments of ``value`` for each design's hash sample in a single aggregation."""
    return _compute_subset_moments(rows, _build_hash_subsets(designs), value, by)


def hash_sample_stats(
    rows: DataFrame,
    designs: Sequence[Design],
    value: str = "amount",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute hash sample statistics for each group and design.

    Returns the grouping columns and ``key, fraction, n_buckets, n_rows, mean, std``. For streaming,
    use complete output mode; the state is one row per group.
    """
    return finalize_moments(compute_hash_sample_moments(rows, designs, value, by))


def sample_keys_exact(rows: DataFrame, design: Design) -> DataFrame:
    """Select the ``floor(n * fraction)`` keys with the smallest hashes from n distinct keys."""
    keys = get_distinct_keys(rows, design.key).select(
        F.col(design.key).alias("_value"),
        key_hash(design.key, design.seed).alias("_hash"),
    )
    sampled_keys = _sample_smallest_hashes(
        materialize(keys), [], F.array(F.lit(float(design.fraction))), bounded=True
    )
    return sampled_keys.select(F.col("_value").alias(design.key))


def filter_by_sampled_keys(
    rows: DataFrame, sampled_keys: DataFrame, design: Design
) -> DataFrame:
    """Filter ``rows`` to the keys that ``sample_keys_exact`` selected from the same input.

    The sampled keys are a prefix of the hash order, so comparing with the last one avoids a join.
    """
    sort_key = F.struct(key_hash(design.key, design.seed).alias("hash"), design.key)
    cutoff = sampled_keys.agg(F.max(sort_key)).scalar()
    return rows.filter(F.col(design.key).isNotNull() & (sort_key <= cutoff))


def exact_sample_stats(
    rows: DataFrame,
    designs: Sequence[Design],
    value: str = "amount",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact sample statistics for each group and design.

    Returns the grouping columns and ``key, fraction, n_keys, n_rows, mean, std``. The input is
    scanned once and pre-aggregated into per-key moments, so a hot key costs no more to sample than
    any other.
    """
    _validate_designs(designs)
    seeds = {design.key: design.seed for design in designs}
    if any(design.seed != seeds[design.key] for design in designs):
        raise ValueError("designs on the same key must have the same seed")

    key_structs = [
        F.struct(F.lit(key).alias("key"), F.col(key).cast("string").alias("_value"))
        for key in seeds
    ]
    hashes = _case_when_key(
        {key: key_hash("_value", seed) for key, seed in seeds.items()}
    )
    key_moments = materialize(
        rows.select(*by, F.col(value).alias("_amount"), F.inline(F.array(*key_structs)))
        .filter("_value IS NOT NULL")
        .groupBy(*by, "key", "_value")
        .agg(*build_moment_aggregates("_amount"))
        .withColumn("_hash", hashes)
    )

    fractions = _case_when_key(
        {
            key: F.lit([float(d.fraction) for d in designs if d.key == key])
            for key in seeds
        }
    )
    group_cols = [*by, *_DESIGN_COLUMNS]
    sampled_keys = _sample_smallest_hashes(
        key_moments, [*by, "key"], fractions, bounded=not by
    )
    range_moments = merge_moments(
        sampled_keys, [*group_cols, "_range"], F.count("*").alias("n_keys")
    )

    groups = (
        key_moments.select(*by).distinct()
        if by
        else rows.sparkSession.range(0, 1, 1, 1)
    )
    empty_samples = groups.select(
        *by, F.inline(F.array(*(F.struct(_build_design_labels(d)) for d in designs)))
    )
    sample_moments = merge_moments(
        range_moments.unionByName(empty_samples, allowMissingColumns=True),
        group_cols,
        F.expr("coalesce(sum(n_keys), 0) AS n_keys"),
    )
    return finalize_moments(sample_moments).select(
        *group_cols, "n_keys", "n_rows", "mean", "std"
    )


def compare_samplers(
    rows: DataFrame, designs: Sequence[Design], by: Sequence[str], value: str = "amount"
) -> DataFrame:
    """Compare both samplers' estimates with the population statistics for each group and design.

    The hash sample and population statistics are computed in the same aggregation.
    """
    population = [
        F.lit(None).alias(name) for name in (*_DESIGN_COLUMNS, "n_buckets")
    ], F.lit(True)
    hash_stats = finalize_moments(
        _compute_subset_moments(
            rows, [*_build_hash_subsets(designs), population], value, by
        )
    )
    exact_stats = exact_sample_stats(rows, designs, value, by)
    exact_labelled, hash_labelled = (
        stats.select(
            *by, *_DESIGN_COLUMNS, F.lit(name).alias("sampler"), "n_rows", "mean", "std"
        )
        for name, stats in (("exact", exact_stats), ("hash", hash_stats))
    )
    population_stats = {
        f"full_{name}": F.max(F.when(F.isnull("key"), F.col(name))).over(
            Window.partitionBy(*by)
        )
        for name in ("mean", "std")
    }
    return (
        exact_labelled.union(hash_labelled)
        .withColumns(population_stats)
        .filter("key IS NOT NULL")
    )


def _build_hash_subsets(designs: Sequence[Design]) -> list[_Subset]:
    _validate_designs(designs)
    return [
        (
            [*_build_design_labels(d), F.lit(d.n_buckets).alias("n_buckets")],
            d.takes_row(),
        )
        for d in designs
    ]


def _compute_subset_moments(
    rows: DataFrame, subsets: Sequence[_Subset], value: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and subset, with the subset's labels and moments of ``value``."""
    subset_cols = {
        f"_subset_{i}": F.when(predicate, F.col(value))
        for i, (_, predicate) in enumerate(subsets)
    }
    moment_structs = [
        F.struct(*labels, *build_moment_aggregates(name))
        for name, (labels, _) in zip(subset_cols, subsets)
    ]
    aggregated = (
        rows.withColumns(subset_cols)
        .groupBy(*by)
        .agg(F.array(*moment_structs).alias("_subsets"))
    )
    return aggregated.select(*by, F.inline("_subsets"))


def _sample_smallest_hashes(
    keys: DataFrame, by: list[str], fractions: Column, bounded: bool
) -> DataFrame:
    """For each group and fraction, select that fraction of keys with the smallest ``_hash``.

    A histogram over hash ranges gives the remaining quota at the start of each range. Only ranges
    that contribute are sorted, each independently, so no task holds the whole sample. Set
    ``bounded`` to broadcast the quotas when the number of groups, and hence the histogram, does not
    grow with the data.
    """
    range_bits = min((keys.count() // RANGE_KEYS).bit_length(), _MAX_RANGE_BITS)
    keys_with_range = keys.withColumn(
        "_range", F.shiftright("_hash", KEY_HASH_BITS - range_bits)
    )
    group_window = Window.partitionBy(*by)
    quotas = (
        keys_with_range.groupBy(*by, "_range")
        .count()
        .select(
            *by,
            "_range",
            F.sum("count").over(group_window).alias("_total"),
            (
                F.sum("count").over(group_window.orderBy("_range")) - F.col("count")
            ).alias("_before"),
        )
        .withColumn("fraction", F.explode(fractions))
        .selectExpr(
            *by, "_range", "fraction", "floor(_total * fraction) - _before AS _wanted"
        )
        .filter("_wanted > 0")
    )
    quotas = F.broadcast(quotas) if bounded else materialize(quotas)
    range_window = Window.partitionBy(*by, "fraction", "_range").orderBy(
        "_hash", "_value"
    )
    return (
        keys_with_range.join(quotas, [*by, "_range"])
        .withColumn("_place", F.row_number().over(range_window))
        .filter("_place <= _wanted")
    )


def _build_design_labels(design: Design) -> list[Column]:
    return [
        F.lit(design.key).alias("key"),
        F.lit(float(design.fraction)).alias("fraction"),
    ]


def _case_when_key(choices: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("key") == key, choice) for key, choice in choices.items())
    )


def _validate_designs(designs: Sequence[Design]) -> None:
    labels = {(design.key, design.fraction) for design in designs}
    if not designs or len(labels) != len(designs):
        raise ValueError("expected one or more designs that differ in key or fraction")
