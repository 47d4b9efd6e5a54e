"""Sampling error estimates for key-level (cluster) samples.

Rows with the same key are correlated and sampled together, so formulas that assume independent rows
underestimate the error. All estimators in this module treat the key as the sampling unit.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import with_scalars
from starsift.functions.hashing import explode_slots
from starsift.operators.moments import compute_mean_std, build_moment_aggregates
from starsift.operators.sampling import Design, sample_by_key_hash
from starsift.sources.scratch import materialize

Z_95 = 1.96
NUM_RESAMPLES = 1000
# A Poisson(1) count exceeds this with probability below 1e-10.
_MAX_POISSON_COUNT = 12


def compute_bucket_estimates(
    df: DataFrame, design: Design, value_col: str = "amount"
) -> DataFrame:
    """Compute the sample estimates for each hash bucket, including empty buckets.

    Columns: ``bucket, n_keys, n_rows, mean, std`` and ``mean_error`` (bucket minus overall mean).
    """
    bucketed = df.filter(F.col(design.key).isNotNull()).withColumn(
        "bucket", design.bucket_of_row().cast("int")
    )
    bucket_stats = compute_mean_std(
        bucketed, value_col, ["bucket"], F.count_distinct(design.key).alias("n_keys")
    )
    buckets = df.sparkSession.range(0, design.n_buckets, 1, 1).selectExpr(
        "int(id) AS bucket"
    )
    global_window = Window.partitionBy()
    overall_mean = F.try_divide(
        F.expr("sum(n_rows * mean)").over(global_window),
        F.sum("n_rows").over(global_window),
    )
    return (
        buckets.join(bucket_stats, "bucket", "left")
        .fillna(0, ["n_keys", "n_rows"])
        .withColumn("mean_error", F.col("mean") - overall_mean)
    )


def compute_panel_stats(
    df: DataFrame, design: Design, period_col: str, value_col: str = "amount"
) -> DataFrame:
    """Compute per-period statistics for a fixed hash sample, scaling its sum to an ``estimated_total``."""
    return compute_mean_std(
        sample_by_key_hash(df, design).filter(F.col(period_col).isNotNull()),
        value_col,
        [period_col],
        F.count_distinct(design.key).alias("n_keys"),
        (F.sum(value_col) * design.n_buckets).alias("estimated_total"),
    )


def estimate_mean_confidence_interval(
    df: DataFrame, design: Design, value_col: str = "amount", z: float = Z_95
) -> DataFrame:
    """Estimate the mean and confidence interval from a hash sample with the cluster ratio estimator.

    Columns: ``n_keys, n_rows, mean, std_error, low, high``; the last three need at least two keys.
    """
    key_stats = (
        sample_by_key_hash(df, design)
        .groupBy(design.key)
        .agg(F.count(value_col).alias("n"), F.sum(value_col).alias("total"))
    )
    overall_stats = key_stats.selectExpr("try_divide(sum(total), sum(n)) AS mean")
    summary = with_scalars(key_stats, overall_stats).selectExpr(
        "count(*) AS n_keys",
        "coalesce(sum(n), 0) AS n_rows",
        "max(mean) AS mean",
        "sum(pow(total - n * mean, 2)) AS squares",
    )
    finite_pop_correction = 1 - 1 / design.n_buckets
    std_error = f"try_divide(sqrt({finite_pop_correction}D * try_divide(n_keys, n_keys - 1) * squares), n_rows)"
    return summary.selectExpr(
        "n_keys", "n_rows", "mean", f"{std_error} AS std_error"
    ).selectExpr(
        "*", f"mean - {z}D * std_error AS low", f"mean + {z}D * std_error AS high"
    )


def estimate_bootstrap_error(
    df: DataFrame,
    design: Design,
    value_col: str = "amount",
    n_resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Return the hash sample's ``n_keys, mean, std`` and the standard errors ``mean_se, std_se``.

    Uses the Poisson bootstrap: each key gets a Poisson(1) weight in each resample, which requires
    no coordination between tasks. Each task partially aggregates its keys into one row per resample.
    """
    key_stats = materialize(
        sample_by_key_hash(df, design)
        .filter(F.col(value_col).isNotNull())
        .groupBy(F.col(design.key).alias("key"))
        .agg(*build_moment_aggregates(value_col))
    )
    overall_stats = key_stats.selectExpr(
        "count(*) AS n_keys",
        "IF(min(low) = max(high), min(low), sum(n_rows * mean) / sum(n_rows)) AS centre",
    )
    centred = with_scalars(key_stats, overall_stats).selectExpr(
        f"xxhash64(key, {design.seed:d}) AS key_seed",
        "n_rows",
        "n_rows * (mean - centre) AS shift",
        "m2 + n_rows * pow(mean - centre, 2) AS squares",
    )
    # Resample 0 gives every key a weight of 1, reproducing the original sample.
    estimates = (
        centred.withColumn("resample", explode_slots(n_resamples + 1))
        .withColumn(
            "chance", F.expr("shiftrightunsigned(xxhash64(key_seed, resample), 11)")
        )
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(_uniform_to_poisson("chance")),
        )
        .groupBy("resample")
        .agg(
            F.expr("try_divide(sum(times * shift), sum(times * n_rows)) AS shift"),
            F.expr("try_divide(sum(times * squares), sum(times * n_rows)) AS squares"),
        )
        .filter("shift IS NOT NULL")
        .selectExpr(
            "resample", "shift", "sqrt(greatest(squares - shift * shift, 0)) AS spread"
        )
    )
    std_errors = estimates.selectExpr(
        "max(spread) FILTER (WHERE resample = 0) AS std",
        "stddev_samp(shift) FILTER (WHERE resample > 0) AS mean_se",
        "stddev_samp(spread) FILTER (WHERE resample > 0) AS std_se",
    )
    return with_scalars(std_errors, overall_stats).selectExpr(
        "n_keys",
        "centre AS mean",
        "std",
        "IF(n_keys > 1, mean_se, NULL) AS mean_se",
        "IF(n_keys > 1, std_se, NULL) AS std_se",
    )


def _uniform_to_poisson(uniform_col: str) -> Column:
    """Convert a column of uniform 53-bit integers to Poisson(1) counts using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_COUNT)
    )
    when_clauses = (
        f"WHEN {uniform_col} < {int(p * 2**53)} THEN {k}" for k, p in enumerate(cdf)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE {_MAX_POISSON_COUNT} END")
