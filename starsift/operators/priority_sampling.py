"""Key-level priority sampling, weighted by row count (Duffield, Lund and Thorup, 2007).

A key's priority is its row count divided by its hash normalised to (0, 1]. The highest-priority
keys are sampled. Their weighted sums are unbiased estimates of the population totals, with much
lower variance than uniform sampling when the key distribution is skewed.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.hashing import KEY_HASH_BITS, key_hash
from starsift.operators.sampling import Design, filter_valid_rows
from starsift.sources.scratch import materialize

# Resolution of the log-scale histogram used to find the cutoff, in bins per doubling of priority.
BINS_PER_DOUBLING = 4096


def priority_sample(
    rows: DataFrame, design: Design, value_col: str = "amount"
) -> DataFrame:
    """Sample the top ``floor(n * fraction)`` of n keys by priority; ties go to the smaller key.

    Returns the key, its ``n_rows``, the ``total`` of its values and its ``weight``. The weight is
    the highest unsampled priority divided by ``n_rows``, with a minimum of 1.
    """
    # Inverse priority, split into integer and fractional parts because the hash exceeds double precision.
    sort_key = F.struct(
        F.expr("lot DIV n_rows"), F.expr("lot % n_rows / n_rows"), design.key
    )
    key_stats = materialize(
        filter_valid_rows(rows, design.key, value_col)
        .groupBy(design.key)
        .agg(F.count("*").alias("n_rows"), F.sum(value_col).alias("total"))
        .withColumn("lot", key_hash(design.key, design.seed) + 1)
        .withColumn(
            "bin", F.expr(f"floor(log2(lot DIV n_rows + 1) * {BINS_PER_DOUBLING})")
        )
    )
    sample_size = math.floor(key_stats.count() * design.fraction)
    cumulative_count = F.sum("count").over(Window.orderBy("bin"))
    histogram = (
        key_stats.groupBy("bin")
        .count()
        .withColumn("wanted", sample_size - cumulative_count + F.col("count"))
    )
    cutoff = histogram.filter("wanted >= 0 AND wanted < count").first()
    threshold = 0.0
    if cutoff:
        cutoff_bin_keys = key_stats.filter(F.col("bin") == cutoff.bin)
        first_excluded = materialize(
            cutoff_bin_keys.orderBy(sort_key).offset(cutoff.wanted).limit(1)
        )
        hash_value, n_rows = first_excluded.select("lot", "n_rows").first()
        threshold = n_rows * 2**KEY_HASH_BITS / hash_value
        key_stats = key_stats.filter(
            sort_key < first_excluded.select(sort_key).scalar()
        )
    weight = F.greatest(threshold / F.col("n_rows"), F.lit(1.0))
    return key_stats.select(design.key, "n_rows", "total", weight.alias("weight"))
