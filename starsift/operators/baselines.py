"""Baseline predictors that model a rating as global mean + reviewer bias + item bias."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import SALT_COLUMN, KeySplit
from starsift.sources.scratch import materialize, drop_scratch_tables

SHRINKAGE = 5.0
TOLERANCE = 0.004
MAX_SWEEPS = 500

_RATINGS_PER_TASK = 2_000_000


def fit_rating_baselines(
    ratings: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit reviewer and item biases by least squares with an L2 penalty weighted by ``shrinkage``.

    Takes a materialized ratings table and returns ``kind`` ('reviewer' or 'item'), ``id``, ``n``
    and ``bias``.

    Each alternating least squares sweep solves for the reviewers given the items, then for the
    items given the reviewers. It reduces the maximum error by a contraction factor derived from the
    counts, which gives a guaranteed bound on the remaining error. Iteration stops once that bound
    is within ``tolerance``. The same factor sets the step size and momentum of Polyak's heavy-ball
    method, which reduces the number of sweeps to roughly its square root.
    """
    if shrinkage <= 0 or tolerance <= 0:
        raise ValueError("shrinkage and tolerance must be positive")
    counts = materialize(
        ratings.groupBy("reviewer_id").agg(_count(), F.sum("rating").alias("sum"))
    )
    mean, n_ratings = counts.selectExpr(
        "sum(sum) / sum(n)", "coalesce(sum(n), 0)"
    ).first()
    centred = ratings.select(
        "reviewer_id", "asin", (F.col("rating") - mean).alias("centred")
    )
    by_reviewer = KeySplit.measure(counts, "reviewer_id", ["asin"])
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    clustered = by_reviewer.cluster(
        centred, max(cores, n_ratings // _RATINGS_PER_TASK)
    ).persist()
    try:
        reviewers, items = _iterate_until_converged(
            clustered, by_reviewer, shrinkage, tolerance
        )
    finally:
        clustered.unpersist()
    drop_scratch_tables(counts)
    return _label_biases(reviewers, "reviewer").unionByName(
        _label_biases(items, "item")
    )


def _iterate_until_converged(
    clustered: DataFrame, by_reviewer: KeySplit, shrinkage: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return materialized reviewer and item tables with ``n`` and the converged ``bias``."""
    centred = clustered.drop(SALT_COLUMN)
    regularized_n = F.count("*") + shrinkage
    initial_bias = (F.sum("centred") / regularized_n).alias("bias")
    updated_bias = (F.expr("sum(centred - bias)") / regularized_n).alias("bias")
    gain = (F.sum(F.col("n") / (F.col("n") + shrinkage)) / regularized_n).alias("gain")

    initial_items = materialize(
        centred.groupBy("asin").agg(
            _count(), initial_bias, F.lit(0.0).alias("velocity")
        )
    )
    by_item = KeySplit.measure(initial_items, "asin", ["reviewer_id"])
    items, stale_tables = initial_items, ()
    for _ in range(MAX_SWEEPS):
        with_item_bias = by_item.join(centred, items.select("asin", "bias"))
        reviewers = materialize(
            with_item_bias.groupBy("reviewer_id").agg(_count(), updated_bias)
        )
        updated_items = materialize(
            by_reviewer.join_clustered(clustered, reviewers)
            .groupBy("asin")
            .agg(_count(), updated_bias, gain)
            .join(items.selectExpr("asin", "bias AS before", "velocity"), "asin")
        )
        drop_scratch_tables(*stale_tables)
        stale_tables = reviewers, updated_items
        contraction, max_delta = updated_items.selectExpr(
            "max(gain)", "max(abs(bias - before))"
        ).first()
        # This bounds the item bias error before the sweep, and so both biases' errors after it.
        if contraction is None or max_delta / (1 - contraction) <= tolerance:
            drop_scratch_tables(initial_items)
            return reviewers, updated_items

        sqrt_gap = math.sqrt(1 - contraction)
        step = 4 / (1 + sqrt_gap) ** 2
        momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
        velocity = f"{step}D * (bias - before) + {momentum}D * velocity"
        items = updated_items.selectExpr(
            "asin", f"before + {velocity} AS bias", f"{velocity} AS velocity"
        )
    raise ArithmeticError(
        f"the biases were not within {tolerance} after {MAX_SWEEPS} sweeps"
    )


def _count() -> Column:
    return F.count("*").alias("n")


def _label_biases(biases: DataFrame, kind: str) -> DataFrame:
    return biases.selectExpr(
        f"'{kind}' AS kind", f"{biases.columns[0]} AS id", "n", "bias"
    )
