"""Backtesting recommendations against reviewers' later ratings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ratings import RATING_KEYS, UtilityMatrix
from starsift.operators.relational import with_global_row_number
from starsift.operators.skew import join_skewed
from starsift.operators.top_items import NUM_TOP_ITEMS
from starsift.sources.scratch import materialize


def recommend_popular_items(matrix: UtilityMatrix, k: int = NUM_TOP_ITEMS) -> DataFrame:
    """Return the k most-rated items each reviewer has not rated, as ``reviewer_id, rank, asin``.

    Ties go to the smaller asin. For a reviewer with n ratings, the results are among the n + k most
    popular items. Only the popularity ranks they have rated in that range are collected, in one
    row, and the first k unrated ranks are looked up. This avoids shuffling candidates that would
    then be filtered out.
    """
    max_n_rated = matrix.ratings.agg(F.max("n_rated")).first()[0] or 0
    ranked_items = with_global_row_number(
        matrix.items, [F.desc("n"), "asin"], "place"
    ).select("asin", "place")
    ranked_items = materialize(ranked_items.filter(F.col("place") <= max_n_rated + k))
    ratings_with_rank = matrix.by_item.join(matrix.ratings, ranked_items, "left")
    rated_ranks = f"collect_list(IF(place <= n_rated + {k:d}, place, NULL))"
    unrated_ranks = f"slice(array_except(sequence(1L, size({rated_ranks}) + {k:d}), {rated_ranks}), 1, {k:d}) AS free"
    reviewers = materialize(
        ratings_with_rank.groupBy("reviewer_id").agg(F.expr(unrated_ranks))
    )
    top_ranks = reviewers.selectExpr(
        "reviewer_id", "posexplode(free) AS (above, place)"
    )
    recommendations = join_skewed(top_ranks, ranked_items, "place", ["reviewer_id"])
    return recommendations.selectExpr("reviewer_id", "above + 1 AS rank", "asin")


def backtest(
    recommendations: Mapping[str, DataFrame], holdout_ratings: DataFrame
) -> DataFrame:
    """Evaluate each method's recommendations against later ratings, one per reviewer and item.

    Returns ``method``, ``n_recommended``, ``n_rated`` (recommendations that the reviewer later
    rated) and their ``mean_rating``, which is null if none were rated.
    """
    metrics = (
        method_recs.join(holdout_ratings, list(RATING_KEYS), "left").select(
            F.lit(method).alias("method"),
            F.count("*").alias("n_recommended"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("mean_rating"),
        )
        for method, method_recs in recommendations.items()
    )
    return reduce(DataFrame.union, metrics)
