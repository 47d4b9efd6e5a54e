"""Rating prediction with item-based collaborative filtering.

A prediction is the similarity-weighted mean of the reviewer's own ratings of the item's neighbours,
rounded to 2 decimals. It requires at least ``Rules.min_rated_neighbors`` ratings.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import with_scalars
from starsift.functions.numeric import round2
from starsift.operators.ratings import (
    DEFAULT_THRESHOLDS,
    RATING_KEYS,
    Rules,
    Targets,
    UtilityMatrix,
    select_targets,
    build_targets_df,
    with_latest_rating,
)
from starsift.operators.relational import group_by_salted_key
from starsift.operators.similarity import item_neighbors
from starsift.operators.skew import KeySplit, join_skewed
from starsift.sources.scratch import materialize

NEIGHBORHOOD_SIZES = (10, 25, 50, 100)
ROWS_PER_PART = 100_000

_NO_SALTING = KeySplit("asin")


def join_neighbor_ratings(
    ratings: DataFrame, neighbors: DataFrame, item_split: KeySplit = _NO_SALTING
) -> DataFrame:
    """Join items to their neighbours' ratings: ``asin, reviewer_id, neighbor_asin, rating, sim``."""
    edges = neighbors.selectExpr("asin AS target", "neighbor_asin AS asin", "sim")
    return item_split.join(ratings.select(*RATING_KEYS, "rating"), edges).selectExpr(
        "target AS asin", "reviewer_id", "asin AS neighbor_asin", "rating", "sim"
    )


def compute_weighted_ratings(
    neighbor_ratings: DataFrame, thresholds: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """``asin, reviewer_id, prediction`` wherever ``neighbor_ratings`` found enough ratings."""
    predictions = neighbor_ratings.groupBy("asin", "reviewer_id").agg(
        _prediction_expr(thresholds)
    )
    return predictions.filter("prediction IS NOT NULL")


def drop_already_rated(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop rows whose reviewer has already rated the item."""
    return candidates.join(ratings, ["asin", "reviewer_id"], "left_anti")


def complete_item_rows(
    ratings: DataFrame,
    neighbors: DataFrame,
    items: DataFrame,
    thresholds: Rules = DEFAULT_THRESHOLDS,
    item_split: KeySplit = _NO_SALTING,
) -> DataFrame:
    """Return the known ``rating`` and the ``prediction`` for each item-reviewer pair with either.

    ``items`` must be distinct. Each item is added as its own neighbour with a null similarity, so
    one join and one aggregation produce both values, with no second join to identify known ratings.
    """
    self_edges = items.selectExpr(
        "asin", "asin AS neighbor_asin", "double(NULL) AS sim"
    )
    neighbor_ratings = join_neighbor_ratings(
        ratings,
        neighbors.select(self_edges.columns).unionByName(self_edges),
        item_split,
    )
    return (
        neighbor_ratings.groupBy("asin", "reviewer_id")
        .agg(
            F.expr("max(IF(sim IS NULL, rating, NULL)) AS known"),
            _prediction_expr(thresholds),
        )
        .filter("known IS NOT NULL OR prediction IS NOT NULL")
        .withColumnRenamed("known", "rating")
    )


def predict_missing_ratings(
    ratings: DataFrame,
    neighbors: DataFrame,
    thresholds: Rules = DEFAULT_THRESHOLDS,
    item_split: KeySplit = _NO_SALTING,
) -> DataFrame:
    """``asin, reviewer_id, prediction`` for the unrated cells that stored neighbour lists reach."""
    completed = complete_item_rows(
        ratings, neighbors, neighbors.filter("rank = 1"), thresholds, item_split
    )
    return completed.filter("rating IS NULL").drop("rating")


def predict_ratings(matrix: UtilityMatrix, targets: Targets | None = None) -> DataFrame:
    """Predict missing ratings for the target items, or for all items by default."""
    neighbors = materialize(item_neighbors(matrix, targets))
    return predict_missing_ratings(
        matrix.ratings, neighbors, matrix.rules, matrix.by_item
    )


def complete_targets(matrix: UtilityMatrix, targets: Targets) -> DataFrame:
    """Return known and predicted ratings side by side for the target items."""
    neighbors = materialize(item_neighbors(matrix, targets))
    items = build_targets_df(neighbors.sparkSession, targets).distinct()
    return complete_item_rows(
        matrix.ratings, neighbors, items, matrix.rules, matrix.by_item
    )


def explain_predictions(matrix: UtilityMatrix, targets: Targets) -> DataFrame:
    """Return the ratings contributing to each prediction, with their ``sim`` and normalised ``weight``."""
    neighbors = materialize(item_neighbors(matrix, targets))
    known_ratings = matrix.by_item.join(
        matrix.ratings, neighbors.filter("rank = 1"), "left_semi"
    )
    neighbor_ratings = join_neighbor_ratings(matrix.ratings, neighbors, matrix.by_item)
    prediction_window = Window.partitionBy("asin", "reviewer_id")
    return (
        drop_already_rated(neighbor_ratings, known_ratings)
        .withColumn("weight", F.col("sim") / F.sum("sim").over(prediction_window))
        .withColumn("n_rated", F.count("*").over(prediction_window))
        .filter(F.col("n_rated") >= matrix.rules.min_rated_neighbors)
        .drop("n_rated")
    )


def nest_predictions_by_item(
    predictions: DataFrame, rows_per_part: int | None = ROWS_PER_PART
) -> DataFrame:
    """Nest ``predictions`` per item, sorted by reviewer. Hot items span multiple ``part`` rows."""
    sorted_predictions = F.expr(
        "sort_array(collect_list(struct(reviewer_id, prediction))) AS predictions"
    )
    return group_by_salted_key(predictions, "asin", "reviewer_id", rows_per_part).agg(
        sorted_predictions
    )


def compute_target_coverage(
    ratings: DataFrame, targets: Targets, thresholds: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report whether each target item can be predicted, given a materialized table of latest ratings.

    ``n_reviewers`` and ``n_kept`` count its ratings before and after the support filters. Its
    ``status`` is 'unknown', 'too_few_reviewers', 'too_few_neighbors' or 'ready'.
    """
    matrix = UtilityMatrix.from_latest(ratings, thresholds)
    count_dfs = (
        select_targets(
            ratings.groupBy("asin").agg(F.count("*").alias("n_reviewers")), targets
        ),
        matrix.items.selectExpr("asin", "n AS n_kept"),
        item_neighbors(matrix, targets)
        .groupBy("asin")
        .agg(F.max("rank").alias("n_neighbors")),
    )
    coverage = build_targets_df(ratings.sparkSession, targets).distinct()
    for count_df in count_dfs:
        coverage = coverage.join(count_df, "asin", "left")
    return coverage.fillna(0).selectExpr(
        "*",
        f"""CASE
            WHEN n_reviewers = 0 THEN 'unknown'
            WHEN n_reviewers < {thresholds.min_item_reviewers:d} THEN 'too_few_reviewers'
            WHEN n_neighbors < {thresholds.min_rated_neighbors:d} THEN 'too_few_neighbors'
            ELSE 'ready'
        END AS status""",
    )


def evaluate_predictions(
    matrix: UtilityMatrix, neighborhood_sizes: Sequence[int] = NEIGHBORHOOD_SIZES
) -> DataFrame:
    """Evaluate several neighbourhood sizes by holding out each reviewer's latest rating.

    Columns: ``k, n_held_out, n_predicted, rmse, mae``. Neighbours are computed once, for the
    largest size, and only the held-out ratings are predicted.
    """
    ratings_with_latest = materialize(with_latest_rating(matrix.ratings))
    training = ratings_with_latest.filter("asin != newest_asin")
    thresholds = replace(matrix.rules, max_neighbors=max(neighborhood_sizes))
    neighbors = materialize(item_neighbors(UtilityMatrix(training, thresholds)))
    edges = neighbors.selectExpr("array(asin, neighbor_asin) AS pair", "rank", "sim")
    training_pairs = training.withColumn("pair", F.array("newest_asin", "asin"))

    exploded_k = F.explode(F.lit(sorted(set(neighborhood_sizes)))).alias("k")
    errors = (
        join_skewed(training_pairs, edges, "pair", ["reviewer_id"])
        .select("*", exploded_k)
        .filter("rank <= k")
        .groupBy("k", "reviewer_id", "newest_rating")
        .agg(_prediction_expr(thresholds))
        .selectExpr("k", "prediction - newest_rating AS error")
    )
    k_placeholders = ratings_with_latest.sparkSession.range(0, 1, 1, 1).select(
        exploded_k
    )
    metrics = (
        errors.unionByName(k_placeholders, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            F.expr("count(error) AS n_predicted"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )
    held_out_count = ratings_with_latest.selectExpr(
        "count_if(asin = newest_asin) AS n_held_out"
    )
    return with_scalars(metrics, held_out_count).select(
        "k", "n_held_out", "n_predicted", "rmse", "mae"
    )


def _prediction_expr(thresholds: Rules) -> Column:
    weighted_mean = round2(F.expr("sum(rating * sim) / sum(sim)"))
    return F.when(
        F.count("sim") >= thresholds.min_rated_neighbors, weighted_mean
    ).alias("prediction")
