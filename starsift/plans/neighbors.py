"""Query plans for item similarity and item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import ratings as jobs
from starsift.operators import (
    backtest,
    recommend,
    similarity,
    text_neighbors,
    top_items,
)
from starsift.operators.ratings import latest_ratings
from starsift.plans.inputs import targets, load_tokenized_reviews, utility_matrix
from starsift.sources.reviews import read_reviews
from starsift.sources.scratch import materialize, resolve_output_dir
from starsift.sources.sinks import write_results
from starsift.sources.tables import read_table, table_path


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use the raw feed to predict target item ratings for reviewers who have not rated them."""
    feed_path = table_path(data_dir, "review_lines")
    return jobs.predict_targets(
        spark, feed_path, targets(spark, data_dir), resolve_output_dir(spark, output)
    )


def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sums over common reviewers needed for each target's similarities."""
    return similarity.find_co_rated_pairs(
        utility_matrix(spark, data_dir), targets(spark, data_dir)
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's similarity to every co-rated item, even if negative or undefined."""
    return similarity.compute_item_similarity(co_rated_pairs(spark, data_dir))


def positive_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's candidate neighbours, before the top-50 limit is applied."""
    return similarity.filter_positive_similarities(item_similarity(spark, data_dir))


def target_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's 50 nearest neighbours."""
    return similarity.item_neighbors(
        utility_matrix(spark, data_dir), targets(spark, data_dir)
    )


def all_item_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the item similarity model: the 50 nearest neighbours of every catalogue item."""
    neighbors = similarity.item_neighbors(utility_matrix(spark, data_dir))
    return write_results(neighbors, resolve_output_dir(spark, output), "item_neighbors")


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours per item, avoiding all-pairs scoring where costly."""
    neighbors = similarity.approx_item_neighbors(utility_matrix(spark, data_dir))
    return neighbors.select("asin", "neighbor_asin", "sim")


def refresh_item_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the targets' stored neighbours from the feed and return old and new similarities."""
    archive = read_table(spark, data_dir, "reviews")
    feed_path = table_path(data_dir, "review_lines")
    output = resolve_output_dir(spark, output)
    return jobs.refresh_item_neighbors(
        archive, feed_path, targets(spark, data_dir), output
    )


def text_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's 50 nearest neighbours by review text. Works even with few ratings."""
    tokenized_reviews = load_tokenized_reviews(spark, data_dir)
    return text_neighbors.find_text_neighbors(
        tokenized_reviews, targets(spark, data_dir)
    )


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into families: connected components of the graph of highly similar items."""
    return similarity.cluster_item_families(utility_matrix(spark, data_dir))


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each target's neighbours and similarities to their ratings in the utility matrix."""
    matrix = utility_matrix(spark, data_dir)
    neighbors = materialize(similarity.item_neighbors(matrix, targets(spark, data_dir)))
    return recommend.join_neighbor_ratings(matrix.ratings, neighbors, matrix.by_item)


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score targets for reviewers with enough rated neighbours, including already rated targets."""
    return recommend.compute_weighted_ratings(neighbor_ratings(spark, data_dir))


def still_open_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict target ratings from the archive, excluding reviewer-item pairs rated in the feed."""
    feed = read_reviews(spark, table_path(data_dir, "review_lines"))
    return recommend.drop_already_rated(
        _predict_from_archive(spark, data_dir), latest_ratings(feed)
    )


def predictions_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict target ratings from the archive and nest the predictions by item."""
    return recommend.nest_predictions_by_item(_predict_from_archive(spark, data_dir))


def completed_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets' utility matrix rows with both observed and predicted ratings."""
    return recommend.complete_targets(
        utility_matrix(spark, data_dir), targets(spark, data_dir)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer's ratings that contribute to each prediction, with their weights."""
    return recommend.explain_predictions(
        utility_matrix(spark, data_dir), targets(spark, data_dir)
    )


def recommend_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each reviewer's top ten unrated items by predicted rating."""
    recommendations = top_items.recommend_top_items(utility_matrix(spark, data_dir))
    return write_results(
        recommendations, resolve_output_dir(spark, output), "recommendations"
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the archive's top-ten recommendations and a popularity baseline on the feed."""
    matrix = utility_matrix(spark, data_dir)
    recommendations_by_method = {
        "neighbors": top_items.recommend_top_items(matrix),
        "popular": backtest.recommend_popular_items(matrix),
    }
    feed = read_reviews(spark, table_path(data_dir, "review_lines"))
    return backtest.backtest(
        recommendations_by_method, materialize(latest_ratings(feed))
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate prediction error and coverage on held-out ratings for four neighbourhood sizes."""
    return recommend.evaluate_predictions(utility_matrix(spark, data_dir))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's status in the recommender pipeline, to explain missing predictions."""
    latest = materialize(latest_ratings(read_table(spark, data_dir, "reviews")))
    return recommend.compute_target_coverage(latest, targets(spark, data_dir))


def _predict_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.predict_ratings(
        utility_matrix(spark, data_dir), targets(spark, data_dir)
    )
