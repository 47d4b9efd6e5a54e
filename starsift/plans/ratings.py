"""Query plans for the utility matrix and models derived from it, except neighbourhood models."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import ratings as jobs
from starsift.operators import baselines, factors, itemsets, profiles, ratings
from starsift.operators.profiles import RATINGS_PER_PAGE
from starsift.operators.ratings import RATING_KEYS, latest_ratings
from starsift.plans.inputs import targets, utility_matrix
from starsift.sources.reviews import read_reviews
from starsift.sources.scratch import materialize, resolve_output_dir
from starsift.sources.sinks import write_results
from starsift.sources.tables import read_table, table_path


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each reviewer-item pair in the archive."""
    return latest_ratings(read_table(spark, data_dir, "reviews"))


def supported_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the utility matrix: the latest ratings of items and reviewers with enough support."""
    filtered_ratings = _load_supported_ratings(spark, data_dir).select(
        *RATING_KEYS, "rating"
    )
    return write_results(
        filtered_ratings, resolve_output_dir(spark, output), "utility_matrix"
    )


def pooled_supported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the utility matrix from the union of the archive and the feed."""
    feed = read_reviews(spark, table_path(data_dir, "review_lines"))
    all_reviews = read_table(spark, data_dir, "reviews").unionByName(
        feed, allowMissingColumns=True
    )
    filtered_ratings = ratings.filter_by_min_support(
        materialize(latest_ratings(all_reviews))
    )
    return filtered_ratings.select(*RATING_KEYS, "rating")


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table of the archive's latest ratings."""
    archive = read_table(spark, data_dir, "reviews")
    feed_path = table_path(data_dir, "review_lines")
    return jobs.upsert_latest_ratings(
        archive, feed_path, resolve_output_dir(spark, output)
    )


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rating with its validity interval and the statistics as of just before it."""
    archive = read_table(spark, data_dir, "reviews")
    return jobs.store_rating_history(archive, resolve_output_dir(spark, output))


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's row of the utility matrix, with its mean rating."""
    return profiles.item_profiles(utility_matrix(spark, data_dir).ratings)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's column of the utility matrix."""
    return profiles.user_profiles(utility_matrix(spark, data_dir).ratings)


def item_profile_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    part_rows: int = RATINGS_PER_PAGE,
) -> DataFrame:
    """Write each item's utility matrix row in ordered pages of ``part_rows`` ratings."""
    matrix = utility_matrix(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return jobs.write_profiles(matrix, profiles.BY_ITEM, output, part_rows)


def user_profile_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    part_rows: int = RATINGS_PER_PAGE,
) -> DataFrame:
    """Write each reviewer's utility matrix column in ordered pages of ``part_rows`` ratings."""
    matrix = utility_matrix(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return jobs.write_profiles(matrix, profiles.BY_REVIEWER, output, part_rows)


def rated_together_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine and write association rules for items rated by the same reviewers."""
    rules = itemsets.mine_co_rating_rules(utility_matrix(spark, data_dir))
    return write_results(rules, resolve_output_dir(spark, output), "rules")


def target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for each target item present in the utility matrix."""
    return ratings.select_targets(
        utility_matrix(spark, data_dir).items, targets(spark, data_dir)
    )


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the utility matrix, where both support thresholds hold at once."""
    return ratings.rating_core(utility_matrix(spark, data_dir))


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and reviewer biases as offsets from the global mean rating."""
    return baselines.fit_rating_baselines(materialize(current_ratings(spark, data_dir)))


def factor_model_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a latent-factor model, and predict each reviewer's held-out latest rating."""
    ratings_with_latest = materialize(
        ratings.with_latest_rating(utility_matrix(spark, data_dir).ratings)
    )
    model = factors.fit_factor_model(ratings_with_latest.filter("asin != newest_asin"))
    held_out = ratings_with_latest.filter("asin = newest_asin").select(
        *RATING_KEYS, "rating"
    )
    return model.save(resolve_output_dir(spark, output)).score(held_out)


def factor_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbours by latent factors, even without common reviewers."""
    model = factors.fit_factor_model(utility_matrix(spark, data_dir).ratings)
    return factors.find_factor_neighbors(model.item_factors)


def _load_supported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.filter_by_min_support(materialize(current_ratings(spark, data_dir)))
