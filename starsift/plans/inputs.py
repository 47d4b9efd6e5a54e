"""Loaders that read input tables and apply the preprocessing shared by most plans."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.ratings import UtilityMatrix
from starsift.operators.sampling import Design, filter_valid_rows
from starsift.operators.vocabulary import usable_reviews
from starsift.sources.tables import read_table, spread

# Fixed 2% panel samples of account holders and reviewers.
USER_PANEL = Design("user_id", 0.02)
REVIEWER_PANEL = Design("reviewer_id", 0.02)


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived reviews, partitioned across cores for tokenising."""
    return spread(read_table(spark, data_dir, "reviews"))


def load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and tokenise the archived reviews that are eligible for word statistics."""
    return usable_reviews(load_review_texts(spark, data_dir))


def utility_matrix(spark: SparkSession, data_dir: str) -> UtilityMatrix:
    """Build the utility matrix from the archived reviews with the default settings."""
    return UtilityMatrix.from_reviews(read_table(spark, data_dir, "reviews"))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the target items to predict ratings for."""
    return read_table(spark, data_dir, "target_items")


def load_valid_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the withdrawals that have a user ID and a finite amount."""
    return filter_valid_rows(read_table(spark, data_dir, "withdrawals"), "user_id")


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed documents with non-null text, partitioned across cores."""
    return spread(read_table(spark, data_dir, "passages")).filter("text IS NOT NULL")
