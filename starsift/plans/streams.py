"""Plans that run the streaming jobs until all available input in a data directory is processed.

Each plan returns the job's final table. Rerunning it with the same ``output`` reads only the files
added to the input table since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.inputs import USER_PANEL, load_review_texts, targets
from starsift.plans.samples import USER_SAMPLES
from starsift.sources.scratch import resolve_output_dir
from starsift.sources.tables import read_table, table_path
from starsift.streaming import collections, reviews, transactions


def stream_withdrawals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw transaction lines into a typed table with exactly-once semantics."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    return transactions.land_transactions(spark, input_path, output).finish()


def stream_key_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit all transactions for about 2% of the users, using a stateless filter."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    return transactions.stream_key_sample(
        spark, input_path, output, USER_PANEL
    ).finish()


def stream_sample_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running mean and std of amounts for the 2% and 0.5% user samples."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    stats = transactions.stream_sample_stats(
        spark, input_path, output, USER_SAMPLES
    ).finish()
    return stats.drop("key_position")


def stream_fixed_size_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a sample of exactly 100 users with statistics over their full histories."""
    input_path = table_path(data_dir, "withdrawals")
    output = resolve_output_dir(spark, output)
    return transactions.stream_fixed_size_sample(spark, input_path, output).finish()


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update word counts as documents arrive."""
    input_path = table_path(data_dir, "passages")
    output = resolve_output_dir(spark, output)
    return collections.stream_word_count(spark, input_path, output).finish()


def stream_letter_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the mean and std of each letter's per-document count as documents arrive."""
    input_path = table_path(data_dir, "passages")
    output = resolve_output_dir(spark, output)
    return collections.stream_letter_stats(spark, input_path, output).finish()


def stream_set_difference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the set difference of R and all other sets as new elements arrive."""
    input_path = table_path(data_dir, "labelled_sets")
    output = resolve_output_dir(spark, output)
    return collections.stream_set_difference(spark, input_path, output).finish()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per reviewer and item, handling late-arriving reviews."""
    feed_path = table_path(data_dir, "review_lines")
    output = resolve_output_dir(spark, output)
    return reviews.stream_latest_ratings(spark, feed_path, output).finish()


def stream_item_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each item's reviewer count and mean rating as reviewers revise their ratings."""
    feed_path = table_path(data_dir, "review_lines")
    output = resolve_output_dir(spark, output)
    return reviews.stream_item_means(spark, feed_path, output).finish()


def stream_word_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track word-rating correlations in incoming reviews, using the archive's top vocabulary."""
    feed_path = table_path(data_dir, "review_lines")
    output = resolve_output_dir(spark, output)
    return reviews.stream_word_effects(
        load_review_texts(spark, data_dir), feed_path, output
    ).finish()


def stream_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update predicted ratings for the target items, using neighbours learned from the archive."""
    feed_path = table_path(data_dir, "review_lines")
    output = resolve_output_dir(spark, output)
    archive = read_table(spark, data_dir, "reviews")
    return reviews.stream_predictions(
        archive, feed_path, targets(spark, data_dir), output
    ).finish()
