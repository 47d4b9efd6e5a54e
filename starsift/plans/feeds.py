"""Query plans for ingesting and auditing the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import intake
from starsift.operators.feed_audit import audit_review_feed
from starsift.sources.scratch import resolve_output_dir
from starsift.sources.tables import read_table, table_path


def load_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw review lines into a typed table, quarantining invalid lines."""
    feed_path = table_path(data_dir, "review_lines")
    return intake.load_reviews(spark, feed_path, resolve_output_dir(spark, output))


def load_withdrawals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw transaction lines into a typed table, quarantining invalid lines."""
    feed_path = table_path(data_dir, "withdrawal_lines")
    return intake.load_transactions(spark, feed_path, resolve_output_dir(spark, output))


def review_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each review file that the word and rating jobs would drop."""
    return audit_review_feed(read_table(spark, data_dir, "review_lines"))
