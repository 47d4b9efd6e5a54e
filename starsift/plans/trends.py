"""Plans for standardisation, regression and significance tests per item, reviewer or user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.operators import regression
from starsift.operators.regression import apply_bonferroni_correction, with_slope_t_test
from starsift.plans.inputs import load_valid_withdrawals, load_tokenized_reviews
from starsift.sources.tables import read_table


def standardize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ratings to per-item z-scores so they are comparable across items."""
    reviews = read_table(spark, data_dir, "reviews")
    z_scores = regression.standardize(
        reviews, "overall", "asin", spread_by=["review_id"]
    )
    return z_scores.select("review_id", "asin", "z")


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert withdrawal amounts to per-user z-scores to highlight each user's outliers."""
    withdrawals = load_valid_withdrawals(spark, data_dir)
    z_scores = regression.standardize(
        withdrawals, "amount", "user_id", spread_by=["record_id", "amount"]
    )
    return z_scores.select("record_id", "user_id", "amount", "z")


def item_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each item's ratings for a linear time trend, with Bonferroni correction."""
    return apply_bonferroni_correction(_compute_rating_trends(spark, data_dir, "asin"))


def reviewer_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each reviewer's ratings for a linear time trend."""
    return _compute_rating_trends(spark, data_dir, "reviewer_id")


def user_amount_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each user's withdrawal amounts for a linear time trend, with Bonferroni correction."""
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', booked_at)"
    )
    withdrawals = load_valid_withdrawals(spark, data_dir).withColumn(
        "micros", epoch_micros
    )
    fits = regression.fit_grouped_trend(
        withdrawals, "user_id", "micros", "amount", spread_by=["micros"]
    )
    return apply_bonferroni_correction(with_slope_t_test(fits).drop("df"))


def item_length_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the effect of review length on rating per item, controlling for verified purchases."""
    reviews = _load_review_lengths(spark, data_dir, "asin")
    fits = regression.fit_grouped_ols_controlled(
        reviews, ["asin"], "length", "overall", "verified"
    )
    return apply_bonferroni_correction(with_slope_t_test(fits).drop("df"))


def reviewer_length_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on review length per reviewer."""
    reviews = _load_review_lengths(spark, data_dir, "reviewer_id")
    fits = regression.fit_grouped_ols(reviews, ["reviewer_id"], "length", "overall")
    return fits.select("reviewer_id", "n", "beta", "r_squared")


def reviewer_length_fits_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on review length per reviewer, controlling for verified purchases."""
    reviews = _load_review_lengths(spark, data_dir, "reviewer_id")
    group_cols = ["reviewer_id"]
    fits = regression.fit_grouped_ols_controlled(
        reviews, group_cols, "length", "overall", "verified"
    )
    return fits.select("reviewer_id", "n", "beta", "r_squared")


def _compute_rating_trends(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    fits = regression.fit_grouped_trend(
        reviews, key, "unix_review_time", "overall", ["review_id"]
    )
    return with_slope_t_test(fits).drop("df")


def _load_review_lengths(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    reviews = load_tokenized_reviews(spark, data_dir).filter(F.col(key).isNotNull())
    length = select_without_pushdown(F.size("tokens").alias("length"))
    return reviews.select(key, "overall", "verified", length)
