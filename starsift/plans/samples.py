"""Plans for user-level sampling and for estimating sampling error on the withdrawals table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import month_label, month_start
from starsift.jobs import samples as jobs
from starsift.operators import moments, relational, sample_error, sampling, sketches
from starsift.plans.inputs import REVIEWER_PANEL, USER_PANEL, load_valid_withdrawals
from starsift.sources.scratch import resolve_output_dir
from starsift.sources.sinks import write_results
from starsift.sources.tables import read_table, table_path
from starsift.sources.transactions import (
    RECORD_POSITION,
    USER_POSITION,
    read_transactions,
)

RECORD_SAMPLE = jobs.make_field_design(RECORD_POSITION, 0.01)
USER_SAMPLES = (
    jobs.make_field_design(USER_POSITION, 0.02),
    jobs.make_field_design(USER_POSITION, 0.005),
)


def exact_sample_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the amount mean and std for exact-size record and user samples of the raw lines."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    return jobs.exact_sample_stats(
        spark, input_path, output, [RECORD_SAMPLE, *USER_SAMPLES]
    )


def hash_sample_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the amount mean and std for record and user hash samples in one raw-file scan."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    return jobs.hash_sample_stats(
        spark, input_path, output, [RECORD_SAMPLE, *USER_SAMPLES]
    )


def sampler_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare exact and hash user samples at two rates with each transaction file's full stats."""
    input_path = table_path(data_dir, "withdrawal_lines")
    output = resolve_output_dir(spark, output)
    return jobs.compare_samplers(spark, input_path, output, USER_SAMPLES).drop(
        "key_position"
    )


def withdrawal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population user count and amount mean and std, as a baseline for samples."""
    n_users = F.count_distinct("user_id").alias("n_users")
    return moments.compute_mean_std(
        load_valid_withdrawals(spark, data_dir), "amount", [], n_users
    )


def user_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and std of withdrawal amounts per user."""
    return moments.compute_mean_std(
        load_valid_withdrawals(spark, data_dir), "amount", ["user_id"]
    )


def ledger_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the withdrawals table, which form the sampling frame."""
    return relational.get_distinct_keys(
        read_table(spark, data_dir, "withdrawals"), "user_id"
    )


def exact_reviewer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 2% of the reviewers in the archive."""
    return sampling.sample_keys_exact(
        read_table(spark, data_dir, "reviews"), REVIEWER_PANEL
    )


def panel_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all withdrawals for the fixed 2% user panel."""
    return sampling.sample_by_key_hash(
        read_table(spark, data_dir, "withdrawals"), USER_PANEL
    )


def active_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter withdrawals to users who also appear in the newer transaction files."""
    recent_df = read_transactions(spark, table_path(data_dir, "withdrawal_lines"))
    return relational.filter_by_keys(
        read_table(spark, data_dir, "withdrawals"), recent_df, "user_id"
    )


def exact_sample_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all withdrawals for exactly 2% of the users."""
    withdrawals = read_table(spark, data_dir, "withdrawals")
    return jobs.extract_exact_sample(
        withdrawals, USER_PANEL, resolve_output_dir(spark, output)
    )


def weighted_user_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 2% user sample prioritised by row count, with weights for estimating totals."""
    withdrawals = read_table(spark, data_dir, "withdrawals")
    return jobs.extract_weighted_sample(
        withdrawals, USER_PANEL, resolve_output_dir(spark, output)
    )


def hash_sample_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the complete review histories of a hash sample of about 2% of the reviewers."""
    reviews = read_table(spark, data_dir, "reviews")
    return jobs.extract_hash_sample(
        reviews, REVIEWER_PANEL, resolve_output_dir(spark, output)
    )


def bucket_sample_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute estimates for each of the 50 hash buckets, each a 2% user sample."""
    return _rename_keys_to_users(
        sample_error.compute_bucket_estimates(
            load_valid_withdrawals(spark, data_dir), USER_PANEL
        )
    )


def sample_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the panel mean, accounting for clustering by user."""
    return _rename_keys_to_users(
        sample_error.estimate_mean_confidence_interval(
            load_valid_withdrawals(spark, data_dir), USER_PANEL
        )
    )


def bootstrap_sample_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of the panel mean and std with a user-level cluster bootstrap."""
    return _rename_keys_to_users(
        sample_error.estimate_bootstrap_error(
            load_valid_withdrawals(spark, data_dir), USER_PANEL
        )
    )


def monthly_sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly amount statistics for the panel and estimate the population totals."""
    withdrawals = load_valid_withdrawals(spark, data_dir).withColumn(
        "month", month_start("booked_at")
    )
    return _rename_keys_to_users(
        sample_error.compute_panel_stats(withdrawals, USER_PANEL, "month")
    ).select(
        month_label("month").alias("month"),
        "n_users",
        "n_rows",
        "mean",
        "std",
        "estimated_total",
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and estimate distinct users per month and overall ('all')."""
    withdrawals = read_table(spark, data_dir, "withdrawals").filter(
        "booked_at IS NOT NULL"
    )
    with_month = withdrawals.withColumn("month", month_start("booked_at"))
    user_sketches = write_results(
        sketches.build_hll_sketches(with_month, "user_id", ["month"]),
        resolve_output_dir(spark, output),
        "user_sketches",
    ).withColumn("period", month_label("month"))
    monthly = sketches.estimate_distinct(user_sketches, ["period"])
    overall = sketches.estimate_distinct(user_sketches).selectExpr(
        "'all' AS period", "*"
    )
    return _rename_keys_to_users(monthly.unionByName(overall))


def _rename_keys_to_users(stats: DataFrame) -> DataFrame:
    return stats.withColumnRenamed("n_keys", "n_users")
