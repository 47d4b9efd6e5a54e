"""Test factor model shuffle and write volume, which correctness tests cannot detect."""

from starsift.operators import factors
from starsift.operators.factors import fit_factor_model
from starsift.session import configured
from tests.support import NO_COALESCE_SETTINGS, assert_same_rows, recorded_costs


def test_iteration_shuffles_factors_but_not_ratings(spark):
    ratings = spark.range(30_000).selectExpr(
        "string(id DIV 100) AS reviewer_id",
        "string(id % 100) AS asin",
        "1D + id % 7 AS rating",
    )
    rows_written = []
    with configured(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for iterations in (1, 2):
            with recorded_costs(spark) as metrics:
                fit_factor_model(ratings, iterations=iterations)
            rows_written.append(metrics["rows"])
    assert 0 < rows_written[1] - rows_written[0] < 30_000 / 10


def test_ratings_are_shuffled_once_for_biases_and_factors(spark):
    ratings = spark.range(30_000).selectExpr(
        "string(id DIV 100) AS reviewer_id",
        "string(id % 100) AS asin",
        "1D + id % 7 AS rating",
    )
    with configured(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        with recorded_costs(spark) as metrics:
            fit_factor_model(ratings, iterations=1)
    assert 30_000 <= metrics["rows"] < 1.5 * 30_000


def test_many_blocks_do_not_shuffle_a_gram_matrix_per_rating(spark, monkeypatch):
    """Use 2,000 items with about 10 ratings each, scattered across 30 blocks."""
    ratings = spark.range(20_000).selectExpr(
        "string(id DIV 40) AS reviewer_id",
        "string(id % 40 * 50 + pmod(hash(id), 50)) AS asin",
        "1D + pmod(xxhash64(id), 5) AS rating",
    )
    scored_dfs, bytes_written = [], []
    with configured(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for ratings_per_block in (7000, 700):
            monkeypatch.setattr(factors, "BLOCK_RATINGS", ratings_per_block)
            with recorded_costs(spark) as metrics:
                model = fit_factor_model(ratings, iterations=1)
            scored_dfs.append(model.score(ratings))
            bytes_written.append(metrics["bytes"])
    assert_same_rows(*scored_dfs)
    gram_bytes = 8 * factors.RANK * (factors.RANK + 1) // 2
    assert max(bytes_written) < 20_000 * gram_bytes
