"""Latent-factor model: rating ≈ item mean + reviewer bias + reviewer factors · item factors."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import with_scalars
from starsift.functions.hashing import DEFAULT_SEED, hash_slot
from starsift.operators.arrays import to_matrix, to_matrix_rows
from starsift.operators.baselines import SHRINKAGE
from starsift.operators.nearest import ITEMS_PER_CELL, find_nearest_items
from starsift.operators.skew import SALT_COLUMN, KeySplit, join_skewed
from starsift.sources.scratch import materialize, drop_scratch_tables
from starsift.sources.sinks import read_results, write_results

RANK = 8
NUM_ITERATIONS = 6
REGULARIZATION = 0.15
# Approximate maximum ratings per block. An item's factors are shuffled to every block it appears in.
BLOCK_RATINGS = 2_500_000

NUM_NEIGHBORS = 10

_TABLE_SCHEMAS = {
    "reviewer_factors": "reviewer_id string, bias double, factors array<double>",
    "item_factors": "asin string, bias double, factors array<double>",
    "rating_scale": "mean double, low double, high double",
}


@dataclass(frozen=True)
class FactorModel:
    """Reviewer and item biases and factors, plus one row with the training mean, min and max."""

    reviewer_factors: DataFrame
    item_factors: DataFrame
    rating_scale: DataFrame

    def save(self, output: str) -> "FactorModel":
        """Write the three tables under ``output`` and return a model backed by the saved data."""
        return FactorModel(
            *(
                write_results(getattr(self, name), output, name)
                for name in _TABLE_SCHEMAS
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "FactorModel":
        """Load a model from a directory written by ``save``."""
        return cls(
            *(read_results(spark, output, *table) for table in _TABLE_SCHEMAS.items())
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction``, clipped to the training range, to ``reviewer_id, asin`` pairs.

        Unseen reviewers and items contribute no bias or factor term, so they fall back to the mean.
        """
        reviewers = self.reviewer_factors.toDF(
            "reviewer_id", "_reviewer_bias", "_taste"
        )
        items = self.item_factors.toDF("asin", "_item_bias", "_traits")
        joined = join_skewed(pairs, reviewers, "reviewer_id", ["asin"], "left")
        joined = join_skewed(
            joined, items, "asin", ["reviewer_id"], "left", counted=pairs
        )
        dot_product = "aggregate(zip_with(_taste, _traits, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
        terms = " + ".join(
            f"coalesce({x}, 0)" for x in ("_reviewer_bias", "_item_bias", dot_product)
        )
        return with_scalars(
            joined, self.rating_scale.toDF("_mean", "_low", "_high")
        ).select(
            *pairs.columns,
            F.expr(f"least(greatest(_mean + {terms}, _low), _high) AS prediction"),
        )


def fit_factor_model(
    ratings: DataFrame,
    rank: int = RANK,
    iterations: int = NUM_ITERATIONS,
    regularization: float = REGULARIZATION,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit regularized biases to a materialized ratings table, then factorize the residuals.

    Uses alternating least squares (ALS) with regularization weighted by each ID's rating count
    (Zhou et al., 2008). Each ID's normal equations are sums over its ratings, so they support
    partial aggregation. No single task collects all ratings of a hot item or reviewer, and salting
    does not affect the model.

    Ratings are partitioned into reviewer blocks once, and biases and factors are shuffled to those
    blocks. For items with too few ratings to benefit from per-block aggregation, reviewer factors
    are shuffled by item instead. Each step therefore shuffles at most about two vectors per rating,
    regardless of the number of blocks.
    """
    if min(rank, iterations) < 1 or regularization <= 0:
        raise ValueError("rank, iterations and regularization must be positive")
    scale = ratings.selectExpr(
        "avg(rating) AS mean", "min(rating) AS low", "max(rating) AS high"
    ).toArrow()
    centered = F.col("rating") - scale["mean"][0].as_py()
    residuals = ratings.select("reviewer_id", "asin", centered.alias("rest"))
    blocks = _RatingBlocks(residuals)
    try:
        item_biases, reviewer_biases = blocks.take_out_biases()
        random_init = ", ".join(
            f"xxhash64(asin, {seed:d}, {i}) / {2**64}D" for i in range(rank)
        )
        item_factors = reviewer_factors = item_biases.selectExpr(
            "asin", f"array({random_init}) AS factors"
        )
        for _ in range(iterations):
            previous_factors = reviewer_factors, item_factors
            reviewer_factors = _solve_normal_equations(
                blocks.reviewer_sums(item_factors, rank), rank, regularization
            )
            item_factors = _solve_normal_equations(
                blocks.item_sums(reviewer_factors, rank), rank, regularization
            )
            drop_scratch_tables(*previous_factors)
    finally:
        blocks.ratings.unpersist()
    return FactorModel(
        reviewer_biases.join(reviewer_factors, "reviewer_id"),
        item_biases.join(item_factors, "asin"),
        ratings.sparkSession.createDataFrame(scale),
    )


def find_factor_neighbors(
    item_factors: DataFrame, k: int = NUM_NEIGHBORS, cell_items: int = ITEMS_PER_CELL
) -> DataFrame:
    """Return each item's exact k nearest neighbors by cosine similarity of their factors.

    Output columns: ``asin, rank, neighbor_asin, sim``.
    """
    return find_nearest_items(
        item_factors.selectExpr("asin", "factors AS vector"), k, cell_items
    )


class _RatingBlocks:
    """Cached ``ratings`` partitioned by reviewer block, with helpers to join biases and factors."""

    def __init__(self, residuals: DataFrame) -> None:
        cores = residuals.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = cores * max(
            math.ceil(residuals.count() / (cores * BLOCK_RATINGS)), 1
        )
        rating_counts = materialize(residuals.groupBy("reviewer_id").count())
        self._by_reviewer = KeySplit.measure(
            rating_counts, "reviewer_id", ["asin"], "count"
        )
        assigned = self._with_block(self._by_reviewer.salt(residuals))
        stats = "sum(n) AS n", "sum(total) AS total", "collect_list(block) AS blocks"
        items = (
            _aggregate_block_totals(assigned, "asin")
            .groupBy("asin")
            .agg(*map(F.expr, stats))
        )
        self._items = materialize(
            items.select("asin", "blocks", "n", _regularized_bias_expr())
        )
        self.ratings = self._dealt(assigned).persist()

    def take_out_biases(self) -> tuple[DataFrame, DataFrame]:
        """Subtract item biases, then reviewer biases, from the ratings and return both tables."""
        partitioned = self.ratings
        residual = F.expr("rest - bias")
        # The planner only sees a cached table's partitioning after the cache is populated.
        partitioned.count()
        joined = self._join_items(
            partitioned, self._items.withColumnRenamed("n", "n_of_item")
        )
        joined = joined.withColumn("rest", residual).drop("bias")
        totals = self._whole_reviewers(_aggregate_block_totals(joined, "reviewer_id"))
        reviewer_biases = materialize(
            totals.select("reviewer_id", _regularized_bias_expr())
        )
        joined = self._join_reviewers(joined, reviewer_biases)
        self.ratings = joined.withColumn("rest", residual).drop("bias").persist()
        try:
            self.ratings.count()
        finally:
            partitioned.unpersist()
        return self._items.select("asin", "bias"), reviewer_biases

    def reviewer_sums(self, item_factors: DataFrame, rank: int) -> DataFrame:
        """Build each reviewer's normal equations from the item factors."""
        item_blocks = self._items.select("asin", "blocks").join(item_factors, "asin")
        joined = self._join_items(self.ratings, item_blocks)
        return self._whole_reviewers(
            _build_normal_equations(joined, ["block", "reviewer_id"], rank)
        )

    def item_sums(self, reviewer_factors: DataFrame, rank: int) -> DataFrame:
        """Build each item's normal equations from the reviewer factors."""
        joined = self._join_reviewers(self.ratings, reviewer_factors)
        # One block's partial sums are the same size as rank / 2 + 1 ratings with their factors.
        is_sparse = F.col("n_of_item") < self._n_blocks * (rank / 2 + 1)
        sparse_ratings = (
            joined.filter(is_sparse)
            .select("asin", "rest", "factors")
            .repartition("asin")
        )
        dense_sums = _build_normal_equations(joined.filter(~is_sparse), ["asin"], rank)
        return dense_sums.union(_build_normal_equations(sparse_ratings, ["asin"], rank))

    def _whole_reviewers(self, sums: DataFrame) -> DataFrame:
        sums = sums.drop("block")
        if self._by_reviewer.hot is None:
            return sums
        # Hot reviewers are salted across several blocks, so merge their partial sums.
        return sums.groupBy("reviewer_id").sum(*sums.columns[1:]).toDF(*sums.columns)

    def _join_items(self, ratings: DataFrame, item_blocks: DataFrame) -> DataFrame:
        replicated = item_blocks.withColumn("block", F.explode("blocks")).drop("blocks")
        return self._join(ratings, replicated, "asin")

    def _join_reviewers(self, ratings: DataFrame, reviewers: DataFrame) -> DataFrame:
        replicated = self._with_block(self._by_reviewer.replicate(reviewers))
        return self._join(ratings, replicated, "reviewer_id", SALT_COLUMN)

    def _with_block(self, salted: DataFrame) -> DataFrame:
        return salted.withColumn(
            "block", hash_slot(self._n_blocks, "reviewer_id", SALT_COLUMN)
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, "block")

    def _join(self, ratings: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
        return ratings.join(self._dealt(lookup).hint("shuffle_hash"), ["block", *on])


def _aggregate_block_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the rating count ``n`` and residual sum ``total`` per block and key."""
    return ratings.groupBy("block", key).agg(
        F.count("*").alias("n"), F.sum("rest").alias("total")
    )


def _regularized_bias_expr() -> Column:
    return (F.col("total") / (F.col("n") + SHRINKAGE)).alias("bias")


def _build_normal_equations(
    ratings: DataFrame, group_by: list[str], rank: int
) -> DataFrame:
    """Compute each group's count, right-hand side and Gram matrix.

    ``ratings`` must already be joined with the factors held fixed in this ALS step.
    """
    rhs = (f"sum(factors[{i}] * rest) AS b{i}" for i in range(rank))
    upper = zip(*np.triu_indices(rank))
    gram = (f"sum(factors[{i}] * factors[{j}]) AS a{i}_{j}" for i, j in upper)
    return ratings.groupBy(*group_by).agg(*map(F.expr, ["count(*) AS n", *rhs, *gram]))


def _solve_normal_equations(
    sums: DataFrame, rank: int, regularization: float
) -> DataFrame:
    """Solve the systems from ``_build_normal_equations`` and materialize each key's ``factors``."""
    upper = np.triu_indices(rank)
    key, n, *terms = (f"`{name}`" for name in sums.columns)
    rhs, gram = (
        F.expr(f"array({', '.join(cols)})") for cols in (terms[:rank], terms[rank:])
    )

    @F.arrow_udf("array<double>")
    def solve_batch(counts: pa.Array, grams: pa.Array, targets: pa.Array) -> pa.Array:
        lhs = np.empty((len(counts), rank, rank))
        lhs[:, upper[0], upper[1]] = lhs[:, upper[1], upper[0]] = to_matrix(grams)
        lhs += regularization * counts.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(lhs, to_matrix(targets)[:, :, None])[:, :, 0]
        return to_matrix_rows(factors)["cells"]

    return materialize(sums.select(key, solve_batch(n, gram, rhs).alias("factors")))
