"""The reviewer-item utility matrix in long format, with one row per rating."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite
from starsift.operators.relational import get_latest_per_key
from starsift.operators.skew import KeySplit, broadcast_if_small, with_key_stats
from starsift.sources.scratch import (
    is_broadcastable,
    materialize,
    drop_scratch_tables,
    materialize_unless_broadcastable,
)

RATING_KEYS = ("reviewer_id", "asin")
RATING_SCHEMA = (
    "reviewer_id string, asin string, rating double, unix_review_time bigint"
)

Targets = DataFrame | Iterable[str]


@dataclass(frozen=True)
class Rules:
    """Minimum support and neighbourhood size thresholds for the recommender."""

    min_item_reviewers: int = 25
    min_reviewer_items: int = 5
    min_co_raters: int = 2
    max_neighbors: int = 50
    min_rated_neighbors: int = 2

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value < 1:
                raise ValueError(f"{name} must be at least 1, got {value}")


DEFAULT_THRESHOLDS = Rules()


def extract_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Extract ratings from reviews with a non-null reviewer and item and a finite ``rating``."""
    ratings = reviews.filter("reviewer_id IS NOT NULL AND asin IS NOT NULL").selectExpr(
        *RATING_KEYS, "overall AS rating", "unix_review_time"
    )
    return ratings.filter(is_finite("rating"))


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest rating per reviewer and item.

    Null timestamps sort as oldest, and ties go to the highest rating.
    """
    return get_latest_per_key(
        extract_valid_ratings(reviews), RATING_KEYS, ["unix_review_time", "rating"]
    )


def filter_by_min_support(
    ratings: DataFrame, thresholds: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep items with enough reviewers, then reviewers with enough of the remaining items.

    Each filter runs once, so an item can end up below its threshold; ``rating_core`` iterates to
    convergence. The added ``n_rated`` column counts each reviewer's retained ratings. ``ratings``
    holds the latest ratings and is scanned three times, so it should be materialized.
    """
    supported_item_ratings = with_key_stats(
        ratings,
        "asin",
        spread_by=["reviewer_id"],
        min_rows=thresholds.min_item_reviewers,
    )
    return with_key_stats(
        supported_item_ratings,
        "reviewer_id",
        F.count("*").alias("n_rated"),
        spread_by=["asin"],
        min_rows=thresholds.min_reviewer_items,
    )


@dataclass(frozen=True)
class UtilityMatrix:
    """The materialized output of ``filter_by_min_support``, with item statistics shared across jobs.

    If ``ratings`` covers only a subset of reviewers, the statistics come from the full matrix's
    ``tallies``: partial counts ``n`` per ``asin`` and ``rating``.
    """

    ratings: DataFrame
    rules: Rules = DEFAULT_THRESHOLDS
    tallies: DataFrame | None = None

    @classmethod
    def from_reviews(
        cls, reviews: DataFrame, thresholds: Rules = DEFAULT_THRESHOLDS
    ) -> "UtilityMatrix":
        """Build the matrix from reviews in a single scan of the input."""
        return cls.from_latest(materialize(latest_ratings(reviews)), thresholds)

    @classmethod
    def from_latest(
        cls, ratings: DataFrame, thresholds: Rules = DEFAULT_THRESHOLDS
    ) -> "UtilityMatrix":
        """Build the matrix from a materialized table of latest ratings."""
        return cls(materialize(filter_by_min_support(ratings, thresholds)), thresholds)

    @classmethod
    def around(
        cls, ratings: DataFrame, targets: Targets, thresholds: Rules
    ) -> "UtilityMatrix":
        """Build a partial matrix from the latest ratings of reviewers who rated a target.

        Only these ratings need to be materialized to compute the targets' similarities.
        """
        supported_ratings = filter_by_min_support(ratings, thresholds)
        target_reviewers = materialize(
            select_targets(supported_ratings, targets)
            .select("reviewer_id", "n_rated")
            .distinct()
        )
        split = KeySplit.measure(target_reviewers, "reviewer_id", ["asin"], "n_rated")
        rating_counts = supported_ratings.selectExpr("asin", "rating", "1 AS n")
        return cls(
            materialize(split.join(supported_ratings, target_reviewers, "left_semi")),
            thresholds,
            rating_counts,
        )

    @cached_property
    def items(self) -> DataFrame:
        """The rating count ``n`` and ``mean`` rating per ``asin``."""
        rating_counts = self.tallies or self.ratings.withColumn("n", F.lit(1))
        stats = F.expr("sum(n) AS n"), F.expr("sum(n * rating) / sum(n) AS mean")
        return materialize_unless_broadcastable(
            rating_counts.groupBy("asin").agg(*stats)
        )

    @cached_property
    def by_item(self) -> KeySplit:
        """The salting strategy for joining ratings on ``asin`` without skew from popular items."""
        if is_broadcastable(self.ratings):
            return KeySplit("asin")
        return KeySplit.measure(self.items, "asin", ["reviewer_id"])


def build_targets_df(spark: SparkSession, targets: Targets) -> DataFrame:
    """Return the non-null ``asin`` values of a DataFrame or list of targets, keeping duplicates."""
    if isinstance(targets, str):
        raise TypeError("expected a DataFrame or a list of item ids, got one string")
    if not isinstance(targets, DataFrame):
        targets = spark.createDataFrame(
            pa.table({"asin": pa.array(list(targets), pa.string())})
        )
    return targets.select("asin").filter("asin IS NOT NULL")


def select_targets(items: DataFrame, targets: Targets) -> DataFrame:
    """Filter rows to the target items. IDs must match exactly, and unknown IDs are ignored."""
    return items.join(
        build_targets_df(items.sparkSession, targets), "asin", "left_semi"
    )


def with_latest_rating(ratings: DataFrame) -> DataFrame:
    """Add the reviewer's ``newest_asin`` and ``newest_rating``; ties go to the larger asin.

    Holding out this rating gives a temporal train/test split for each reviewer.
    """
    latest_sql = "max(struct(unix_review_time, asin, rating))"
    return with_key_stats(
        ratings,
        "reviewer_id",
        F.expr(f"{latest_sql}.asin AS newest_asin"),
        F.expr(f"{latest_sql}.rating AS newest_rating"),
        spread_by=["asin"],
    )


def rating_core(matrix: UtilityMatrix) -> DataFrame:
    """Return the k-core: the largest set of ratings where all items and reviewers meet minimum support.

    Items and reviewers are pruned alternately. Each iteration joins the ratings only to the keys
    that just fell below their threshold and subtracts those ratings from the other side's counts,
    so the ratings are scanned but never rewritten.
    """
    ratings = matrix.ratings.select(*RATING_KEYS, "rating")
    thresholds = matrix.rules
    min_support = {
        "asin": thresholds.min_item_reviewers,
        "reviewer_id": thresholds.min_reviewer_items,
    }
    support = {
        "asin": matrix.items.select("asin", "n"),
        "reviewer_id": ratings.groupBy("reviewer_id").agg(F.count("*").alias("n")),
    }
    key = "asin"
    other_key = "reviewer_id"
    scratch_tables = []
    while n_pruned := (
        pruned_keys := support[key].filter(F.col("n") < min_support[key])
    ).count():
        pruned_ratings = ratings.join(
            broadcast_if_small(pruned_keys, n_pruned), key, "left_semi"
        )
        deltas = support[other_key].unionByName(
            pruned_ratings.select(other_key, F.lit(-1).alias("n"))
        )
        counts = deltas.groupBy(other_key).agg(F.sum("n").alias("n"))
        # Previously pruned keys have negative counts here, and keys at 0 affect no other counts.
        support[other_key] = materialize(counts.filter("n > 0"))
        support[key] = support[key].filter(F.col("n") >= min_support[key])
        scratch_tables.append(support[other_key])
        drop_scratch_tables(*scratch_tables[-3:-2])
        key, other_key = other_key, key

    for key, other_key in (RATING_KEYS, RATING_KEYS[::-1]):
        split = KeySplit.measure(support[key], key, [other_key])
        ratings = split.join(ratings, support[key].select(key), "left_semi")
    return ratings.select(*RATING_KEYS, "rating")
