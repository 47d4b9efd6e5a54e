"""Rating history with validity intervals (SCD Type 2) and point-in-time statistics.

Item and reviewer statistics are running sums of deltas: each rating minus the one it replaces.
The cost therefore scales with the number of ratings, without rescanning the history for each one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.exact import (
    mean_from_tier_sums,
    tier_contribution,
    magnitude_tier,
)
from starsift.operators.ordered import (
    following,
    previous,
    with_window_measures,
    sum_before,
)
from starsift.operators.ratings import RATING_KEYS, extract_valid_ratings
from starsift.operators.skew import KeySplit
from starsift.sources.scratch import materialize

HISTORY_SCHEMA = (
    "reviewer_id string, asin string, version int, rating double, valid_from bigint, "
    "valid_to bigint, item_n bigint, item_mean double, reviewer_n bigint, reviewer_mean double"
)


def rating_history(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewer, item and review time, keeping the highest ``rating``.

    ``version`` numbers each reviewer-item pair's rows from 1, null timestamps first. A row is valid
    from ``valid_from`` until ``valid_to``, which is null for the latest version.

    ``item_n, item_mean, reviewer_n`` and ``reviewer_mean`` summarize the ratings valid immediately
    before ``valid_from``, excluding any with the same or a later timestamp. A mean is null when
    there are no prior ratings.
    """
    versions = (
        extract_valid_ratings(reviews)
        .groupBy(*RATING_KEYS, F.col("unix_review_time").alias("valid_from"))
        .agg(F.max("rating").alias("rating"))
    )
    linked_versions = materialize(
        with_window_measures(
            versions,
            RATING_KEYS,
            ["valid_from"],
            n_earlier=sum_before(F.lit(1)),
            valid_to=following("valid_from"),
            replaced=previous("rating"),
        )
    )
    tier_rows = linked_versions.select(magnitude_tier("rating")).distinct().collect()
    tiers = sorted(tier for (tier,) in tier_rows) or [0]
    history = linked_versions.selectExpr(
        *RATING_KEYS,
        "int(n_earlier + 1) AS version",
        "rating",
        "valid_from",
        "valid_to",
    )
    for entity, key, other_key in (
        ("item", "asin", "reviewer_id"),
        ("reviewer", "reviewer_id", "asin"),
    ):
        prior_stats = materialize(
            _compute_prior_rating_stats(linked_versions, key, tiers)
        )
        split = KeySplit.measure(prior_stats, "moment", [other_key], "n_versions")
        entity_stats = prior_stats.selectExpr(
            "moment", f"n AS {entity}_n", f"mean AS {entity}_mean"
        )
        keyed_history = history.withColumn("moment", F.struct(key, "valid_from"))
        history = split.join(keyed_history, entity_stats).drop("moment")
    return history


def get_ratings_as_of(history: DataFrame, timestamp: int) -> DataFrame:
    """Return the ratings valid at a Unix timestamp, as input for ``UtilityMatrix.from_latest``.

    Includes ratings given exactly at ``timestamp`` and ratings with a null timestamp.
    """
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    snapshot = history.filter(has_started & not_expired)
    return snapshot.selectExpr(*RATING_KEYS, "rating", "valid_from AS unix_review_time")


def _compute_prior_rating_stats(
    versions: DataFrame, key: str, tiers: Sequence[int]
) -> DataFrame:
    """Compute each key's rating count ``n`` and ``mean`` just before each of its timestamps.

    ``moment`` is the (key, timestamp) join key, and ``n_versions`` counts the versions sharing it.
    """
    total_cols = {tier: f"total_{tier}" for tier in tiers}
    deltas = versions.groupBy(key, "valid_from").agg(
        F.count("*").alias("n_versions"),
        F.count_if(F.isnull("replaced")).alias("added_n"),
        *(
            (
                F.sum(
                    tier_contribution("rating", tier)
                    - tier_contribution("replaced", tier)
                )
            ).alias(f"added_{name}")
            for tier, name in total_cols.items()
        ),
    )
    running_sums = {
        name: sum_before(f"added_{name}") for name in ("n", *total_cols.values())
    }
    mean = mean_from_tier_sums(
        {tier: F.col(name) for tier, name in total_cols.items()}, F.col("n")
    )
    return with_window_measures(deltas, [key], ["valid_from"], **running_sums).select(
        F.struct(key, "valid_from").alias("moment"),
        "n_versions",
        "n",
        mean.alias("mean"),
    )
