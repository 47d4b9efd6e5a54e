"""Incrementally maintain the support counts and item means of a stored utility matrix.

Ratings are upserted but never deleted, so an item or reviewer that has reached minimum support
stays qualified. Each batch of changes goes through the item filter, then the reviewer filter. Each
filter emits the changes for previously qualified keys, and all ratings for newly qualified keys.

A *change* is a ``reviewer_id, asin, rating`` row that is added (``n`` is 1) or retracted (-1).
Target items and their reviewers are flagged as ``watched``. They are aggregated with the changes as
rows whose ``n`` is 0, so looking them up and computing their support needs no extra pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ratings import (
    RATING_KEYS,
    Rules,
    Targets,
    UtilityMatrix,
    build_targets_df,
)
from starsift.operators.skew import KeySplit
from starsift.sources.scratch import is_broadcastable, materialize
from starsift.sources.store import DELETED, Store, Table

ITEM_SUPPORT = Table("item_support", "asin string, n bigint", ("asin",))
REVIEWER_SUPPORT = Table(
    "reviewer_support", "reviewer_id string, n bigint", ("reviewer_id",)
)
# Store counts per rating instead of sums, so rounding errors do not accumulate across batches.
RATING_COUNTS = Table(
    "rating_tallies", "asin string, rating double, n bigint", ("asin", "rating")
)


def update_utility_matrix(
    store: Store,
    previous_ratings: DataFrame,
    current_ratings: DataFrame,
    changes: DataFrame,
    targets: Targets,
    thresholds: Rules,
) -> UtilityMatrix:
    """Update the stored counts and return the submatrix needed for the targets' recommendations.

    ``previous_ratings`` and ``current_ratings`` are full snapshots before and after ``changes``.
    Each is scanned once, and is not shuffled as long as the set of lookup keys is small.
    """
    targets = build_targets_df(store.spark, targets)
    changes = _filter_items(
        store, previous_ratings, changes, targets, thresholds.min_item_reviewers
    )
    changes, watched_ratings = _filter_reviewers(
        store, current_ratings, changes, thresholds
    )
    _upsert_counts(store, RATING_COUNTS, changes)
    # There are few count rows per item, so filtering them is not worth shuffling the ratings.
    if is_broadcastable(watched_ratings):
        rating_counts = store.lookup(RATING_COUNTS, watched_ratings.select("asin"))
    else:
        rating_counts = store.read(RATING_COUNTS)
    return UtilityMatrix(watched_ratings, thresholds, rating_counts)


def _filter_items(
    store: Store,
    previous_ratings: DataFrame,
    changes: DataFrame,
    targets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Filter changes by item support, and add all ratings of qualified targets as ``watched``.

    A newly qualified item's ratings come from its changes plus a backfill of its few previous ones.
    """
    item_deltas = changes.selectExpr("asin", "n", "false AS watched")
    item_deltas = item_deltas.union(targets.selectExpr("asin", "0", "true"))
    items = _update_and_filter_support(store, ITEM_SUPPORT, item_deltas, min_support)
    item_split = KeySplit.measure(items, "asin", RATING_KEYS, "support")
    matched = item_split.join(
        previous_ratings.select(*RATING_KEYS, "rating"),
        items.filter("risen OR watched"),
    )
    backfill = materialize(
        matched.selectExpr(*RATING_KEYS, "rating", "int(risen) AS n", "watched")
    )
    return item_split.join(changes, items.select("asin", "watched")).unionByName(
        backfill
    )


def _filter_reviewers(
    store: Store, current_ratings: DataFrame, changes: DataFrame, thresholds: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the changes that pass the reviewer filter, and watched reviewers' qualified ratings.

    The ratings include their reviewer's ``n_rated``. Both share one scan of ``current_ratings``.
    """
    reviewers = _update_and_filter_support(
        store, REVIEWER_SUPPORT, changes, thresholds.min_reviewer_items
    )
    reviewer_split = KeySplit.measure(reviewers, "reviewer_id", RATING_KEYS, "support")
    items = materialize(
        store.read(ITEM_SUPPORT).filter(F.col("n") >= thresholds.min_item_reviewers)
    )
    item_split = KeySplit.measure(items, "asin", ["reviewer_id"])
    lookup_reviewers = materialize(reviewers.filter("risen OR watched"))
    matched = reviewer_split.join(
        current_ratings.select(*RATING_KEYS, "rating"), lookup_reviewers
    )
    matched = materialize(item_split.join(matched, items, "left_semi"))

    qualified_changes = matched.filter("risen").selectExpr(
        *RATING_KEYS, "rating", "1 AS n"
    )
    already_qualified = reviewers.filter("NOT risen")
    if not already_qualified.isEmpty():
        changes = changes.filter("n != 0").drop("watched")
        qualified_changes = qualified_changes.unionByName(
            reviewer_split.join(changes, already_qualified, "left_semi")
        )
    return qualified_changes, matched.filter("watched").selectExpr(
        *RATING_KEYS, "rating", "support AS n_rated"
    )


def _update_and_filter_support(
    store: Store, table: Table, changes: DataFrame, min_support: int
) -> DataFrame:
    """Update support counts and return the affected keys whose ``support`` meets ``min_support``.

    Each key has a ``watched`` flag, and a ``risen`` flag that is true if it has newly qualified.
    """
    counts = _upsert_counts(store, table, changes, F.expr("any(watched) AS watched"))
    return counts.filter(F.col("n") >= min_support).selectExpr(
        *table.keys, "n AS support", f"before < {min_support:d} AS risen", "watched"
    )


def _upsert_counts(
    store: Store, table: Table, changes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Apply changes to stored counts and return each affected key's ``n`` and ``before`` counts.

    ``extra_aggs`` are additional aggregates over a key's changes. They are returned but not stored.
    """
    deltas = materialize(
        changes.groupBy(*table.keys).agg(F.sum("n").alias("added"), *extra_aggs)
    )
    stored = store.lookup(table, deltas.select(*table.keys))
    counts = materialize(
        deltas.join(stored, list(table.keys), "left").selectExpr(
            *deltas.drop("added").columns,
            "coalesce(n, 0) AS before",
            "coalesce(n, 0) + added AS n",
        )
    )
    store.upsert(
        table, counts.filter("n != before").withColumn(DELETED, F.col("n") == 0)
    )
    return counts
