"""Frequent itemset and association rule mining over co-rated items.

Itemsets are extended one item at a time, as in Eclat (Zaki, 2000). Each frequent itemset is tracked
with its supporting reviewers, those who rated every item in it. Two itemsets that differ only in
their last item form a larger candidate, supported by the intersection of their reviewers.

A reviewer's itemsets with a common prefix are therefore stored as a list of suffixes (last items)
and paired locally. Long lists are split into tiles, and candidates with zero support are never
generated. Items are encoded as integers, rarest first, to keep popular items out of the prefixes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.operators.ratings import UtilityMatrix
from starsift.operators.relational import with_global_row_number
from starsift.operators.skew import KeySplit, join_skewed, with_key_stats
from starsift.session import configured
from starsift.sources.scratch import materialize, drop_scratch_tables

MIN_REVIEWERS = 25
# Above this many itemsets per reviewer and prefix, pairing is split into tiles of about this width.
ITEMSETS_PER_TILE = 1000
# Suffix lists are compact on disk but explode into many pairs, so limit the bytes read per task.
LIST_SPLIT_BYTES = 2 * 2**20

_PREFIX_EXPR = "slice(items, 1, size(items) - 1)"


def find_frequent_itemsets(
    matrix: UtilityMatrix,
    min_reviewers: int = MIN_REVIEWERS,
    tile_size: int = ITEMSETS_PER_TILE,
) -> DataFrame:
    """Return every itemset rated in full by at least ``min_reviewers`` reviewers.

    Output columns are ``asins`` (sorted ascending) and the support count ``n_reviewers``. Single
    items are included, and itemset size is unbounded.

    The few most active reviewers are excluded from candidate generation, since any frequent itemset
    is also generated by other reviewers. Their support is then counted for those candidates only.
    """
    if min_reviewers < 1:
        raise ValueError(f"min_reviewers must be at least 1, got {min_reviewers}")
    hot_reviewers = matrix.ratings.filter(f"n_rated > {tile_size:d}").select(
        "reviewer_id", "n_rated"
    )
    ranked_reviewers = hot_reviewers.distinct().orderBy(
        F.desc("n_rated"), "reviewer_id"
    )
    deferred_ids = [
        row.reviewer_id for row in ranked_reviewers.take(min_reviewers // 2)
    ]

    ranked_items = with_global_row_number(
        matrix.items.select("asin", "n"), ["n", "asin"], "item"
    )
    item_ids = materialize(ranked_items.selectExpr("asin", "int(item) AS item"))
    occurrences = matrix.by_item.join(matrix.ratings, item_ids).selectExpr(
        "reviewer_id", "n_rated", "array(item) AS items"
    )
    levels = [_filter_frequent_itemsets(occurrences, min_reviewers)]
    scratch_tables = []
    is_deferred = F.col("reviewer_id").isin(deferred_ids)
    with configured(
        occurrences.sparkSession,
        {"spark.sql.files.maxPartitionBytes": LIST_SPLIT_BYTES},
    ):
        while not (extendable := _filter_extendable_itemsets(levels[-1])).isEmpty():
            split = KeySplit.measure(extendable, "items", ["reviewer_id"])
            reviewer_itemsets = split.join(occurrences, extendable.drop("n"))
            suffix_lists = _collect_suffixes_by_prefix(
                reviewer_itemsets.filter(~is_deferred), tile_size
            )
            occurrences, stale_tables, scratch_tables = (
                _generate_candidate_itemsets(suffix_lists),
                scratch_tables,
                [suffix_lists],
            )
            if deferred_ids:
                deferred_itemsets = materialize(reviewer_itemsets.filter(is_deferred))
                candidates = _filter_frequent_itemsets(
                    occurrences, min_reviewers - len(deferred_ids)
                )
                occurrences = occurrences.unionByName(
                    _match_itemsets_to_reviewers(candidates, deferred_itemsets)
                )
                scratch_tables += [deferred_itemsets, candidates]
            drop_scratch_tables(extendable, *stale_tables)
            levels.append(_filter_frequent_itemsets(occurrences, min_reviewers))
    decoded = _decode_itemsets(reduce(DataFrame.union, levels), item_ids)
    drop_scratch_tables(extendable, item_ids, *scratch_tables, *levels)
    return decoded


def generate_association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Generate a rule ``given_asins -> asin`` for each item of every itemset of size two or more.

    ``n_reviewers`` is the support count of the full itemset. ``confidence`` divides it by the
    support count of ``given_asins``. ``lift`` is the confidence divided by the fraction of all
    ``n_baskets`` reviewers who rated ``asin``.
    """
    rules = (
        itemsets.filter("size(asins) > 1")
        .withColumn("asin", F.explode("asins"))
        .selectExpr("array_remove(asins, asin) AS given_asins", "asin", "n_reviewers")
    )
    antecedents = itemsets.toDF("given_asins", "n_given")
    singletons = itemsets.filter("size(asins) = 1").selectExpr(
        "asins[0]", "n_reviewers"
    )
    rules = join_skewed(rules, antecedents, "given_asins", ["asin"])
    return join_skewed(
        rules, singletons.toDF("asin", "n_alone"), "asin", ["given_asins"]
    ).selectExpr(
        "given_asins",
        "asin",
        "n_reviewers",
        "n_reviewers / n_given AS confidence",
        f"n_reviewers / n_given * {n_baskets:d} / n_alone AS lift",
    )


def mine_co_rating_rules(
    matrix: UtilityMatrix, min_reviewers: int = MIN_REVIEWERS
) -> DataFrame:
    """Mine association rules from all frequent itemsets. Each reviewer in ``matrix`` is a basket."""
    n_baskets = matrix.ratings.select("reviewer_id").distinct().count()
    return generate_association_rules(
        find_frequent_itemsets(matrix, min_reviewers), n_baskets
    )


def _filter_frequent_itemsets(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Materialize the itemsets whose support count ``n`` is at least ``min_support``."""
    counts = occurrences.groupBy("items").agg(F.count("*").alias("n"))
    return materialize(counts.filter(F.col("n") >= min_support))


def _filter_extendable_itemsets(itemsets: DataFrame) -> DataFrame:
    """Materialize the itemsets that share a prefix with another and can therefore be extended.

    Adds ``n_siblings``, the number of itemsets with that prefix.
    """
    prefixed = itemsets.withColumn("prefix", F.expr(_PREFIX_EXPR))
    n_siblings = F.expr("count(*) n_siblings")
    extendable = with_key_stats(
        prefixed, "prefix", n_siblings, spread_by=["items"], min_rows=2
    )
    return materialize(extendable.drop("prefix"))


def _collect_suffixes_by_prefix(
    reviewer_itemsets: DataFrame, tile_size: int
) -> DataFrame:
    """Materialize the suffixes (``lasts``), sorted ascending, for each reviewer and ``prefix``.

    Suffixes spanning several tiles produce one list per tile, plus one list flagged ``across`` for
    each pair of tiles.
    """
    n_tiles = F.expr(f"ceil(least(n_rated, n_siblings) / {tile_size:d})")
    suffixes = reviewer_itemsets.withColumn("n_tiles", n_tiles).selectExpr(
        "reviewer_id",
        "n_rated",
        "n_tiles",
        f"{_PREFIX_EXPR} AS prefix",
        "element_at(items, -1) AS last",
    )
    tiled = suffixes.select(
        "*",
        _tile_id_expr("last").alias("own"),
        explode_slots(F.col("n_tiles")).alias("other"),
    )
    tile_pair = F.least("own", "other").alias("low"), F.greatest("own", "other").alias(
        "high"
    )
    suffix_lists = (
        tiled.groupBy("reviewer_id", "n_rated", "prefix", "n_tiles", *tile_pair)
        .agg(F.expr("sort_array(collect_list(last)) AS lasts"))
        .filter("size(lasts) > 1")
        .withColumn("across", F.expr("low != high"))
    )
    return materialize(
        suffix_lists.drop("low", "high"), **{"parquet.block.size": LIST_SPLIT_BYTES}
    )


def _generate_candidate_itemsets(suffix_lists: DataFrame) -> DataFrame:
    """Generate each reviewer's (k+1)-itemsets by pairing their k-itemsets that share a prefix."""
    return (
        suffix_lists.selectExpr("*", "posexplode(lasts) AS (place, a)")
        .selectExpr("*", "explode(slice(lasts, place + 2, size(lasts))) AS b")
        .filter(~F.col("across") | (_tile_id_expr("a") != _tile_id_expr("b")))
        .selectExpr("reviewer_id", "n_rated", "concat(prefix, array(a, b)) AS items")
    )


def _tile_id_expr(item_col: str) -> Column:
    return hash_slot(F.col("n_tiles"), item_col)


def _decode_itemsets(itemsets: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Map item IDs back to ``asins``, sorted ascending, and materialize with ``n_reviewers``."""
    members = join_skewed(
        itemsets.withColumn("item", F.explode("items")), item_ids, "item", ["items"]
    )
    decoded = members.groupBy("items", "n").agg(
        F.expr("sort_array(collect_list(asin)) AS asins")
    )
    return materialize(decoded.selectExpr("asins", "n AS n_reviewers"))


def _match_itemsets_to_reviewers(
    candidates: DataFrame, reviewer_itemsets: DataFrame
) -> DataFrame:
    """Match each candidate to the given reviewers who support both of its parent itemsets."""
    parents_expr = f"array({_PREFIX_EXPR}, array_remove(items, element_at(items, -2)))"
    parent_itemsets = candidates.selectExpr(
        "items AS larger", f"explode({parents_expr}) AS items"
    )
    return (
        join_skewed(parent_itemsets, reviewer_itemsets, "items", ["larger"])
        .groupBy("reviewer_id", "n_rated", "larger")
        .count()
        .filter("count = 2")
        .selectExpr("reviewer_id", "n_rated", "larger AS items")
    )
