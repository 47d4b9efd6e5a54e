"""Item-item similarity from the ratings of common reviewers.

Similarity is the cosine of two items' mean-centred ratings over their common reviewers, rounded to
2 decimals. Each item's mean covers all its ratings, so this is not the Pearson correlation of the
co-ratings. Signs, ranks and weights are all based on the rounded value.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.functions.numeric import round2
from starsift.operators.graph import connected_components
from starsift.operators.ratings import Targets, UtilityMatrix, select_targets
from starsift.operators.relational import get_top_k_per_group
from starsift.sources.scratch import (
    materialize,
    drop_scratch_tables,
    materialize_unless_broadcastable,
)

# Reviewers with more ratings than this are self-joined in square tiles of about this side length.
RATINGS_PER_TILE = 1000

FAMILY_MIN_CO_RATERS = 10
FAMILY_MIN_SIMILARITY = 0.8

APPROX_QUALITY = 0.9
# Rate (1 in N) and (min, max) size of the pilot sample that the approximate search scores exactly.
PILOT_ONE_IN, PILOT_ITEMS = 64, (64, 1024)
# Quality on the pilot sample must exceed the requested quality by this many standard errors.
PILOT_MARGIN = 3
# An item's grade is its join cost on a log scale; doubling the cost adds this many grades.
GRADES_PER_DOUBLING = 4

_UNIQUE_PAIR_CONDITION = "a.asin < b.asin"


class CoRatings:
    """Aggregates ratings over the common reviewers of each item pair.

    This is a sparse matrix product, with two skew optimisations that do not affect the result:

    * A hot reviewer's self-join is split into tiles that are distributed across tasks.
    * The reviewer with the most ratings is excluded from the join. A pair needs a second common
      reviewer, so the join still produces it, and the missing term is added only to those pairs.
    """

    def __init__(
        self, matrix: UtilityMatrix, tile_ratings: int = RATINGS_PER_TILE
    ) -> None:
        counts = matrix.ratings.select("reviewer_id", "n_rated")
        hot_reviewers = counts.filter(f"n_rated > {tile_ratings:d}")
        self._busiest = hot_reviewers.orderBy(F.desc("n_rated"), "reviewer_id").first()
        self._ratings, self.items = _isolate_hot_reviewer(matrix, self._busiest)
        self._matrix = matrix
        self._n_tiles = F.expr(f"ceil(n_rated / {tile_ratings:d})")

    def sums(
        self,
        left_items: DataFrame,
        right_items: DataFrame,
        condition: str,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the ``find_co_rated_pairs`` sums between two subsets of ``items``.

        The subsets may have extra columns. Pairs must match on the additional join keys ``on`` and
        satisfy the SQL ``condition``, which refers to the left side as ``a`` and the right as ``b``.
        """
        left = self._tiled(left_items, "tile_row", "tile_column").alias("a")
        right = self._tiled(right_items, "tile_column", "tile_row").alias("b")
        if self._busiest:
            # Force a sort-merge join even on small inputs: tiles need a shuffle to distribute work.
            right = right.hint("merge")
        joined = left.join(right, ["reviewer_id", "tile_row", "tile_column", *on])
        terms = joined.filter(condition).selectExpr(
            "a.asin",
            "b.asin AS other_asin",
            "a.centred AS x",
            "b.centred AS y",
            "IF(b.busiest IS NULL, NULL, a.busiest) AS busiest_x",
            "IF(a.busiest IS NULL, NULL, b.busiest) AS busiest_y",
        )
        return (
            terms.groupBy("asin", "other_asin", "busiest_x", "busiest_y")
            .agg(
                F.expr("count(*) + IF(busiest_x IS NULL, 0, 1) AS n_common"),
                F.expr("sum(x * y) + coalesce(busiest_x * busiest_y, 0) AS products"),
                F.expr("sum(x * x) + coalesce(busiest_x * busiest_x, 0) AS squares"),
                F.expr(
                    "sum(y * y) + coalesce(busiest_y * busiest_y, 0) AS other_squares"
                ),
            )
            .filter(f"n_common >= {self._matrix.rules.min_co_raters:d}")
            .drop("busiest_x", "busiest_y")
        )

    def all_pairs(self) -> DataFrame:
        """Compute the sums once per unordered item pair, with the smaller asin first."""
        return self.sums(self.items, self.items, _UNIQUE_PAIR_CONDITION)

    def _tiled(
        self, items: DataFrame, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        return self._matrix.by_item.join(self._ratings, items).select(
            "*",
            hash_slot(self._n_tiles, "asin").alias(hashed_col),
            explode_slots(self._n_tiles).alias(replicated_col),
            _mean_centre("rating").alias("centred"),
            _mean_centre("busiest_rating").alias("busiest"),
        )


def find_co_rated_pairs(
    matrix: UtilityMatrix,
    targets: Targets | None = None,
    partners: Targets | None = None,
    tile_ratings: int = RATINGS_PER_TILE,
) -> DataFrame:
    """Find target-partner pairs with enough common reviewers, excluding self-pairs.

    Returns ``asin, other_asin, n_common`` and the centred ratings' ``products``, ``squares`` and
    ``other_squares``, summed over the common reviewers. For ``targets`` and ``partners``, None means
    all items. If both are None, each pair is aggregated once and emitted in both directions.
    """
    co_ratings = CoRatings(matrix, tile_ratings)
    if targets is None and partners is None:
        return _symmetrize_pairs(co_ratings.all_pairs())
    join_sides = (
        (
            co_ratings.items
            if selection is None
            else materialize_unless_broadcastable(
                select_targets(co_ratings.items, selection)
            )
        )
        for selection in (targets, partners)
    )
    return co_ratings.sums(*join_sides, "a.asin != b.asin")


def compute_item_similarity(pairs: DataFrame) -> DataFrame:
    """Compute each pair's cosine ``sim``; null if either item's co-ratings all equal its mean."""
    cosine = F.expr("try_divide(products, sqrt(squares) * sqrt(other_squares))")
    return pairs.select("asin", "other_asin", "n_common", round2(cosine).alias("sim"))


def filter_positive_similarities(similarities: DataFrame) -> DataFrame:
    """Keep pairs of distinct items whose rounded similarity is defined and positive."""
    return similarities.filter("asin != other_asin AND sim > 0 AND NOT isnan(sim)")


def get_top_neighbors(similarities: DataFrame, k: int) -> DataFrame:
    """Return each item's top k neighbours with a 1-based ``rank``; break ties by ascending asin."""
    top_k = get_top_k_per_group(
        similarities, ["asin"], [F.desc("sim"), "other_asin"], k
    )
    return top_k.selectExpr(
        "asin", "other_asin AS neighbor_asin", "rank", "sim", "n_common"
    )


def item_neighbors(
    matrix: UtilityMatrix,
    targets: Targets | None = None,
    partners: Targets | None = None,
) -> DataFrame:
    """Find the nearest neighbours of ``targets``, or of all items if None.

    Returns ``asin, neighbor_asin, rank, sim, n_common``.
    """
    similarities = compute_item_similarity(
        find_co_rated_pairs(matrix, targets, partners)
    )
    return get_top_neighbors(
        filter_positive_similarities(similarities), matrix.rules.max_neighbors
    )


def approx_item_neighbors(
    matrix: UtilityMatrix, quality: float = APPROX_QUALITY
) -> DataFrame:
    """Find approximate neighbours whose similarities sum to at least ``quality`` of the optimum.

    Items with many candidates are the most expensive, but any sample of those candidates contains
    good neighbours, so every item gets the same cost budget. An item over budget has its candidates
    halved, one hash bit at a time, until it fits. A single join computes the exact similarity of
    every pair sampled by either of its items.

    The budget is calibrated on a small random pilot sample, which is scored against all items to
    measure the quality loss at each budget. The smallest budget that meets ``quality`` with a
    safety margin is used. If neighbour lists are far from full, no pairs are pruned.
    """
    if not 0 < quality <= 1:
        raise ValueError(f"quality must be in (0, 1], got {quality}")
    co_ratings = CoRatings(matrix)
    k = matrix.rules.max_neighbors
    grade_expr = F.expr(f"int({GRADES_PER_DOUBLING} * log2(sum(n_rated))) AS grade")
    graded_items = materialize(
        co_ratings.items.join(matrix.ratings.groupBy("asin").agg(grade_expr), "asin")
    )
    counts_by_grade = dict(graded_items.groupBy("grade").count().collect())
    pilot_size = min(
        max(sum(counts_by_grade.values()) // PILOT_ONE_IN, PILOT_ITEMS[0]),
        PILOT_ITEMS[1],
    )
    pilot_items = (
        graded_items.orderBy(F.md5("asin"))
        .limit(pilot_size)
        .selectExpr("asin", "true AS pilot")
    )
    items = graded_items.join(F.broadcast(pilot_items), "asin", "left").fillna(
        {"pilot": False}
    )
    items = materialize(items)

    pilot_pairs = co_ratings.sums(
        items.filter("pilot"), items, f"NOT b.pilot OR {_UNIQUE_PAIR_CONDITION}"
    )
    pilot_pairs = materialize(pilot_pairs)
    budget = _find_min_budget(
        _compute_positive_similarities(pilot_pairs),
        items,
        max(counts_by_grade, default=0),
        k,
        quality,
    )
    sampling_levels = {
        max(grade - budget, 0) // GRADES_PER_DOUBLING for grade in counts_by_grade
    } or {0}
    non_pilot_items = items.filter("NOT pilot").withColumn(
        "halvings", F.expr(f"greatest(grade - {budget:d}, 0) DIV {GRADES_PER_DOUBLING}")
    )
    # Each pair is joined in the hash bucket of the item whose candidates are downsampled less.
    queries = non_pilot_items.withColumn("part", _part("halvings"))
    candidates = non_pilot_items.withColumn(
        "bits", F.explode(F.lit(sorted(sampling_levels)))
    ).filter("bits <= halvings")
    condition = f"a.halvings < b.halvings OR {_UNIQUE_PAIR_CONDITION}"
    sampled_pairs = co_ratings.sums(
        queries, candidates.withColumn("part", _part("bits")), condition, ["part"]
    )
    drop_scratch_tables(graded_items)
    return get_top_neighbors(
        _compute_positive_similarities(pilot_pairs.union(sampled_pairs)), k
    )


def cluster_item_families(
    matrix: UtilityMatrix,
    min_co_raters: int = FAMILY_MIN_CO_RATERS,
    min_similarity: float = FAMILY_MIN_SIMILARITY,
) -> DataFrame:
    """Cluster items into families, the connected components of the thresholded similarity graph.

    Returns ``asin, family, family_size``. A family is identified by its smallest asin. An item with
    no edges forms a singleton family.
    """
    edges = compute_item_similarity(CoRatings(matrix).all_pairs()).filter(
        (F.col("n_common") >= min_co_raters) & F.col("sim").between(min_similarity, 1)
    )
    components = connected_components(edges.select("asin", "other_asin"))
    return matrix.items.join(
        components, F.col("asin") == F.col("node"), "left"
    ).selectExpr(
        "asin",
        "coalesce(component, asin) AS family",
        "coalesce(size, 1) AS family_size",
    )


def _compute_positive_similarities(pairs: DataFrame) -> DataFrame:
    return filter_positive_similarities(
        compute_item_similarity(_symmetrize_pairs(pairs))
    )


def _part(bits_col: str) -> Column:
    """Return an item's bucket: its low ``bits_col`` hash bits, with a leading 1 to encode width."""
    return F.expr(
        f"pmod(xxhash64(asin), shiftleft(1L, int({bits_col}))) + shiftleft(1L, int({bits_col}))"
    )


def _find_min_budget(
    similarities: DataFrame, items: DataFrame, max_grade: int, k: int, quality: float
) -> int:
    """Find the lowest budget, as a grade, at which the pilot sample safely meets ``quality``."""
    grades = items.selectExpr("asin AS other_asin", "grade AS other_grade")
    hash_xor = f"(xxhash64(asin) ^ xxhash64(other_asin)) | {2**62}"
    shared_bits = f"bit_count((({hash_xor}) & -({hash_xor})) - 1)"
    # The minimum budget at which either item in a pair samples the other.
    min_budget = (
        f"least(grade, other_grade) + 1 - {GRADES_PER_DOUBLING} * ({shared_bits} + 1)"
    )
    order_by = [F.desc("sim"), "other_asin"]
    pairs = (
        similarities.join(F.broadcast(items.filter("pilot")), "asin")
        .join(grades, "other_asin")
        .selectExpr("asin", "other_asin", "sim", f"greatest({min_budget}, 0) AS needed")
    )
    top_pairs = get_top_k_per_group(pairs, ["asin", "needed"], order_by, k)
    pairs_by_budget = top_pairs.withColumn(
        "budget", F.explode(F.sequence("needed", F.lit(max_grade)))
    )
    neighbors = get_top_k_per_group(pairs_by_budget, ["asin", "budget"], order_by, k)
    totals = defaultdict(dict)
    for budget, asin, total in (
        neighbors.groupBy("budget", "asin").agg(F.sum("sim")).collect()
    ):
        totals[budget][asin] = total

    def meets_quality(budget: int) -> bool:
        approx_totals = totals[budget]
        exact_totals = totals[max_grade]
        margins = [
            approx_totals.get(asin, 0) - quality * total
            for asin, total in exact_totals.items()
        ]
        mean = sum(margins) / max(len(margins), 1)
        # The k term models one fully missed list, to cover items the pilot does not represent.
        return sum(margins) >= PILOT_MARGIN * math.hypot(
            k, *(margin - mean for margin in margins)
        )

    return next(filter(meets_quality, range(max_grade)), max_grade)


def _isolate_hot_reviewer(
    matrix: UtilityMatrix, hot_reviewer: Row | None
) -> tuple[DataFrame, DataFrame]:
    """Return ``(ratings, items)``, moving the hot reviewer's ratings to ``items.busiest_rating``."""
    if hot_reviewer is None or matrix.rules.min_co_raters < 2:
        return matrix.ratings, matrix.items.selectExpr(
            "*", "double(NULL) AS busiest_rating"
        )
    is_hot = F.col("reviewer_id") == hot_reviewer.reviewer_id
    hot_ratings = matrix.ratings.filter(is_hot).selectExpr(
        "asin", "rating AS busiest_rating"
    )
    return matrix.ratings.filter(~is_hot), materialize(
        matrix.items.join(hot_ratings, "asin", "left")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_cols = (
        "other_asin",
        "asin",
        "n_common",
        "products",
        "other_squares",
        "squares",
    )
    reversed_pair = F.struct(
        *(
            F.col(source).alias(name)
            for source, name in zip(swapped_cols, pairs.columns)
        )
    )
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), reversed_pair)))


def _mean_centre(rating_col: str) -> Column:
    """Subtract the item mean from a rating, treating floating-point noise as zero."""
    return F.expr(
        f"IF(abs({rating_col} - mean) <= 1e-12 * abs(mean), 0, {rating_col} - mean)"
    )
