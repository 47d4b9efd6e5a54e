"""Item and reviewer profiles: the utility matrix's rows and columns as sorted rating arrays.

A popular item's ratings can exceed task memory and Spark's 2 GB row limit, so profiles are split
into *pages*: consecutive, fixed-size slices of the sorted array. Hot keys are sorted and numbered
across many tasks, and each page is aggregated separately. All other keys need a single shuffle:
their ratings are known to fit in one task, so they are aggregated first and then sliced.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ordered import group_sum, with_window_measures, sum_before
from starsift.operators.ratings import RATING_KEYS
from starsift.operators.skew import join_skewed, get_rows_per_slice
from starsift.sources.scratch import materialize, drop_scratch_tables

RATINGS_PER_PAGE = 1000
# Approximate maximum number of ratings that fit in one row (about 900 MB).
MAX_RATINGS_PER_PAGE = 2**24


class ProfileAxis(NamedTuple):
    """A profile's grouping column (``key``) and the column its ratings are sorted by (``member``)."""

    key: str
    member: str


BY_ITEM = ProfileAxis("asin", "reviewer_id")
BY_REVIEWER = ProfileAxis("reviewer_id", "asin")


def build_profile_pages(
    ratings: DataFrame,
    axis: ProfileAxis,
    page_size: int = RATINGS_PER_PAGE,
    clustered: bool = False,
) -> DataFrame:
    """Split each key's ratings into pages of ``page_size``; only the last page may be shorter.

    ``page`` ranges from 0 to ``n_pages - 1``. ``n`` and ``mean`` describe the whole profile and are
    repeated on every page. The ``ratings`` array is sorted by member from ``first_id`` to
    ``last_id``, and concatenating the pages in order gives the full profile. The input is scanned
    multiple times, so it should be materialized.

    If ``clustered``, the aggregation shuffle also range-partitions the pages, which are then sorted
    within partitions for writing. Hot keys are partitioned separately.
    """
    if not 1 <= page_size <= MAX_RATINGS_PER_PAGE:
        raise ValueError(
            f"a page holds 1 to {MAX_RATINGS_PER_PAGE} ratings, not {page_size}"
        )
    ratings, hot_key_threshold = ratings.select(
        *RATING_KEYS, "rating"
    ), get_rows_per_slice(ratings.sparkSession)
    hot_keys = materialize(
        ratings.groupBy(axis.key).count().filter(F.col("count") > hot_key_threshold)
    )
    if hot_keys.isEmpty():
        drop_scratch_tables(hot_keys)
        pages = _paginate_by_array_slice(ratings, axis, page_size, clustered)
    else:
        hot_ratings, regular_ratings = (
            join_skewed(ratings, hot_keys, axis.key, [axis.member], how)
            for how in ("left_semi", "left_anti")
        )
        pages = _paginate_by_array_slice(regular_ratings, axis, page_size, clustered)
        pages = pages.unionByName(
            _paginate_by_row_number(hot_ratings, axis, page_size, clustered)
        )
    if clustered:
        pages = pages.sortWithinPartitions(axis.key, "page")
    return pages.selectExpr(
        axis.key,
        "bigint(page) AS page",
        f"(n - 1) DIV {page_size:d} + 1 AS n_pages",
        "n",
        "total / n AS mean",
        f"ratings[0].{axis.member} AS first_id",
        f"element_at(ratings, -1).{axis.member} AS last_id",
        "ratings",
    )


def item_profiles(
    ratings: DataFrame, max_ratings_per_row: int = MAX_RATINGS_PER_PAGE
) -> DataFrame:
    """Return item profiles: ``asin, n, mean`` and the ``ratings`` sorted by reviewer.

    Each item has one row unless it exceeds ``max_ratings_per_row``. Larger profiles span multiple
    rows with the same ``n`` and ``mean``, which keeps every rating without exhausting task memory.
    """
    return build_profile_pages(ratings, BY_ITEM, max_ratings_per_row).select(
        "asin", "n", "mean", "ratings"
    )


def user_profiles(
    ratings: DataFrame, max_ratings_per_row: int = MAX_RATINGS_PER_PAGE
) -> DataFrame:
    """Return reviewer profiles: ``reviewer_id, n`` and the ``ratings`` sorted by item.

    Oversized profiles span multiple rows, as in ``item_profiles``.
    """
    return build_profile_pages(ratings, BY_REVIEWER, max_ratings_per_row).select(
        "reviewer_id", "n", "ratings"
    )


def get_profile_slice(
    pages: DataFrame,
    axis: ProfileAxis,
    key: str,
    first_id: str = "",
    last_id: str | None = None,
) -> DataFrame:
    """Return one row per rating of ``key`` for members from ``first_id`` to ``last_id`` inclusive.

    The filters are pushed down to the scan, so sorted, stored pages outside the range are skipped.
    """
    pages = pages.filter((F.col(axis.key) == key) & (F.col("last_id") >= first_id))
    in_range = F.col(axis.member) >= first_id
    if last_id is not None:
        pages = pages.filter(F.col("first_id") <= last_id)
        in_range &= F.col(axis.member) <= last_id
    return pages.select(axis.key, F.inline("ratings")).filter(in_range)


def _paginate_by_array_slice(
    ratings: DataFrame, axis: ProfileAxis, page_size: int, clustered: bool
) -> DataFrame:
    """Paginate profiles that fit in one task, adding each profile's ``n`` and ``total``."""
    aggregates = F.count("*").alias("n"), F.sum("rating").alias("total")
    page_starts = F.sequence(F.lit(1), F.size("ratings"), F.lit(page_size))
    pages = F.posexplode(
        F.transform(page_starts, lambda start: F.slice("ratings", start, page_size))
    )
    partitioned = ratings.repartitionByRange(axis.key) if clustered else ratings
    profiles = partitioned.groupBy(axis.key).agg(
        *aggregates, _collect_sorted_ratings(axis)
    )
    return profiles.select(axis.key, "n", "total", pages.alias("page", "ratings"))


def _paginate_by_row_number(
    ratings: DataFrame, axis: ProfileAxis, page_size: int, clustered: bool
) -> DataFrame:
    """Paginate profiles of any size, adding ``n`` and ``total``. No array exceeds one page."""
    measures = {"n": group_sum(F.lit(1)), "total": group_sum("rating")}
    numbered = with_window_measures(
        ratings, [axis.key], [axis.member], place=sum_before(F.lit(1)), **measures
    )
    paged = numbered.withColumn("page", F.expr(f"place DIV {page_size:d}")).drop(
        "place"
    )
    partitioned = paged.repartitionByRange(axis.key, "page") if clustered else paged
    return partitioned.groupBy(axis.key, "page", "n").agg(
        F.max("total").alias("total"), _collect_sorted_ratings(axis)
    )


def _collect_sorted_ratings(axis: ProfileAxis) -> Column:
    return F.sort_array(F.collect_list(F.struct(axis.member, "rating"))).alias(
        "ratings"
    )
