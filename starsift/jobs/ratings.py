"""Jobs for predictions, profiles, rating history, and incremental rating and neighbour updates."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.intake import ingest_files
from starsift.jobs.support import RATING_COUNTS, update_utility_matrix
from starsift.operators.history import HISTORY_SCHEMA, rating_history, get_ratings_as_of
from starsift.operators.profiles import (
    BY_ITEM,
    BY_REVIEWER,
    RATINGS_PER_PAGE,
    ProfileAxis,
    build_profile_pages,
)
from starsift.operators.ratings import (
    DEFAULT_THRESHOLDS,
    RATING_KEYS,
    RATING_SCHEMA,
    Rules,
    Targets,
    UtilityMatrix,
    latest_ratings,
    build_targets_df,
)
from starsift.operators.recommend import predict_ratings
from starsift.operators.similarity import item_neighbors
from starsift.sources.lines import Paths, read_lines
from starsift.sources.quarantine import quarantining
from starsift.sources.reviews import parse_ratings
from starsift.sources.scratch import materialize
from starsift.sources.settings import pin_settings
from starsift.sources.sinks import read_results, write_results
from starsift.sources.store import Store, Table, compute_changes

RATINGS = Table("ratings", f"{RATING_SCHEMA}, status string", RATING_KEYS)
NEIGHBORS = Table(
    "neighbors",
    "asin string, neighbor_asin string, rank int, sim double",
    ("asin", "neighbor_asin"),
)
ARCHIVE_NEIGHBORS = Table("archive_neighbors", NEIGHBORS.schema, NEIGHBORS.keys)
HISTORY = "rating_history"
PROFILES = {BY_ITEM: "item_profiles", BY_REVIEWER: "user_profiles"}


def predict_targets(
    spark: SparkSession,
    paths: Paths,
    targets: Targets,
    output: str,
    rules: Rules = DEFAULT_THRESHOLDS,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read review files and predict target item ratings for reviewers who have not rated them.

    Writes ``predictions`` sorted by item and reviewer. This clusters each item's rows while still
    allowing a popular item to span multiple files.
    """
    with quarantining(
        parse_ratings(read_lines(spark, paths)), output, strict
    ) as reviews:
        matrix = UtilityMatrix.from_reviews(reviews, rules)
    predictions_df = predict_ratings(matrix, targets)
    return write_results(
        predictions_df,
        output,
        "predictions",
        file_format=file_format,
        sort_by=["asin", "reviewer_id"],
    )


def build_profiles(
    spark: SparkSession,
    paths: Paths,
    output: str,
    rules: Rules = DEFAULT_THRESHOLDS,
    page_ratings: int = RATINGS_PER_PAGE,
    strict: bool = False,
) -> DataFrame:
    """Build sorted, paginated rating profiles for every item and reviewer from review files.

    Writes ``user_profiles`` and ``item_profiles``, and returns the latter.
    """
    with quarantining(
        parse_ratings(read_lines(spark, paths)), output, strict
    ) as reviews:
        matrix = UtilityMatrix.from_reviews(reviews, rules)
    write_profiles(matrix, BY_REVIEWER, output, page_ratings)
    return write_profiles(matrix, BY_ITEM, output, page_ratings)


def write_profiles(
    matrix: UtilityMatrix,
    axis: ProfileAxis,
    output: str,
    page_ratings: int = RATINGS_PER_PAGE,
) -> DataFrame:
    """Write the profile pages for one axis in sorted key ranges, so lookups can skip files."""
    pages_df = build_profile_pages(matrix.ratings, axis, page_ratings, clustered=True)
    return write_results(pages_df, output, PROFILES[axis])


def upsert_latest_ratings(
    archive: DataFrame, paths: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Upsert new review files into the stored table of latest ratings per reviewer and item.

    The archive is read on the first run only. ``status`` indicates how a rating compares with the
    archive: 'unchanged', 'updated' or 'inserted'.
    """
    store = Store(archive.sparkSession, output)
    if not store.has_table(RATINGS):
        with store.commit():
            seed_ratings(store, archive)
    ingest_files(
        store,
        paths,
        parse_ratings,
        lambda reviews: merge_ratings(store, reviews),
        strict,
    )
    return store.read(RATINGS)


def refresh_item_neighbors(
    archive: DataFrame,
    paths: Paths,
    targets: Targets,
    output: str,
    rules: Rules = DEFAULT_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Refresh the target items' stored neighbour lists from new review files.

    Returns every neighbour in the archive or current lists, with ``sim_before`` and ``sim_after``.
    A new rating changes its item's mean and therefore all of that item's similarities, so the lists
    are recomputed, but only from ratings by the targets' reviewers. Support counts and item means
    are stored and updated incrementally. A refresh thus scans the stored ratings three times and
    writes only changed rows. Changing the targets or rules requires a new output directory.
    """
    pin_recommender_config(archive.sparkSession, output, targets, rules)
    store = Store(archive.sparkSession, output)

    def write_and_compute_neighbors(
        write_fn: Callable[..., DataFrame], reviews: DataFrame
    ) -> DataFrame:
        previous_df = store.read(RATINGS)
        changes_df = write_fn(store, reviews)
        matrix = update_utility_matrix(
            store, previous_df, store.read(RATINGS), changes_df, targets, rules
        )
        return item_neighbors(matrix, targets)

    def apply_reviews(reviews: DataFrame) -> None:
        current_df = write_and_compute_neighbors(merge_ratings, reviews)
        store.upsert(
            NEIGHBORS,
            compute_changes(store.read(NEIGHBORS), current_df, NEIGHBORS.keys),
        )

    if not store.has_table(ARCHIVE_NEIGHBORS):
        with store.commit():
            store.replace(NEIGHBORS, write_and_compute_neighbors(seed_ratings, archive))
            store.keep_copy(NEIGHBORS, ARCHIVE_NEIGHBORS)
    elif not store.has_table(RATING_COUNTS):
        raise ValueError(
            f"{output} was written without support counts and cannot resume"
        )
    ingest_files(store, paths, parse_ratings, apply_reviews, strict)

    before_df = store.read(ARCHIVE_NEIGHBORS).selectExpr(
        *NEIGHBORS.keys, "sim AS sim_before"
    )
    after_df = store.read(NEIGHBORS).selectExpr(*NEIGHBORS.keys, "sim AS sim_after")
    return before_df.join(after_df, list(NEIGHBORS.keys), "full")


def store_rating_history(archive: DataFrame, output: str) -> DataFrame:
    """Store every rating with its validity interval and the statistics as of just before it.

    The table is sorted by time, so point-in-time reads skip all later files.
    """
    history = rating_history(archive)
    return write_results(history, output, HISTORY, sort_by=["valid_from", *RATING_KEYS])


def read_ratings_as_of(spark: SparkSession, output: str, time: int) -> DataFrame:
    """Read the ratings as of a Unix timestamp from the history stored in an output directory."""
    return get_ratings_as_of(read_results(spark, output, HISTORY, HISTORY_SCHEMA), time)


def export_ratings_at(
    spark: SparkSession, history: str, time: int, output: str
) -> DataFrame:
    """Write a snapshot of the ratings as of a Unix timestamp to the ``ratings`` table."""
    return write_results(read_ratings_as_of(spark, history, time), output, "ratings")


def pin_recommender_config(
    spark: SparkSession, output: str, targets: Targets, rules: Rules
) -> None:
    """Pin an output directory to its thresholds and an order-independent hash of its targets."""
    targets_df = build_targets_df(spark, targets).distinct()
    digest_df = targets_df.selectExpr(
        "count(*) AS n_targets", "bit_xor(xxhash64(asin)) AS targets_hash"
    )
    pin_settings(spark, output, asdict(rules) | digest_df.first().asDict())


def seed_ratings(store: Store, archive: DataFrame) -> DataFrame:
    """Overwrite the stored ratings with the archive's latest, and return them as change records."""
    store.replace(
        RATINGS, latest_ratings(archive).selectExpr("*", "'unchanged' AS status")
    )
    return store.read(RATINGS).selectExpr(*RATING_KEYS, "rating", "1 AS n")


def merge_ratings(store: Store, reviews: DataFrame) -> DataFrame:
    """Upsert ratings that are newer than the stored ones, and return the change records.

    Late-arriving older reviews are ignored, so ingestion order does not matter.
    """
    stored_df = store.lookup(RATINGS, reviews.select(*RATING_KEYS)).selectExpr(
        *RATING_KEYS,
        "struct(unix_review_time, rating) AS stored",
        "status AS stored_status",
    )
    upserts_df = materialize(
        latest_ratings(reviews)
        .join(stored_df, list(RATING_KEYS), "left")
        .filter("stored_status IS NULL OR struct(unix_review_time, rating) > stored")
        .selectExpr(
            "*", "IF(stored_status != 'inserted', 'updated', 'inserted') AS status"
        )
    )
    store.upsert(RATINGS, upserts_df)
    changes_expr = "stack(2, rating, 1, stored.rating, -1) AS (rating, n)"
    return upserts_df.selectExpr(*RATING_KEYS, changes_expr).filter(
        "rating IS NOT NULL"
    )
