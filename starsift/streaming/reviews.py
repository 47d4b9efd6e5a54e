"""Streaming review jobs: latest ratings, item means, word effects and predictions.

Rating state is kept in Spark's keyed state store, so micro-batches do not have to scan the full
rating history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import round2
from starsift.jobs.ratings import NEIGHBORS, pin_recommender_config
from starsift.jobs.words import merge_into_summary, read_summary
from starsift.operators.ratings import (
    DEFAULT_THRESHOLDS,
    RATING_KEYS,
    RATING_SCHEMA,
    Rules,
    Targets,
    UtilityMatrix,
    extract_valid_ratings,
    latest_ratings,
)
from starsift.operators.similarity import item_neighbors
from starsift.operators.skew import KeySplit, broadcast_if_small, join_skewed
from starsift.operators.vocabulary import (
    VOCABULARY_SIZE,
    usable_reviews,
    build_vocabulary,
)
from starsift.operators.word_summary import WordSummary
from starsift.session import configured
from starsift.sources import files
from starsift.sources.lines import read_lines
from starsift.sources.reviews import parse_ratings, parse_texts
from starsift.sources.scratch import (
    materialize,
    drop_scratch_tables,
    materialize_unless_broadcastable,
)
from starsift.sources.settings import pin_settings
from starsift.sources.sinks import read_results, write_results
from starsift.sources.store import DELETED, Store, Table
from starsift.streaming.revisions import (
    CHAINED_STATEFUL_SETTINGS,
    compute_rating_changes,
    compute_running_item_means,
)
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    start_stateful_stream,
    start_line_stream,
)

LATEST_RATINGS = Table("ratings", RATING_SCHEMA, RATING_KEYS)
ITEM_MEANS = Table(
    "item_means",
    "asin string, n_reviewers bigint, mean double, supported boolean",
    ("asin",),
)
VOCABULARY = Table("vocabulary", "token string")
PREDICTIONS = Table(
    "predictions",
    "asin string, reviewer_id string, prediction double",
    ("asin", "reviewer_id"),
)
ARCHIVE_RATINGS = "archive_ratings"
# Unless the caller provides an estimate, state is sized for this many pairs per line of the initial
# backlog. A higher factor gives sparser buckets, and each bucket accessed costs a Python call.
STATE_GROWTH_FACTOR = 4
MIN_EXPECTED_PAIRS = 1_000_000


def stream_latest_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> RunningJob:
    """Maintain the latest rating per reviewer and item, by event time rather than arrival order."""
    store = Store(spark, output)
    upsert = partial(store.upsert, LATEST_RATINGS)
    return start_stateful_stream(
        path, store, parse_ratings, latest_ratings, upsert, LATEST_RATINGS, pace, strict
    )


def stream_item_means(
    spark: SparkSession,
    path: str,
    output: str,
    rules: Rules = DEFAULT_THRESHOLDS,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
    expected_pairs: int = 0,
) -> RunningJob:
    """Maintain each item's ``n_reviewers``, ``mean`` rating and ``supported`` flag.

    A new rating is added to its item's running sums, and the one it replaces is retracted. Ratings
    and sums are both kept in keyed state, so micro-batches read no stored tables.
    ``expected_pairs`` is the number of reviewer-item pairs to size the state for on the first run;
    0 estimates it from the existing input lines.
    """
    pin_settings(spark, output, {"min_item_reviewers": rules.min_item_reviewers})
    store = Store(spark, output)
    layout_path = files.join_path(output, "_state_layout.json")
    if not files.exists(spark, layout_path):
        n_pairs = expected_pairs or _estimate_pair_count(spark, path)
        files.create_json(spark, layout_path, {"expected_pairs": n_pairs})

    def compute_means(reviews: DataFrame) -> DataFrame:
        changes = compute_rating_changes(
            extract_valid_ratings(reviews), **files.read_json(spark, layout_path)
        )
        has_min_reviewers = F.col("n_reviewers") >= rules.min_item_reviewers
        return compute_running_item_means(changes).withColumn(
            "supported", has_min_reviewers
        )

    upsert = partial(store.upsert, ITEM_MEANS)
    with configured(spark, CHAINED_STATEFUL_SETTINGS):
        return start_stateful_stream(
            path, store, parse_ratings, compute_means, upsert, ITEM_MEANS, pace, strict
        )


def stream_word_effects(
    archive: DataFrame,
    path: str,
    output: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> RunningJob:
    """Maintain ``n, n_with_word, beta`` over incoming reviews for the archive's vocabulary.

    The vocabulary is pinned on the first run. The state is one row of running sums per word.
    """
    pin_settings(archive.sparkSession, output, {"vocabulary_size": vocabulary_size})
    store = Store(archive.sparkSession, output)
    if not store.has_table(VOCABULARY):
        with store.commit():
            store.replace(
                VOCABULARY, build_vocabulary(usable_reviews(archive), vocabulary_size)
            )
    vocabulary = store.read(VOCABULARY)

    def merge_batch(reviews: DataFrame) -> None:
        merge_into_summary(
            store, WordSummary.of(usable_reviews(reviews), vocabulary=vocabulary)
        )

    def read_word_effects(snapshot: Store) -> DataFrame:
        correlations = read_summary(snapshot).padded(vocabulary).correlations()
        return correlations.selectExpr(
            "word", "n", "n_reviews AS n_with_word", "r_xy AS beta"
        )

    return start_line_stream(
        path, store, parse_texts, merge_batch, read_word_effects, pace, strict
    )


def stream_predictions(
    archive: DataFrame,
    path: str,
    targets: Targets,
    output: str,
    rules: Rules = DEFAULT_THRESHOLDS,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> RunningJob:
    """Maintain predicted ratings for the target items, using neighbours learned from the archive.

    Targets, thresholds and neighbours are pinned on the first run; changing ``targets`` or
    ``rules`` requires a new output directory. The first micro-batch is seeded with the archived
    ratings of the targets and their neighbours. A prediction is deleted once its reviewer rates
    the item.
    """
    spark = archive.sparkSession
    pin_recommender_config(spark, output, targets, rules)
    store = Store(spark, output)
    if not store.has_table(NEIGHBORS):
        with store.commit():
            latest_df = materialize(latest_ratings(archive))
            matrix = UtilityMatrix.around(latest_df, targets, rules)
            store.replace(NEIGHBORS, item_neighbors(matrix, targets))
            edges = _build_target_edges(store.read(NEIGHBORS))
            relevant_ratings = join_skewed(
                latest_df, edges, "asin", ["reviewer_id"], "left_semi"
            )
            write_results(relevant_ratings, output, ARCHIVE_RATINGS)
        drop_scratch_tables(latest_df, matrix.ratings)

    archived_ratings = read_results(spark, output, ARCHIVE_RATINGS, RATING_SCHEMA)
    rating_counts = materialize_unless_broadcastable(
        archived_ratings.groupBy("asin").count()
    )
    item_key_split = KeySplit.measure(rating_counts, "asin", ["reviewer_id"], "count")
    edges = _build_target_edges(store.read(NEIGHBORS))
    edges = broadcast_if_small(edges, edges.count())

    def predict(reviews: DataFrame) -> DataFrame:
        seed_ratings = spark.readStream.schema(RATING_SCHEMA).parquet(
            files.join_path(output, ARCHIVE_RATINGS)
        )
        return _aggregate_predictions(
            item_key_split.join(
                extract_valid_ratings(reviews).unionByName(seed_ratings), edges
            ),
            rules,
        )

    upsert = partial(store.upsert, PREDICTIONS)
    return start_stateful_stream(
        path, store, parse_ratings, predict, upsert, PREDICTIONS, pace, strict
    )


def _estimate_pair_count(spark: SparkSession, path: str) -> int:
    """Estimate the number of reviewer-item pairs to size the state for.

    Counts lines rather than bytes because line length varies too widely.
    """
    n_lines = read_lines(spark, path).count() if files.size_in_bytes(spark, path) else 0
    return max(STATE_GROWTH_FACTOR * n_lines, MIN_EXPECTED_PAIRS)


def _build_target_edges(neighbors: DataFrame) -> DataFrame:
    """Map each neighbour ``asin`` to its targets, plus a rank-0 self-edge for each ``target``."""
    neighbor_edges = neighbors.selectExpr(
        "neighbor_asin AS asin", "asin AS target", "rank", "sim"
    )
    return neighbor_edges.union(
        neighbors.filter("rank = 1").selectExpr("asin", "asin", "0", "NULL")
    )


def _aggregate_predictions(edge_ratings: DataFrame, rules: Rules) -> DataFrame:
    """Predict a similarity-weighted mean rating for each target and reviewer.

    State per key has a fixed size: the reviewer's latest rating at each neighbour rank.
    """
    latest_by_rank_sql = ", ".join(
        f"max(IF(rank = {rank}, struct(unix_review_time, rating, sim), NULL))"
        for rank in range(rules.max_neighbors + 1)
    )
    weighted_mean = F.expr(
        "aggregate(rated, 0D, (sum, x) -> sum + x.rating * x.sim)"
        " / aggregate(rated, 0D, (sum, x) -> sum + x.sim)"
    )
    return (
        edge_ratings.groupBy("target", "reviewer_id")
        .agg(F.expr(f"array({latest_by_rank_sql}) AS by_rank"))
        .withColumn("rated", F.expr("filter(by_rank, x -> x.sim IS NOT NULL)"))
        .filter(F.size("rated") >= rules.min_rated_neighbors)
        .select(
            F.col("target").alias("asin"),
            "reviewer_id",
            round2(weighted_mean).alias("prediction"),
            F.expr("by_rank[0] IS NOT NULL").alias(DELETED),
        )
    )
