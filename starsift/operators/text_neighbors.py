"""Content-based item similarity from review text, which does not require common reviewers."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.operators.ratings import (
    DEFAULT_THRESHOLDS,
    Targets,
    select_targets,
    build_targets_df,
)
from starsift.operators.vectors import find_top_k_in_tiles, rank_matches
from starsift.operators.vocabulary import VOCABULARY_SIZE, select_top_tokens
from starsift.sources.scratch import materialize

# Approximate number of dense matrix cells on each side of a tile (16 MB of doubles).
CELLS_PER_TILE = 2_000_000
_MAX_ITEMS_PER_TILE = 2000


def find_text_neighbors(
    tokenized_reviews: DataFrame,
    targets: Targets,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = DEFAULT_THRESHOLDS.max_neighbors,
    tile_cells: int = CELLS_PER_TILE,
) -> DataFrame:
    """Find each target's k nearest neighbours by term frequency profile.

    Returns ``asin, rank, neighbor_asin, sim``. A profile is each term's mean frequency in the item's
    reviews minus its mean across all reviews, and ``sim`` is the cosine similarity of two profiles.
    Profiles are shuffled as sparse vectors; the global means are subtracted only within each tile.
    """
    spark = tokenized_reviews.sparkSession
    # Weight each occurrence by 1 / token count, so each review's weights sum to 1.
    token_weights = (
        tokenized_reviews.filter("asin IS NOT NULL")
        .selectExpr("asin", "1 / size(tokens) AS share", "tokens")
        .selectExpr("asin", "share", "explode_outer(tokens) AS token")
    )
    token_counts = token_weights.groupBy("token").agg(
        F.count("*").alias("n"), F.sum("share").alias("total")
    )
    vocabulary = select_top_tokens(token_counts, vocabulary_size).toArrow()
    token_index = pa.table(
        {
            "token": vocabulary["token"],
            "place": np.arange(vocabulary.num_rows, dtype="int32"),
        }
    )

    # Out-of-vocabulary tokens get a null index, but still contribute to the review count.
    profiles = materialize(
        token_weights.join(
            F.broadcast(spark.createDataFrame(token_index)), "token", "left"
        )
        .groupBy("asin", "place")
        .agg(F.sum("share").alias("total"))
        .groupBy("asin")
        .agg(
            F.expr("rint(sum(total)) AS n_reviews"),
            F.expr(
                "collect_list(IF(place IS NULL, NULL, struct(place, total))) AS totals"
            ),
        )
    )
    n_targets = build_targets_df(spark, targets).agg(F.count_distinct("asin")).scalar()
    n_items, n_reviews, n_targets = (
        profiles.selectExpr("count(*)", "sum(n_reviews)").select("*", n_targets).first()
    )
    global_means = vocabulary["total"].to_numpy() / (n_reviews or 1)

    def build_dense_profiles(tile: pa.Table) -> np.ndarray:
        totals = tile["totals"].combine_chunks()
        row_indices = pc.list_parent_indices(totals).to_numpy()
        entries = totals.flatten()
        dense_totals = np.zeros((tile.num_rows, len(global_means)))
        dense_totals[row_indices, entries.field("place").to_numpy()] = entries.field(
            "total"
        ).to_numpy()
        return dense_totals / tile["n_reviews"].to_numpy()[:, None] - global_means

    items_per_tile = min(max(1, tile_cells // vocabulary_size), _MAX_ITEMS_PER_TILE)
    tile_rows, tile_columns = (
        max(1, math.ceil(n / items_per_tile)) for n in (n_targets, n_items)
    )
    queries = select_targets(profiles, targets).select(
        "*",
        hash_slot(tile_rows, "asin").alias("row"),
        explode_slots(tile_columns).alias("column"),
    )
    candidates = profiles.select(
        "*",
        explode_slots(tile_rows).alias("row"),
        hash_slot(tile_columns, "asin").alias("column"),
    )
    return rank_matches(
        find_top_k_in_tiles(
            queries, candidates, ["row", "column"], build_dense_profiles, k
        ),
        k,
    )
