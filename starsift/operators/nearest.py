"""Exact k-nearest-neighbor search over low-dimensional vectors without an all-pairs comparison.

Each item is assigned to the cell of its nearest centroid, and that cell is searched first. The k-th
highest cosine similarity found there is used to prune cells at a larger angular distance, and the
remaining cells are then searched. Cell size affects performance but never the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.operators.arrays import to_matrix
from starsift.operators.vectors import (
    ZERO_NORM,
    find_top_k_in_tiles,
    normalize_vectors,
    rank_matches,
)
from starsift.sources.scratch import materialize, drop_scratch_tables
from starsift.sources.tables import empty_table

ITEMS_PER_CELL = 200
# Caps the centroids each task keeps in memory. Past this limit, cells grow and are searched in tiles.
MAX_CELLS = 65_536
ITEMS_PER_TILE = 2000

_ANGLE_BATCH_SIZE = 2**21
# Cosine similarities that tie at 9 decimal places can differ by this many radians.
_ANGLE_TOLERANCE = 1e-4


def find_nearest_items(
    items: DataFrame, k: int, cell_items: int = ITEMS_PER_CELL
) -> DataFrame:
    """Return the top k other items for each ``asin`` by positive cosine similarity of ``vector``.

    Output columns: ``asin, rank, neighbor_asin, sim``. Ties are broken by ascending asin, and zero
    vectors have no neighbors.
    """
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
    items = materialize(items.filter(norm > ZERO_NORM))
    n_cells = min(math.ceil(items.count() / cell_items), MAX_CELLS)
    if not n_cells:
        schema = "asin string, rank int, neighbor_asin string, sim double"
        return empty_table(items.sparkSession, schema)
    sample = items.orderBy(F.xxhash64("asin"), "asin").limit(n_cells).toArrow()
    centroids = normalize_vectors(to_matrix(sample["vector"]))

    assigned = materialize(
        items.select("*", F.inline(F.array(_find_nearest_centroid(centroids))))
    )
    members = assigned.drop("angle")
    local_matches = materialize(rank_matches(search_cells(members, members, k), k))

    radii = np.full(n_cells, -np.inf)
    for cell, radius in assigned.groupBy("cell").agg(F.max("angle")).collect():
        radii[cell] = radius
    candidate_cells = materialize(
        members.join(local_matches.filter(F.col("rank") == k), "asin", "left")
        .withColumn("bar", F.coalesce("sim", F.lit(0.0)))
        .withColumn("reach", F.acos("bar"))
        .select(
            "asin",
            "vector",
            "bar",
            _find_candidate_cells(centroids, radii).alias("cells"),
        )
    )
    probes = candidate_cells.select(
        "asin", "vector", "bar", F.explode("cells").alias("cell")
    )
    drop_scratch_tables(items)
    return rank_matches(
        local_matches.drop("rank").unionByName(search_cells(probes, members, k)), k
    )


def search_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Find each probe's top matches in its ``cell``. Large cells are tiled on both sides."""

    def count_tiles(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / ITEMS_PER_TILE).alias(alias)
        )

    grid = F.broadcast(
        count_tiles(probes, "rows").join(count_tiles(members, "columns"), "cell")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.join(grid, "cell").select(
            *df.columns,
            hash_slot(F.col(f"{hash_axis}s"), "asin").alias(hash_axis),
            explode_slots(F.col(f"{replicate_axis}s")).alias(replicate_axis),
        )

    sides = assign_tiles(probes, "row", "column"), assign_tiles(
        members, "column", "row"
    )
    return find_top_k_in_tiles(
        *sides, ["cell", "row", "column"], lambda t: to_matrix(t["vector"]), k
    )


def _iter_angle_batches(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's row slice and its vector-by-centroid matrix of angles."""
    unit_vectors = normalize_vectors(to_matrix(vectors))
    batch_size = _ANGLE_BATCH_SIZE // len(centroids)
    for start in range(0, len(unit_vectors), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, np.arccos((unit_vectors[rows] @ centroids.T).clip(-1, 1))


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("struct<cell: bigint, angle: double>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = np.empty(len(vectors), np.int64)
        angles = np.empty(len(vectors))
        for rows, batch_angles in _iter_angle_batches(vectors, centroids):
            cells[rows], angles[rows] = batch_angles.argmin(axis=1), batch_angles.min(
                axis=1
            )
        return pa.StructArray.from_arrays([cells, angles], ["cell", "angle"])

    return assign_cells("vector")


def _find_candidate_cells(centroids: np.ndarray, radii: np.ndarray) -> Column:
    """Return the other cells that may contain an item within the angular search radius ``reach``.

    A cell's items lie within its radius and are no closer to any other centroid. By the triangle
    inequality, each property gives a lower bound on their angular distance from a query vector.
    """

    @F.arrow_udf("array<bigint>")
    def prune_cells(
        vectors: pa.Array, assigned_cells: pa.Array, search_radii: pa.Array
    ) -> pa.Array:
        candidates = []
        for rows, angles in _iter_angle_batches(vectors, centroids):
            lower_bounds = np.maximum(
                angles - radii, (angles - angles.min(axis=1, keepdims=True)) / 2
            )
            is_candidate = (
                lower_bounds <= search_radii.to_numpy()[rows, None] + _ANGLE_TOLERANCE
            )
            is_candidate[
                np.arange(len(is_candidate)), assigned_cells.to_numpy()[rows]
            ] = False
            candidates.extend(map(np.flatnonzero, is_candidate))
        return pa.array(candidates, pa.list_(pa.int64()))

    return prune_cells("vector", "cell", "reach")
