"""Nearest-neighbour item search by cosine similarity, using blocked matrix multiplication."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsift.functions.numeric import to_billionths
from starsift.operators.relational import get_top_k_per_group

# A norm this small is floating-point error, so the vector is treated as zero.
ZERO_NORM = 1e-12
_MATCHES_SCHEMA = pa.schema(
    {"asin": pa.string(), "neighbor_asin": pa.string(), "sim": pa.float64()}
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Rows with a near-zero norm become zero vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > ZERO_NORM, norms, np.inf)


def find_top_k_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    tile_cols: Sequence[str],
    extract_vectors: Callable[[pa.Table], np.ndarray],
    k: int,
) -> DataFrame:
    """Find each query's top k candidates per tile by positive cosine, excluding self-matches.

    Both inputs need ``asin``, ``tile_cols`` and any columns that ``extract_vectors`` uses to build
    a matrix of row vectors. The caller controls tile size. Each similarity matrix stays local to
    its task, and only the top matches are emitted, as ``asin, neighbor_asin, sim``. An optional
    ``bar`` column in ``queries`` sets a minimum similarity for each query.
    """

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _MATCHES_SCHEMA.empty_table()
        right = right.sort_by("asin")
        cosines = (
            normalize_vectors(extract_vectors(left))
            @ normalize_vectors(extract_vectors(right)).T
        ).clip(max=1)
        self_idx = pc.index_in(left["asin"], right["asin"]).fill_null(-1).to_numpy()
        cosines[np.flatnonzero(self_idx >= 0), self_idx[self_idx >= 0]] = 0
        # An exact integer sort key ranks by cosine at 9 decimals, then by ascending asin.
        sort_keys = np.rint(cosines * 1e9) * right.num_rows - np.arange(right.num_rows)
        effective_k = min(k, right.num_rows)
        columns = np.argpartition(sort_keys, -effective_k, axis=1)[
            :, -effective_k:
        ].ravel()
        rows = np.repeat(np.arange(left.num_rows), effective_k)
        is_match = sort_keys[rows, columns] > 0
        if "bar" in left.column_names:
            thresholds = np.rint(left["bar"].to_numpy() * 1e9)
            is_match &= np.rint(cosines[rows, columns] * 1e9) >= thresholds[rows]
        rows, columns = rows[is_match], columns[is_match]
        matches = [
            left["asin"].take(rows),
            right["asin"].take(columns),
            cosines[rows, columns],
        ]
        return pa.table(matches, schema=_MATCHES_SCHEMA)

    # The inputs may share lineage, so re-alias one side to avoid ambiguous column references.
    candidates = candidates.toDF(*candidates.columns)
    tiles = queries.groupBy(*tile_cols).cogroup(candidates.groupBy(*tile_cols))
    return tiles.applyInArrow(
        search_tile, "asin string, neighbor_asin string, sim double"
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank each item's top k matches by similarity at 9 decimals, breaking ties by ascending id."""
    top_k = get_top_k_per_group(
        matches, ["asin"], [to_billionths("sim").desc(), "neighbor_asin"], k
    )
    return top_k.select("asin", "rank", "neighbor_asin", "sim")
