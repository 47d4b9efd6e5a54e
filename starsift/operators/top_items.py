"""Recommend each reviewer's top-k unrated items from the whole catalogue.

A popular item is rated by most reviewers and is a neighbour of much of the catalogue. Joining its
ratings to the neighbour lists would yield nearly reviewers times items rows, and even an ordinary
rating fans out to dozens. To avoid shuffling those rows, ratings are partitioned by reviewer into
*blocks* and neighbour lists into *shards*, each of bounded size and serialised into one row.
Neither side is duplicated for the other: a task holds one block, streams the materialised shards,
and emits only the top k per reviewer.

Each shard is scanned in ascending asin order, pruning items that cannot beat a reviewer's current
k-th best prediction, as in MaxScore (Turtle and Flood, 1995). The result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_slot
from starsift.functions.numeric import round2_array
from starsift.operators.arrays import Cells
from starsift.operators.ratings import RATING_KEYS, UtilityMatrix
from starsift.operators.relational import get_top_k_per_group
from starsift.operators.similarity import item_neighbors
from starsift.sources.scratch import materialize, drop_scratch_tables

NUM_TOP_ITEMS = 10
# A neighbour that appears in more than this many of a shard's lists is a hub. Each hub gets a
# membership bitmap so that its posting list can be skipped.
HUB_SIZE = 200
# Maximum hub bitmaps per shard. Posting lists of any further hubs are scanned normally.
MAX_HUBS = 4096
# Approximate limits on the ratings and neighbour-list entries that a task holds in memory.
BLOCK_RATINGS = 1_500_000
SHELF_PLACES = 4_000_000
# Bounds task runtime. Additional shards are searched by additional tasks.
SHARDS_PER_TASK = 8

_REVIEWER_BATCH_SIZE = 512
_LOOKUP_CELLS = 2**23
_CANDIDATE_BATCH_SIZE = 2**15
_POSITION_BATCH_SIZE = 2**16
_TOP_ITEMS_SCHEMA = pa.schema(
    {"reviewer_id": pa.string(), "asin": pa.string(), "prediction": pa.float64()}
)


def recommend_top_items(
    matrix: UtilityMatrix,
    k: int = NUM_TOP_ITEMS,
    neighbors: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return each reviewer's top k predictions as ``reviewer_id, rank, asin, prediction``.

    Ties are broken by ascending asin. ``neighbors`` supplies precomputed neighbour lists; by
    default they are computed from the matrix. ``hub_size`` affects performance only.
    """
    entries = F.collect_list(F.struct("neighbor_asin", "sim"))
    neighbor_lists = materialize(
        (neighbors or item_neighbors(matrix))
        .groupBy("asin")
        .agg(entries["neighbor_asin"].alias("listed"), entries["sim"].alias("sims"))
    )
    ratings = matrix.ratings.select(*RATING_KEYS, "rating")
    n_shards, n_blocks = _choose_partition_counts(neighbor_lists, ratings)
    min_rated = matrix.rules.min_rated_neighbors
    max_hubs = MAX_HUBS

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TOP_ITEMS_SCHEMA.empty_table()
        for batch in batches:
            for tile in zip(*batch.columns):
                shard, block = map(_deserialize_partition, tile)
                tile_top_k = _NeighborShard(
                    shard, min_rated, hub_size, max_hubs
                ).best_for(block, k)
                top_k = (
                    _merge_top_k(top_k, tile_top_k, k) if top_k.num_rows else tile_top_k
                )
        yield from top_k.to_batches()

    shards = materialize(
        _serialize_partitions(neighbor_lists, "asin", n_shards).toDF("shelf")
    )
    blocks = (
        _serialize_partitions(ratings, "reviewer_id", n_blocks)
        .toDF("block")
        .hint("shuffle_replicate_nl")
    )
    tiles = shards.coalesce(math.ceil(n_shards / SHARDS_PER_TASK)).crossJoin(blocks)
    schema = "reviewer_id string, asin string, prediction double"
    recommendations = materialize(
        get_top_items(tiles.mapInArrow(search_tiles, schema), k)
    )
    drop_scratch_tables(neighbor_lists, shards)
    return recommendations


def get_top_items(predictions: DataFrame, k: int = NUM_TOP_ITEMS) -> DataFrame:
    """Return each reviewer's top k predictions, ranked from 1, breaking ties by ascending asin."""
    top_k = get_top_k_per_group(
        predictions, ["reviewer_id"], [F.desc("prediction"), "asin"], k
    )
    return top_k.select("reviewer_id", "rank", "asin", "prediction")


def _choose_partition_counts(
    neighbor_lists: DataFrame, ratings: DataFrame
) -> tuple[int, int]:
    """Choose shard and block counts that bound task size and keep all cores busy."""
    n_cores = neighbor_lists.sparkSession.sparkContext.defaultParallelism
    n_entries = neighbor_lists.selectExpr("count(*) * max(size(sims))").first()[0] or 1
    n_shards = math.ceil(n_entries / SHELF_PLACES)
    return n_shards, n_cores * max(
        math.ceil(ratings.count() / (n_cores * BLOCK_RATINGS)), 1
    )


def _serialize_partitions(rows: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Hash-partition rows by key and serialise each non-empty partition to one Arrow IPC blob."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(
                sink, partition[0].schema, options=options
            ) as writer:
                writer.write_table(pa.Table.from_batches(partition).combine_chunks())
            yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})

    return rows.repartitionById(n_partitions, hash_slot(n_partitions, key)).mapInArrow(
        serialize, "part binary"
    )


def _deserialize_partition(part: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(part.as_py()).read_all()


def _merge_top_k(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Merge results from different shards into each reviewer's top k, as in ``get_top_items``."""
    sort_keys = [
        ("reviewer_id", "ascending"),
        ("prediction", "descending"),
        ("asin", "ascending"),
    ]
    merged = pa.concat_tables([left, right]).combine_chunks().sort_by(sort_keys)
    reviewers = (
        merged["reviewer_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return merged.filter(
        np.arange(len(reviewers)) - np.searchsorted(reviewers, reviewers) < k
    )


class _NeighborShard:
    """A shard of neighbour lists, sorted by asin, with neighbours encoded as column indices."""

    def __init__(
        self, neighbor_lists: pa.Table, min_rated: int, hub_size: int, max_hubs: int
    ) -> None:
        neighbor_lists = neighbor_lists.sort_by("asin")
        encoded = (
            pc.list_flatten(neighbor_lists["listed"])
            .combine_chunks()
            .dictionary_encode()
        )
        self.asins = neighbor_lists["asin"]
        self.neighbors = encoded.dictionary
        self.min_rated = min_rated
        lengths = pc.list_value_length(neighbor_lists["sims"]).to_numpy()
        self.filled = np.arange(lengths.max()) < lengths[:, None]
        # Pad shorter lists with a sentinel column that no reviewer has rated.
        self.width = len(self.neighbors) + 1
        self.listed = np.full(self.filled.shape, self.width - 1)
        self.sims = np.zeros(self.filled.shape)
        self.listed[self.filled] = columns = encoded.indices.to_numpy()
        self.sims[self.filled] = pc.list_flatten(neighbor_lists["sims"]).to_numpy()

        posting_lengths = np.bincount(columns)
        hubs = np.argsort(-posting_lengths)[
            : min(max_hubs, (posting_lengths > hub_size).sum())
        ]
        # Hubs are numbered from 1. All other neighbours share bitmap 0, which matches every item.
        self.hub = np.zeros(self.width, int)
        self.hub[hubs] = np.arange(len(hubs)) + 1
        self.bitmaps = np.zeros((len(hubs) + 1, len(lengths) // 8 + 1), np.uint8)
        items = np.repeat(np.arange(len(lengths)), lengths)
        bits = (1 << (items & 7)).astype(np.uint8)
        np.bitwise_or.at(self.bitmaps, (self.hub[columns], items >> 3), bits)
        self.bitmaps[0] = 255

    def best_for(self, block: pa.Table, k: int) -> pa.Table:
        """Return this shard's top k unrated items for each reviewer in a block of ratings."""
        encoded = block["reviewer_id"].combine_chunks().dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy())
        reviewers, ratings = (
            array.to_numpy()[order] for array in (encoded.indices, block["rating"])
        )
        columns, items = (
            pc.index_in(block["asin"], ids).fill_null(-1).to_numpy()[order].astype(int)
            for ids in (self.neighbors, self.asins)
        )
        # Each segment doubles the number of items covered, so the pruning threshold rises early.
        bounds = [
            0,
            *(k << n for n in range(1, (len(self.asins) // k).bit_length() + 2)),
        ]
        segments = [
            _InvertedIndexSegment(self, lo, hi)
            for lo, hi in zip(bounds, bounds[1:])
            if lo < len(self.asins)
        ]
        batch_size = min(max(_LOOKUP_CELLS // self.width, 1), _REVIEWER_BATCH_SIZE)
        has_rated = np.zeros(batch_size * self.width, bool)
        rating_lookup = np.empty(batch_size * self.width)
        results = []
        for start in range(0, len(encoded.dictionary), batch_size):
            batch = slice(
                *np.searchsorted(reviewers, np.int32([start, start + batch_size]))
            )
            rows = reviewers[batch].astype(int) - start
            rated_neighbors = Cells(rows, columns[batch], ratings[batch]).take(
                columns[batch] >= 0
            )
            rated_keys = pa.array(
                (rows * len(self.asins) + items[batch])[items[batch] >= 0]
            )
            lookup_idx = rated_neighbors.rows * self.width + rated_neighbors.columns
            has_rated[lookup_idx], rating_lookup[lookup_idx] = (
                True,
                rated_neighbors.values,
            )
            top_k = rated_neighbors.take(slice(0))
            thresholds = np.full(batch_size, -np.inf)
            for segment in segments:
                for candidates in segment.candidates(self, rated_neighbors, thresholds):
                    scored = self._predict(*candidates, has_rated, rating_lookup)
                    scored = scored.take(scored.values >= thresholds[scored.rows])
                    already_rated = pc.is_in(
                        scored.rows * len(self.asins) + scored.columns, rated_keys
                    )
                    scored = scored.take(~np.asarray(already_rated))
                    top_k, ranks = _get_top_k_per_row(
                        Cells(*map(np.concatenate, zip(top_k, scored))), k
                    )
                    thresholds[top_k.rows[ranks == k]] = top_k.values[ranks == k]
            has_rated[lookup_idx] = False
            results.append((top_k.rows + start, top_k.columns, top_k.values))
        rows, items, predictions = map(np.concatenate, zip(*results))
        ids = encoded.dictionary.take(rows), self.asins.take(items)
        return pa.table([*ids, predictions], schema=_TOP_ITEMS_SCHEMA)

    def _predict(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        has_rated: np.ndarray,
        rating_lookup: np.ndarray,
    ) -> Cells:
        """Predict ratings for the (reviewer row, item) pairs with enough rated neighbours."""
        list_length = self.listed.shape[1]
        offsets = rows * self.width
        hits = [rows[:0]]
        batch_size = max(_POSITION_BATCH_SIZE // list_length, 1)
        for start in range(0, len(rows), batch_size):
            lookup_idx = self.listed.take(items[start : start + batch_size], axis=0)
            lookup_idx += offsets[start : start + batch_size, None]
            hits.append(
                np.flatnonzero(has_rated.take(lookup_idx, mode="wrap"))
                + start * list_length
            )
        hits = np.concatenate(hits)
        pair_idx = hits // list_length
        entry_idx = hits + (items[pair_idx] - pair_idx) * list_length
        sims = self.sims.take(entry_idx)
        ratings = rating_lookup[offsets[pair_idx] + self.listed.take(entry_idx)]
        n_rated, sim_sum, weighted_sum = (
            np.bincount(pair_idx, x, len(rows)) for x in (None, sims, sims * ratings)
        )
        eligible = n_rated >= self.min_rated
        return Cells(
            rows[eligible],
            items[eligible],
            round2_array(weighted_sum[eligible] / sim_sum[eligible]),
        )


class _InvertedIndexSegment:
    """An inverted index over a contiguous range of a shard's items.

    Each neighbour's posting list holds the items that list it, in ascending similarity order.
    """

    def __init__(self, shard: _NeighborShard, start: int, end: int) -> None:
        filled = shard.filled[start:end]
        self.levels, level_idx = np.unique(
            shard.sims[start:end][filled], return_inverse=True
        )
        keys = shard.listed[start:end][filled] * len(self.levels) + level_idx
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = start + np.nonzero(filled)[0][order]
        self.starts = np.searchsorted(
            self.keys, np.arange(shard.width) * len(self.levels)
        )

    def candidates(
        self, shard: _NeighborShard, rated_neighbors: Cells, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (reviewer, item) pairs, including all that beat the reviewer's threshold.

        An item that beats the threshold must have a neighbour rated above it. Among those
        neighbours, the hub with the longest posting list (the reviewer's *top hub*) can be skipped
        when a second rated neighbour is required, since the item is reachable through that one.
        If the second rating is below the threshold, the weighted mean only stays above it when the
        similarity is small, so only a prefix of that posting list needs scanning.
        """
        rows, columns, ratings = rated_neighbors
        starts = self.starts[columns]
        lengths = self.starts[columns + 1] - starts
        # A mean must exceed the threshold by 0.005 to round above it. The slack allows for
        # floating-point error.
        tolerance = 1e-12 * np.bincount(rows, np.abs(ratings), len(thresholds))
        margins = ratings - (thresholds + 0.004 - tolerance)[rows]
        scan_lengths = np.where(margins <= 0, 0, lengths)
        required_hubs = np.zeros(len(rows), int)
        if shard.min_rated > 1:
            hub_idx = np.flatnonzero(scan_lengths * shard.hub[columns])
            top_hubs = _get_top_k_per_row(
                Cells(rows[hub_idx], hub_idx, scan_lengths[hub_idx]), 1
            )[0].columns
            top_hub_by_row = np.full(len(thresholds), -1)
            top_hub_by_row[rows[top_hubs]] = top_hubs
            low_idx = np.flatnonzero(
                (margins <= 0) & (lengths > 0) & (top_hub_by_row[rows] >= 0)
            )
            paired_hubs = top_hub_by_row[rows[low_idx]]
            with np.errstate(all="ignore"):
                max_sims = (
                    self.levels[-1] * margins[paired_hubs] / np.abs(margins[low_idx])
                )
            end_keys = columns[low_idx] * len(self.levels) + np.searchsorted(
                self.levels, max_sims, "right"
            )
            prefix_lengths = np.searchsorted(self.keys, end_keys) - starts[low_idx]
            skipped = np.zeros(len(rows), bool)
            skipped[top_hubs] = (
                np.bincount(paired_hubs, prefix_lengths, len(rows))[top_hubs]
                < scan_lengths[top_hubs]
            )
            scan_lengths[skipped] = 0
            scan_lengths[low_idx], required_hubs[low_idx] = (
                prefix_lengths * skipped[paired_hubs],
                shard.hub[columns[paired_hubs]],
            )
        ends = np.cumsum(scan_lengths)
        for start in range(0, scan_lengths.sum(), _CANDIDATE_BATCH_SIZE):
            positions = np.arange(start, min(start + _CANDIDATE_BATCH_SIZE, ends[-1]))
            rating_idx = np.searchsorted(ends, positions, "right")
            items = self.items[positions + (starts + scan_lengths - ends)[rating_idx]]
            is_candidate = (
                shard.bitmaps[required_hubs[rating_idx], items >> 3] >> (items & 7)
            ) & 1 == 1
            yield rows[rating_idx[is_candidate]], items[is_candidate]


def _get_top_k_per_row(cells: Cells, k: int) -> tuple[Cells, np.ndarray]:
    """Return each row's top k distinct cells and 1-based ranks, breaking ties by lowest column."""
    flat_idx = cells.rows * (cells.columns.max(initial=0) + 1) + cells.columns
    cells = cells.take(np.unique(flat_idx, return_index=True)[1])
    cells = cells.take(np.lexsort((-cells.values, cells.rows.astype(np.int16))))
    ranks = np.arange(len(cells.rows)) - np.searchsorted(cells.rows, cells.rows) + 1
    return cells.take(ranks <= k), ranks[ranks <= k]
