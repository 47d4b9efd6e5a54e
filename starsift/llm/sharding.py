"""Partition a corpus into size-balanced shards using a fixed set of virtual slots.

Each record's key is hashed to a virtual slot, and a small versioned map assigns slots to shards.
Rebalancing or adding shards updates the map and moves only the reassigned slots.

Keying by text co-locates duplicates in one shard, so they can be found without another shuffle.
Keying by id keeps a document in the same shard when it is edited.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_slot
from starsift.llm.arrays import constant_array
from starsift.llm.frames import with_struct_fields
from starsift.llm.text import or_empty
from starsift.operators.ordered import with_window_measures, sum_before
from starsift.operators.skew import get_rows_per_slice
from starsift.sources import files
from starsift.sources.scratch import materialize, drop_scratch_tables

N_SLOTS = 8192
ID_BYTES = 8
# Stop rebalancing once the largest and smallest shards are within this fraction of the mean size.
TOLERANCE = 0.005


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed on the ``key`` column. ``spread`` lists the hashes of hot keys, which would
    each fill over half a shard and are therefore salted with the document id.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    key: str = "text"
    spread: list[int] = field(default_factory=list)

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version (default: latest) from ``map_dir``, or return None if missing."""
        pattern = "slot-map-*.json" if version is None else _file_name(version)
        name = next(files.glob_relative_paths(spark, map_dir, pattern), None)
        return (
            cls(**files.read_json(spark, files.join_path(map_dir, name)))
            if name
            else None
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Existing versions are never overwritten."""
        files.create_json(
            spark, files.join_path(map_dir, _file_name(self.version)), asdict(self)
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, hot_keys: Sequence[int] = ()
    ) -> "SlotMap":
        """Return the next version, balanced across ``n_shards``, or ``self`` if nothing changes."""
        shard_slots = [[] for _ in range(n_shards)]
        unassigned = []
        for slot, shard in enumerate(self.shard_of_slot):
            (shard_slots[shard] if 0 <= shard < n_shards else unassigned).append(
                (slot_bytes[slot], slot)
            )
        _assign_slots(unassigned, shard_slots)
        _rebalance_shards(shard_slots)
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
        }
        assignments = [slot_to_shard[slot] for slot in range(len(slot_to_shard))]
        new_map = replace(
            self, n_shards=n_shards, shard_of_slot=assignments, spread=list(hot_keys)
        )
        return self if new_map == self else replace(new_map, version=self.version + 1)

    def group(self) -> Column:
        """Return the hash of a document's shard key, treating null as an empty string."""
        return F.xxhash64(or_empty(F.col(self.key).cast("string")))

    def virtual_slot(self, key_hash: Column) -> Column:
        """Return a document's virtual slot from its ``key_hash``, salting hot keys with the id."""
        salt = F.when(key_hash.isin(self.spread), F.col("doc_id").cast("bigint"))
        return hash_slot(len(self.shard_of_slot), key_hash, salt)

    def shard(self, virtual_slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return constant_array(self.shard_of_slot, "int")[virtual_slot]


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = N_SLOTS,
    key: str = "text",
) -> DataFrame:
    """Rebalance the slot map in ``map_dir`` for these documents and return their shard manifest.

    The first call creates the map. Later calls add a version if slots have to move. The manifest
    has one row per input row, with exactly these columns:

    * ``doc_id``, ``size`` (the text's UTF-8 bytes plus 8) and ``text_crc32``. Null text is 0 bytes.
    * ``virtual_slot``. Rows with the same ``key`` share a slot, and therefore a shard, unless they
      would fill over half a shard. Balance takes priority, so such hot keys are salted with the id.
    * ``shard`` and ``map_version``.
    * ``position`` within the shard, contiguous from 0, ordered by virtual slot and id, nulls first.

    Slots are never split, so rows with the same id and key share a shard, and balance is limited by
    the largest slot. Texts are scanned once and are never truncated or shuffled. Empty input
    returns no rows. The result is independent of row order and partitioning.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"the number of shards must be from 1 to {n_slots}, not {n_shards}"
        )
    spark = docs.sparkSession
    previous = SlotMap.load(spark, map_dir) or SlotMap(0, 0, [-1] * n_slots, key)
    if (prev_n_slots := len(previous.shard_of_slot), previous.key) != (n_slots, key):
        raise ValueError(
            f"the map in {map_dir} has {prev_n_slots} slots, keyed by {previous.key}"
        )

    records = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(or_empty("text")).cast("bigint") + ID_BYTES).alias("size"),
            F.crc32(or_empty("text")).alias("text_crc32"),
            previous.group().alias("group"),
        )
        .groupBy("doc_id", "size", "text_crc32", "group")
        .agg(F.count("*").alias("copies"), F.sum("size").alias("bytes"))
    )
    hot_keys = _oversized_groups(records, n_shards)
    slot = replace(previous, spread=hot_keys).virtual_slot(F.col("group"))
    assigned_df = records.withColumn("virtual_slot", slot)
    slot_bytes = [0] * n_slots
    for slot_id, size in (
        assigned_df.groupBy("virtual_slot").agg(F.sum("bytes")).collect()
    ):
        slot_bytes[slot_id] = size
    current = previous.rebalanced(slot_bytes, n_shards, hot_keys)
    if current is not previous:
        current.save(spark, map_dir)
    manifest = _assign_position_ranges(
        assigned_df.withColumn("shard", current.shard(F.col("virtual_slot")))
    )
    drop_scratch_tables(records)
    return manifest.withColumn("map_version", F.lit(current.version))


def write_shards(
    docs: DataFrame, slot_map: SlotMap, path: str, since: SlotMap | None = None
) -> None:
    """Write the documents with their ``virtual_slot`` to a new directory, partitioned by ``shard``.

    If ``since`` is given, write only documents whose shard has changed since that version. Large
    shards are range-partitioned by slot across multiple tasks. Edge-case rows are assigned as in
    ``plan_shards``. Existing ``virtual_slot`` and ``shard`` columns are overwritten.
    """

    def assign_shard(version: SlotMap) -> Column:
        slot = version.virtual_slot(version.group())
        return F.struct(slot.alias("virtual_slot"), version.shard(slot).alias("shard"))

    if since:
        docs = docs.filter(
            assign_shard(slot_map)["shard"] != assign_shard(since)["shard"]
        )
    assigned_df = with_struct_fields(docs, assign_shard(slot_map))
    sort_cols = "shard", "virtual_slot", "doc_id"
    partitioned_df = assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    partitioned_df.write.partitionBy("shard").parquet(path)


def _file_name(version: int) -> str:
    return f"slot-map-{version:08d}.json"


def _oversized_groups(records: DataFrame, n_shards: int) -> list[int]:
    """Return the key hashes with over half a shard's bytes (always fewer than ``2 * n_shards``)."""
    max_bytes = records.agg(F.sum("bytes")).scalar() / (2 * n_shards)
    group_sizes = records.groupBy("group").agg(F.sum("bytes").alias("total"))
    return sorted(
        row.group for row in group_sizes.filter(F.col("total") > max_bytes).collect()
    )


def _assign_position_ranges(records: DataFrame) -> DataFrame:
    """Assign each distinct record a position range, exploding large ranges across several tasks."""
    slice_size = get_rows_per_slice(records.sparkSession)
    sort_cols = "virtual_slot", "doc_id", "text_crc32", "size"
    return (
        with_window_measures(
            records.drop("group", "bytes"),
            ["shard"],
            sort_cols,
            start=sum_before("copies"),
        )
        .withColumn("last", F.expr("start + copies - 1"))
        .withColumn("start", F.expr(f"explode(sequence(start, last, {slice_size:d}))"))
        .repartition("shard", "start")
        .withColumn("last", F.least("last", F.col("start") + (slice_size - 1)))
        .withColumn("position", F.explode(F.sequence("start", "last")))
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "position")
    )


def _assign_slots(
    unassigned: list[tuple[int, int]], shard_slots: list[list[tuple[int, int]]]
) -> None:
    """Assign each (bytes, slot) to the smallest shard, largest first; round-robin empty slots."""
    loads = sorted(
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for size, slot in sorted(unassigned, reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        shard_slots[shard if size else slot % len(shard_slots)].append((size, slot))


def _rebalance_shards(shard_slots: list[list[tuple[int, int]]]) -> None:
    """Move slots from the largest shard to the smallest as long as this reduces the imbalance."""
    for slots in shard_slots:
        slots.sort()
    loads = {
        shard: sum(size for size, _ in slots) for shard, slots in enumerate(shard_slots)
    }
    max_gap = TOLERANCE * sum(loads.values()) / len(shard_slots)
    while True:
        source, target = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[source] - loads[target]
        if gap <= max_gap:
            return
        i = bisect_left(shard_slots[source], (gap / 2,))
        candidates = [
            s for s in shard_slots[source][max(i - 1, 0) : i + 1] if 0 < s[0] < gap
        ]
        if not candidates:
            # This shard's slots are too large to move, so exclude it and rebalance the rest.
            del loads[source]
            continue
        best_slot = min(candidates, key=lambda s: abs(s[0] - gap / 2))
        shard_slots[source].remove(best_slot)
        insort(shard_slots[target], best_slot)
        loads[source] -= best_slot[0]
        loads[target] += best_slot[0]
