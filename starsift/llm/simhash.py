"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before the search, then sharded so that any two within the Hamming
radius share a shard. Executors build one BK-tree per shard, and the trees are sent to the tasks
that query them. The search misses no matches and does not cap the group size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.functions.hashing import hash_slot
from starsift.llm.arrays import bind, sliding_windows
from starsift.llm.batches import to_list_array, flat, limit_arrow_batch_size
from starsift.llm.bk_tree import build_tree, search_tree
from starsift.llm.frames import (
    SOURCE_PARTITION_COLUMN,
    can_broadcast,
    document_key,
    join_findings,
    quoted_columns,
    with_source_partition,
)
from starsift.llm.text import WORD, ascii_lower, extract_matches, or_empty
from starsift.operators.graph import connected_components
from starsift.operators.skew import KeySplit, with_key_stats
from starsift.sources.scratch import materialize, drop_scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
BUCKET_LIMIT = 4096
PROBES_PER_BLOCK = 512
BROADCAST_TREES = 128


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and blank texts get fingerprint 0, which is matched like any other. Sharing an id
    does not link two rows. ``bucket_limit`` bounds the work per task and never changes the result.
    Texts are never truncated, and empty input returns no rows.
    """
    return assign_duplicate_groups(
        docs, shingle_words, max_distance, bucket_limit
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest text hash,
    then by the smallest JSON representation of the row.
    """
    duplicates = materialize(
        assign_duplicate_groups(docs, shingle_words, max_distance, bucket_limit)
        .groupBy("document", F.expr("document = leader").alias("leads"))
        .agg(F.count("*").alias("n"))
        .filter("n > 1 OR NOT leads")
    )
    joined, match_col = join_findings(docs, duplicates)
    unique_docs = joined.filter(F.isnull(match_col)).drop(match_col)
    if duplicates.filter("leads").isEmpty():
        return unique_docs
    row = F.struct(*quoted_columns(docs))
    ties = joined.filter(F.col(match_col)["leads"]).groupBy(match_col)
    return unique_docs.union(
        ties.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``document`` key and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Shingles
    are ASCII-lowercased word n-grams, including repeats. A text with fewer than ``shingle_words``
    words is a single shingle.
    """

    def hash_shingle(*shingle: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", *shingle))

    def hash_all_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words)
        window_hashes = sliding_windows(words, shingle_words, hash_shingle)
        return F.when(is_short, F.array(hash_shingle(words))).otherwise(window_hashes)

    hashes = bind(
        extract_matches(ascii_lower(or_empty("text")), WORD), hash_all_shingles
    )
    hashed = docs.select(
        select_without_pushdown(
            document_key().alias("document"), hashes.alias("hashes")
        )
    )
    simhash_udf = F.arrow_udf(_majority_bits, "bigint")
    return hashed.select("document", simhash_udf("hashes").alias("fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges with the same connected components as linking all pairs within ``radius``.

    ``fingerprints`` must be a materialized table of distinct fingerprints.

    The largest trees take longest to search, so they are broadcast to spread their probes across
    all tasks. Broadcasting every tree would route all fingerprints through the driver, so the
    remaining trees are joined to their probes on the shard key.
    """
    if radius < 0 or 2**radius > bucket_limit:
        raise ValueError(
            f"the radius must be from 0 to log2({bucket_limit}), not {radius}"
        )

    def build_shard_tree(members: pa.Table) -> pa.Table:
        nodes, edges = build_tree(np.unique(members["fingerprint"].to_numpy()))
        return pa.table(
            {
                "shard": members["shard"][:1],
                "nodes": to_list_array(nodes),
                "edges": to_list_array(edges),
            }
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
                matches = search_tree(*(cell.values.to_numpy() for cell in row), radius)
                yield pa.record_batch(list(_spanning_edges(*matches)), ["a", "b"])

    shards = assign_candidate_shards(fingerprints, radius, bucket_limit).groupBy(
        "shard"
    )
    trees = materialize(
        shards.applyInArrow(
            build_shard_tree, "shard int, nodes array<bigint>, edges array<bigint>"
        )
    )
    largest = (
        trees.orderBy(F.size("nodes").desc(), "shard")
        .select("shard")
        .take(BROADCAST_TREES)
    )
    is_large = F.col("shard").isin([row.shard for row in largest])
    large_trees = materialize(trees.filter(is_large))
    small_trees = trees.filter(~is_large)
    hinted_trees = large_trees.hint(
        "broadcast" if can_broadcast(large_trees) else "merge"
    )
    searches = _probe_blocks(large_trees).hint("rebalance").join(hinted_trees, "shard")
    searches = searches.union(
        _probe_blocks(small_trees).join(small_trees.hint("merge"), "shard")
    )
    return searches.mapInArrow(search_batches, "a bigint, b bigint")


def assign_candidate_shards(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``shard, fingerprint`` rows where any two fingerprints within ``radius`` share a shard.

    If the bits are split into radius + 1 blocks, two such fingerprints match on at least one block.
    A bucket holds the fingerprints that match on the bits of a mask. Oversized buckets are split
    recursively on their remaining bits until none exceeds ``bucket_limit``. Buckets are then
    hash-partitioned into shards.
    """
    pending, masks = fingerprints.select(
        "fingerprint", _signed_long_literal(0).alias("mask")
    ), [0]
    bucket = F.struct("mask", F.expr("fingerprint & mask").alias("bits")).alias(
        "bucket"
    )
    assignments, n_members = [], 0
    while masks:
        refined = F.map_from_arrays(
            F.array(*map(_signed_long_literal, masks)),
            F.array(*(_refine_masks(mask, radius) for mask in masks)),
        )
        members = pending.select(
            "fingerprint", F.explode(refined[F.col("mask")]).alias("mask")
        )
        # Deduplicate from the second split on, as different masks can refine to the same mask.
        members = (members.distinct() if assignments else members).select(
            "fingerprint", bucket
        )
        n_members += pending.count() * (radius + 1)
        bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
        oversized = materialize(bucket_sizes.filter(F.col("n") > bucket_limit))
        masks = [
            row.mask for row in oversized.select("bucket.mask").distinct().collect()
        ]
        if masks:
            key_split = KeySplit.measure(oversized, "bucket", ["fingerprint"])
            flagged = materialize(key_split.join(members, oversized, "left"))
            pending = flagged.filter("n IS NOT NULL").select(
                "fingerprint", "bucket.mask"
            )
            members = flagged.filter("n IS NULL").select("fingerprint", "bucket")
        assignments.append(members)
    shard = hash_slot(math.ceil(4 * n_members / bucket_limit) or 1, "bucket")
    return reduce(DataFrame.union, assignments).select(
        shard.alias("shard"), "fingerprint"
    )


def assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader`` (its group's min key)."""
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprinted = materialize(fingerprint_documents(docs, shingle_words))
    counts = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.count("*").alias("n"), F.min("document").alias("first")
        )
    )
    components = connected_components(link_fingerprints(counts, radius, bucket_limit))
    duplicates = materialize(
        counts.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    min_key = F.min("first").alias("leader")
    leaders = with_key_stats(
        duplicates, "component", min_key, spread_by=["fingerprint"]
    )
    leaders = materialize(leaders.select("fingerprint", "leader"))
    drop_scratch_tables(duplicates)
    key_split = KeySplit.measure(
        counts, "fingerprint", ["document", SOURCE_PARTITION_COLUMN]
    )
    joined = key_split.join(with_source_partition(fingerprinted), leaders, "left")
    return joined.withColumn("leader", F.coalesce("leader", "document"))


def _probe_blocks(trees: DataFrame) -> DataFrame:
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("nodes"), F.lit(PROBES_PER_BLOCK))
    )
    block = F.slice("nodes", "first", PROBES_PER_BLOCK).alias("probes")
    return trees.withColumn("first", block_starts).select("shard", block)


def _refine_masks(mask: int, radius: int) -> Column:
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return F.array(
        *(
            _signed_long_literal(mask | sum(unset_bits[i :: radius + 1]))
            for i in range(radius + 1)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**BITS - 2**63).cast("bigint")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    lengths = np.asarray(pc.list_value_length(hashes))
    offsets = np.repeat(np.arange(len(hashes)) * 256, lengths)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    majority = np.empty((len(hashes), 8), np.uint8)
    for i, column in enumerate(flat(hashes).view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(offsets + column, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        bit_counts = np.einsum("dv,vb->db", histograms, byte_to_bits)
        majority[:, i] = np.packbits(2 * bit_counts > lengths[:, None])
    return pa.array(majority.view(np.int64).ravel())


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each fingerprint to the smallest in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
