"""Aggregation and lookups for sharded tables that map n-grams of word IDs to integers.

These operations are a grouped sum and a join. One Spark row per token would shuffle many times the
corpus size, so each block first deduplicates its n-grams and packs those for the same shard into a
single row. The number of shards scales with the data.

A block holds a limited number of n-grams, so its rows would shrink as the shard count grows. Each
task therefore sends to at most ``FAN_OUT`` others. Above that limit, n-grams are routed in *hops*:
first to a relay for a range of shards, which merges n-grams from many blocks and then acts as a
block itself. Two hops support about ten trillion tokens.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import explode_slots, hash_slot
from starsift.llm.batches import (
    answer_groups,
    to_binary_array,
    to_byte_buffer,
    map_blocks,
    map_groups,
    lengths_to_offsets,
    split_by_shard,
    materialize_blocks,
)
from starsift.sources.scratch import drop_scratch_tables

NGRAMS_PER_SHARD = 750_000
FAN_OUT = 4096
RESPONSE_FIELDS = "block bigint, shard bigint, values binary"
SHARD_FIELDS = "shard bigint, ngrams binary, values binary"
# Odd multiplier used for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: a matrix of ``distinct`` rows, indexed by ``places``."""

    distinct: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> "Ngrams":
        """Dictionary-encode the rows of a matrix, with the distinct rows in sorted order."""
        order = _argsort_rows(ngrams)
        sorted_ngrams = ngrams.take(order, axis=0)
        change_masks = (np.diff(column, prepend=-1) != 0 for column in sorted_ngrams.T)
        is_first = reduce(np.logical_or, change_masks)
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_first) - 1
        return cls(sorted_ngrams.compress(is_first, axis=0), inverse)


@dataclass(frozen=True)
class ShardLayout:
    """A table's sharding scheme and the binary encoding of its ``ngrams`` and ``values``.

    Both are matrices, with ``order`` and ``width`` columns respectively, stored row-major in the
    smallest unsigned type that fits ``max_word`` or ``max_value``.
    """

    n_shards: int
    order: int
    width: int
    max_word: int
    max_value: int
    fan_out: int = FAN_OUT

    @property
    def spans(self) -> list[int]:
        """The number of shards per destination at each hop. Always 1 for the last hop."""
        n_hops = next(n for n in range(1, 64) if self.fan_out**n >= self.n_shards)
        hop_fan_out = next(
            n for n in range(1, self.fan_out + 1) if n**n_hops >= self.n_shards
        )
        return [
            hop_fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))
        ]

    def copies(self, n_ngrams: int, hop: int) -> int:
        """Return the salt buckets per destination that limit each task to a shard's worth of n-grams."""
        n_destinations = math.ceil(self.n_shards / self.spans[hop])
        return math.ceil(n_ngrams / (n_destinations * NGRAMS_PER_SHARD)) or 1

    def ngrams(self, rows: pa.Table) -> np.ndarray:
        """Decode the ``ngrams`` column into a single matrix."""
        return _decode(rows["ngrams"], self.max_word, self.order)

    def values(self, rows: pa.Table) -> np.ndarray:
        """Decode the ``values`` column into a single matrix."""
        return _decode(rows["values"], self.max_value, self.width)

    def partial_sums(
        self, ngrams: Ngrams, values: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Sum values by n-gram within a task, drop all-zero rows and partition the rest by shard."""
        sums = np.zeros((self.width, len(ngrams.distinct)), np.int64)
        for total, column in zip(sums, values.T):
            np.add.at(total, ngrams.places, column)
        nonzero = np.flatnonzero(sums.any(axis=0))
        order, shards, offsets = self.route(ngrams.distinct.take(nonzero, axis=0), hop)
        keys, sums = (
            rows.take(nonzero[order], axis=0) for rows in (ngrams.distinct, sums.T)
        )
        columns = _encode(keys, self.max_word, offsets), _encode(
            sums, self.max_value, offsets
        )
        return pa.table([shards, *columns], ["shard", "ngrams", "values"])

    def route(
        self, ngrams: np.ndarray, hop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition by first word with ``split_by_shard``, salting frequent words to avoid skew.

        The word of rank r starts at most 1 / r of all n-grams. Hashing their remaining words into
        4 * n_shards / r salt buckets limits each bucket to a quarter of an average shard.
        """
        first_word, *suffix_words = ngrams.view(np.uint64).T
        suffix_hash = reduce(
            lambda acc, word: _mix_hash(acc + word),
            suffix_words,
            np.zeros_like(first_word),
        )
        n_buckets = 4 * self.n_shards // (first_word + 1) + 1
        shards = (
            _mix_hash(_mix_hash(first_word) + suffix_hash % n_buckets) % self.n_shards
        )
        return split_by_shard(shards // self.spans[hop])


@dataclass(frozen=True)
class NgramTable:
    """A materialized n-gram table with one row per shard."""

    shards: DataFrame
    layout: ShardLayout


Lookup = tuple[NgramTable, Callable[[pa.Table], Ngrams]]


def materialize_sums(
    partials: DataFrame, n_ngrams: int, layout: ShardLayout
) -> NgramTable:
    """Merge all ``partial_sums``, which hold at most ``n_ngrams``, and materialize the result.

    A frequent n-gram has a partial sum from every block, so they are merged one chunk at a time.
    """

    def merge_partials(next_hop: int, chunks: Iterator[pa.Table]) -> list[pa.Table]:
        sums = []
        for chunk in chunks:
            combined = pa.concat_tables([*sums, chunk], promote_options="permissive")
            ngrams = Ngrams.of(layout.ngrams(combined))
            sums = [layout.partial_sums(ngrams, layout.values(combined), next_hop)]
        return sums

    for hop in range(len(layout.spans) - 1):
        salted = partials.withColumn(
            "copy", hash_slot(layout.copies(n_ngrams, hop), "ngrams")
        )
        relays = salted.groupBy("shard", "copy")
        partials = map_groups(relays, partial(merge_partials, hop + 1), SHARD_FIELDS)
    shards = map_groups(
        partials.groupBy("shard"), partial(merge_partials, -1), SHARD_FIELDS
    )
    return NgramTable(materialize_blocks(shards), layout)


def map_blocks_with_lookups(
    blocks: DataFrame,
    n_ngrams: int,
    lookups: Sequence[Lookup],
    func: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
    hop: int = 0,
) -> DataFrame:
    """Apply ``func`` to each block and its lookup results, and materialize the output.

    ``block`` IDs must be unique. A lookup pairs a table with a function that extracts a block's
    n-grams, at most ``n_ngrams`` across all blocks. It returns one row of values per n-gram, with
    zeros for n-grams missing from the table.
    """
    responses = [
        _materialize_responses(blocks, n_ngrams, lookup, hop) for lookup in lookups
    ]
    lookup_specs = [(table.layout, extract_ngrams) for table, extract_ngrams in lookups]

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        lookup_values = []
        for i, (layout, extract_ngrams) in enumerate(lookup_specs):
            # Recompute the routing to recover the request order, so responses can omit the n-grams.
            ngrams = extract_ngrams(block)
            request_indices = np.empty(len(ngrams.distinct), np.int64)
            request_indices[layout.route(ngrams.distinct, hop)[0]] = np.arange(
                len(request_indices)
            )
            lookup_responses = block_responses.filter(
                pc.equal(block_responses["lookup"], i)
            ).sort_by("shard")
            lookup_values.append(
                layout.values(lookup_responses).take(
                    request_indices[ngrams.places], axis=0
                )
            )
        return func(block, lookup_values)

    tagged_responses = (
        df.withColumn("lookup", F.lit(i)) for i, df in enumerate(responses)
    )
    by_block = reduce(DataFrame.union, tagged_responses).groupBy("block")
    result = materialize_blocks(
        blocks.groupBy("block").cogroup(by_block).applyInArrow(process_block, schema)
    )
    drop_scratch_tables(*responses)
    return result


def _materialize_responses(
    blocks: DataFrame, n_ngrams: int, lookup: Lookup, hop: int
) -> DataFrame:
    table, extract_ngrams = lookup
    layout = table.layout

    def build_requests(block: pa.Table) -> pa.Table:
        distinct = extract_ngrams(block).distinct
        order, shards, offsets = layout.route(distinct, hop)
        ngrams = _encode(distinct.take(order, axis=0), layout.max_word, offsets)
        block_ids = pa.repeat(block["block"][0], len(shards))
        return pa.table({"block": block_ids, "shard": shards, "ngrams": ngrams})

    def resolve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        stored = layout.ngrams(shard)
        requested = layout.ngrams(requests)
        # Stored n-grams come first, so their codes equal their row indices. Misses get higher codes.
        indices = np.minimum(
            _factorize_rows(np.vstack([stored, requested]))[len(stored) :], len(stored)
        )
        values = np.vstack(
            [layout.values(shard), np.zeros((1, layout.width), np.int64)]
        )
        return _build_responses(requests, values.take(indices, axis=0), layout)

    n_salts = layout.copies(n_ngrams, hop)
    requests = map_blocks(
        blocks, build_requests, "block bigint, shard bigint, ngrams binary"
    )
    requests = requests.withColumn("copy", hash_slot(n_salts, "block"))
    if layout.spans[hop] > 1:
        return _relay_lookups(requests, n_salts, n_ngrams, table, hop + 1)
    # Replicate a table that is small relative to the requests, so no task receives too many of them.
    shards = table.shards.withColumn("copy", explode_slots(n_salts))
    return materialize_blocks(
        answer_groups(
            requests, shards, ["shard", "copy"], resolve_requests, RESPONSE_FIELDS
        )
    )


def _relay_lookups(
    requests: DataFrame, n_salts: int, n_ngrams: int, table: NgramTable, next_hop: int
) -> DataFrame:
    """Group requests into relay blocks, look them up at the next hop and return the responses."""
    layout = table.layout

    def unpack_requests(relay: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(relay["asked"][0].values)

    def extract_ngrams(relay: pa.Table) -> Ngrams:
        return Ngrams.of(layout.ngrams(unpack_requests(relay)))

    def build_relay_responses(
        relay: pa.Table, lookup_values: list[np.ndarray]
    ) -> pa.Table:
        return _build_responses(unpack_requests(relay), lookup_values[0], layout)

    by_relay = requests.groupBy(F.col("shard") * n_salts + F.col("copy"))
    request_list = F.collect_list(F.struct("block", "shard", "ngrams"))
    relays = materialize_blocks(by_relay.agg(request_list).toDF("block", "asked"))
    responses = map_blocks_with_lookups(
        relays,
        n_ngrams,
        [(table, extract_ngrams)],
        build_relay_responses,
        RESPONSE_FIELDS,
        next_hop,
    )
    drop_scratch_tables(relays)
    return responses


def _build_responses(
    requests: pa.Table, values: np.ndarray, layout: ShardLayout
) -> pa.Table:
    """Split the values of all requested n-grams into one response row per request."""
    row_bytes = layout.order * np.min_scalar_type(layout.max_word).itemsize
    offsets = lengths_to_offsets(pc.binary_length(requests["ngrams"])) // row_bytes
    encoded_values = _encode(values, layout.max_value, offsets)
    return requests.select(["block", "shard"]).append_column("values", encoded_values)


def _encode(matrix: np.ndarray, max_value: int, offsets: np.ndarray) -> pa.Array:
    downcast = matrix.astype(np.min_scalar_type(max_value), order="C")
    byte_offsets = offsets * downcast.itemsize * downcast.shape[1]
    return to_binary_array(downcast.ravel().view(np.uint8), byte_offsets).cast(
        pa.binary()
    )


def _decode(column: pa.ChunkedArray, max_value: int, width: int) -> np.ndarray:
    data, _ = to_byte_buffer(column.combine_chunks())
    return data.view(np.min_scalar_type(max_value)).astype(np.int64).reshape(-1, width)


def _argsort_rows(ngrams: np.ndarray) -> np.ndarray:
    """Return indices that sort the rows. Sorting packed key-index pairs is faster than ``argsort``."""
    order = index = np.arange(len(ngrams))
    index_bits = len(ngrams).bit_length()
    word_bits = int(ngrams.max(initial=1)).bit_length()
    words_per_key = (63 - index_bits) // word_bits
    if not words_per_key:
        return np.lexsort(ngrams.T[::-1])
    for start in reversed(range(0, ngrams.shape[1], words_per_key)):
        key = reduce(
            lambda high, low: high << word_bits | low,
            ngrams.T[start : start + words_per_key],
        )
        order = order[np.sort(key[order] << index_bits | index) & (2**index_bits - 1)]
    return order


def _factorize_rows(ngrams: np.ndarray) -> np.ndarray:
    """Assign each distinct row a zero-based code, in order of first occurrence."""
    codes = np.zeros(len(ngrams), np.int64)
    for column in ngrams.T:
        codes = pd.factorize(codes * (column.max(initial=0) + 1) + column)[0]
    return codes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return values * HASH_MULTIPLIER >> 24
