"""Approximate queries using compact, mergeable sketches."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.operators.sets import LEFT_LABEL, explode_with_left_flag
from starsift.operators.skew import MAX_BROADCAST_ROWS
from starsift.operators.vocabulary import VOCABULARY_SIZE, select_top_tokens

# 2**16 HyperLogLog registers take at most 64 KB and have a standard error of 0.4%.
HLL_PRECISION = 16
NUM_TOKEN_COUNTERS = 100_000

# A Bloom filter block is four 64-bit words, and an element sets two bits in each.
_WORDS_PER_BLOCK = 4
# This load gives a false positive rate of about 1 in 2,000.
_ELEMENTS_PER_BLOCK = 12


def build_hll_sketches(rows: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` and count ``n_rows`` per group, ignoring null keys."""
    # Hash the keys first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(key), HLL_PRECISION)
    grouped = rows.filter(F.col(key).isNotNull()).groupBy(*by)
    return grouped.agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))


def estimate_distinct(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge sketches into ``n_rows`` and an estimated ``n_keys``, per group or globally."""
    return sketches.groupBy(*by).agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_keys"),
    )


def approx_top_tokens(
    documents: DataFrame,
    text_col: str = "text",
    size: int = VOCABULARY_SIZE,
    counters: int = NUM_TOKEN_COUNTERS,
) -> DataFrame:
    """Estimate the most frequent tokens with a Misra-Gries summary of ``counters`` tokens per task.

    ``n`` never overcounts, and undercounts by at most the total token count divided by ``counters``.
    """
    if counters < size:
        raise ValueError(f"{counters} counters cannot hold {size} tokens")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # n is a token's count since it last entered the summary. Evictions decrement only weight.
        columns = ["token", "n", "weight"]
        summary = None
        for batch in batches:
            tokens, counts = pc.value_counts(batch["tokens"].flatten()).flatten()
            batch_counts = pa.table([tokens, counts, counts], columns)
            combined = (
                batch_counts
                if summary is None
                else pa.concat_tables([summary, batch_counts])
            )
            summary = (
                combined.group_by("token", use_threads=False)
                .aggregate([("n", "sum"), ("weight", "sum")])
                .rename_columns(columns)
            )
            if summary.num_rows > counters:
                summary = summary.sort_by([("weight", "descending")])
                decremented = pc.subtract(
                    summary["weight"], summary["weight"][counters]
                )
                summary = summary.set_column(2, "weight", decremented).slice(
                    0, counters
                )
        if summary is not None:
            yield from summary.select(["token", "n"]).to_batches()

    tokens = documents.select(tokenize(text_col).alias("tokens"))
    summaries = tokens.mapInArrow(summarize_partition, "token string, n bigint")
    return select_top_tokens(
        summaries.groupBy("token").agg(F.sum("n").alias("n")), size
    )


def approx_set_difference(
    sets: DataFrame,
    left: str = LEFT_LABEL,
    max_broadcast_blocks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Approximate the set difference between ``left`` and all other sets.

    The result may omit a few elements, but never includes an ``element`` of another set. The other
    sets are summarised as a blocked Bloom filter of about 21 bits per element. The filter is a table
    of blocks, probed with a broadcast join when small and a regular join otherwise.
    """
    elements = explode_with_left_flag(sets, left)
    right_elements, candidates = (
        elements.filter(F.col("is_left") == is_left) for is_left in (False, True)
    )
    n_right = right_elements.agg(F.approx_count_distinct("element")).first()[0]
    n_blocks = max(1, math.ceil(n_right / _ELEMENTS_PER_BLOCK))

    def hash_elements(rows: DataFrame) -> DataFrame:
        block = f"pmod(xxhash64(element), {n_blocks}L) AS block"
        return rows.selectExpr("element", block, "xxhash64(element, 1) AS bits")

    # Each bit position comes from a separate six-bit segment of the element's hash.
    masks = {
        f"word_{word}": " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(bits, {offset}) & 63))"
            for offset in (12 * word, 12 * word + 6)
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    word_aggregates = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()
    )
    bloom_filter = hash_elements(right_elements).groupBy("block").agg(*word_aggregates)
    might_contain = " AND ".join(
        f"({mask}) & ~{word} = 0" for word, mask in masks.items()
    )

    if n_blocks <= max_broadcast_blocks:
        bloom_filter = F.broadcast(bloom_filter)
    else:
        # Deduplicate to avoid skew: a shuffle join sends all copies of an element to one task.
        candidates = candidates.select("element").distinct()
    probed = hash_elements(candidates).join(bloom_filter, "block", "left")
    return probed.filter(f"({might_contain}) IS NOT TRUE").select("element").distinct()
