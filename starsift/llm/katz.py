"""Score documents with a Katz backoff language model (Katz, 1987).

    P(w | h) = discounted count(h w) / count(h)   if h w was seen
               backoff(h) * P(w | h[1:])          otherwise

Good-Turing discounting reserves some of each context's probability mass. The backoff weight is that
mass divided by the mass that the lower-order context assigns to all words not seen after h, so
every distribution sums to 1. The reserved unigram mass goes to the unknown word. No n-gram or word
is pruned.

Masses are fixed-point integers in units of 1 / 65,536 of a count. Their sums are exact, so the
model does not depend on partitioning, and the weights lose no precision to cancellation.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.batches import LARGE_ROW_OPTIONS, flat, map_blocks, lengths_to_offsets
from starsift.llm.ngram_tables import (
    FAN_OUT,
    NGRAMS_PER_SHARD,
    SHARD_FIELDS,
    ShardLayout,
    Ngrams,
    NgramTable,
    map_blocks_with_lookups,
    materialize_sums,
)
from starsift.llm.numbered_corpus import (
    FIRST_WORD,
    EncodedCorpus,
    block_ngrams,
    same_vocabulary,
)
from starsift.sources import files
from starsift.sources.scratch import drop_scratch_tables, eager_shuffle_cleanup

UNIT = 2**16
MAX_DISCOUNTED = 5
BASE_PSEUDO_COUNT = 0.1
MODEL_RECORD = "model.json"
SCORE_FIELDS = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model. Each sequence starts with the unigrams or the one-word contexts.

    * ``counts``: the count of every n-gram.
    * ``discounts``: the mass subtracted from an n-gram, indexed by its count; the last entry
      applies to all higher counts.
    * ``contexts``: each context's count and the two components of its backoff weight: the total
      discount of its n-grams, and the discounted mass of their words in the lower-order context.
    * ``empty_context``: the same three values for the unigrams.
    * ``n_types``: the number of distinct unigrams.
    """

    vocabulary: DataFrame
    counts: Sequence[NgramTable]
    discounts: Sequence[np.ndarray]
    contexts: Sequence[NgramTable]
    empty_context: tuple[int, int, int]
    n_types: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.empty_context[0]

    def save(self, path: str) -> None:
        """Save the model to a new directory. It is loadable once the metadata is written, last."""
        self.vocabulary.write.parquet(files.join_path(path, "vocabulary"))
        metadata = {
            "discounts": [
                order_discounts.tolist() for order_discounts in self.discounts
            ],
            "empty_context": self.empty_context,
            "n_types": self.n_types,
        }
        for kind, tables in {"counts": self.counts, "contexts": self.contexts}.items():
            metadata[kind] = [asdict(table.layout) for table in tables]
            for table in tables:
                writer = table.shards.write.options(**LARGE_ROW_OPTIONS)
                writer.parquet(files.join_path(path, f"{kind}-{table.layout.order}"))
        files.create_json(
            self.vocabulary.sparkSession, files.join_path(path, MODEL_RECORD), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by ``save``, in this session or another."""
        metadata = files.read_json(spark, files.join_path(path, MODEL_RECORD))

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(files.join_path(path, name))

        counts, contexts = (
            [
                NgramTable(
                    read_table(f"{kind}-{layout['order']}"), ShardLayout(**layout)
                )
                for layout in metadata[kind]
            ]
            for kind in ("counts", "contexts")
        )
        discounts = list(map(np.array, metadata["discounts"]))
        empty_context = metadata["empty_context"]
        return cls(
            read_table("vocabulary"),
            counts,
            discounts,
            contexts,
            (*empty_context,),
            metadata["n_types"],
        )


def train_katz(
    corpus: EncodedCorpus,
    order: int,
    max_discounted: int = MAX_DISCOUNTED,
    n_shards: int | None = None,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Train a model on all n-grams of up to ``order`` words in the corpus's training documents.

    Counts above ``max_discounted`` are not discounted. Duplicate rows are counted every time they
    occur. ``n_shards`` scales with the corpus size by default. Neither it nor ``fan_out``, the
    maximum number of tasks that one task sends data to, affects the model.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("the order must be at least 1, and the fan-out at least 2")
    n_shards = n_shards or math.ceil(corpus.n_tokens / NGRAMS_PER_SHARD) or 1
    max_word_id = FIRST_WORD + corpus.vocabulary.count()
    unigram_layout = ShardLayout(n_shards, 1, 1, max_word_id, corpus.n_tokens, fan_out)
    layouts = [replace(unigram_layout, order=n) for n in range(1, order + 1)]
    with eager_shuffle_cleanup(corpus.blocks.sparkSession):
        counts = [_count_ngrams(corpus, layout) for layout in layouts]
        histograms, totals = zip(
            *(_compute_count_of_counts(table, max_discounted + 2) for table in counts)
        )
        discounts = [
            good_turing_discounts(histogram, max_discounted) for histogram in histograms
        ]
        contexts = [
            _compute_backoff_weights(
                counts[n], counts[n - 1], discounts[n], discounts[n - 1], totals[n]
            )
            for n in range(1, order)
        ]
    unknown_mass = sum(
        n * int(_lookup_discounts(count, discounts[0]))
        for count, n in histograms[0].items()
    )
    empty_context = (totals[0], unknown_mass, 0)
    n_types = sum(histograms[0].values())
    return KatzModel(
        corpus.vocabulary, counts, discounts, contexts, empty_context, n_types
    )


def score_documents(corpus: EncodedCorpus, model: KatzModel) -> DataFrame:
    """Score every document of a corpus that is numbered by the model's vocabulary.

    There is one row for each, also where ids repeat or are null, with just these columns:

    * ``doc_id``, ``n_tokens`` (its words and one end) and ``n_known``: those seen in training.
    * ``score``: the log10 probability of the text, which is always finite.
    * ``base_score``: the same under add-0.1 unigrams, as a yardstick.

    A model that has learnt from nothing knows only the unknown word, and scores everything 0.
    Texts of any length are scored whole.
    """
    if not same_vocabulary(corpus.vocabulary, model.vocabulary):
        raise ValueError("number the corpus with the model's vocabulary")
    order = len(model.counts)
    discounts = model.discounts
    empty_context = np.array([model.empty_context])
    base_total = model.n_tokens + BASE_PSEUDO_COUNT * (model.n_types + 1)

    def score_block(block: pa.Table, lookup_results: list[np.ndarray]) -> pa.Table:
        counts = [values[:, 0] for values in lookup_results[:order]]
        contexts = [empty_context, *lookup_results[order:]]
        lengths = flat(block["lengths"])
        per_token = {
            "n_known": (counts[0] > 0).astype(np.int64),
            "base_score": np.log10((counts[0] + BASE_PSEUDO_COUNT) / base_total),
            "score": np.log10(probability(counts, contexts, discounts)),
        }
        doc_offsets = lengths_to_offsets(lengths)[:-1]
        sums = {
            name: np.add.reduceat(terms, doc_offsets)
            for name, terms in per_token.items()
        }
        return pa.table(
            {"doc_id": pc.list_flatten(block["doc_ids"]), "n_tokens": lengths, **sums}
        )

    lookups = [
        (table, partial(block_ngrams, order=table.layout.order, lag=lag))
        for lag, tables in enumerate([model.counts, model.contexts])
        for table in tables
    ]
    with eager_shuffle_cleanup(corpus.blocks.sparkSession):
        return map_blocks_with_lookups(
            corpus.blocks, corpus.n_tokens, lookups, score_block, SCORE_FIELDS
        )


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> np.ndarray:
    """Compute the discount for each count, starting at 0, from the count-of-counts histogram.

    Duplicate text makes the histogram noisy. If an estimate is undefined or not between 0 and the
    count, it falls back to a power law fitted to the histogram (Gale and Sampson, 1995). If that
    also fails, as in a tiny corpus, the discount is half a count.
    """
    counts = np.arange(1, max_discounted + 2)
    observed = np.array([count_of_counts.get(count, 0) for count in counts], float)
    is_nonzero, histograms = observed > 0, [observed]
    if is_nonzero.sum() > 1:
        slope = np.polyfit(np.log(counts[is_nonzero]), np.log(observed[is_nonzero]), 1)[
            0
        ]
        histograms.insert(0, counts**slope)
    discounts = np.array([0, *[UNIT // 2] * max_discounted, 0], np.int64)
    for histogram in histograms:
        cutoff_correction = (
            counts[-1] * histogram[-1] / histogram[0] if histogram[0] else 1
        )
        for count in counts[:-1][(histogram[:-1] > 0) & (cutoff_correction < 1 - 1e-9)]:
            turing_count = (count + 1) * histogram[count] / histogram[count - 1]
            estimate = round(UNIT * (count - turing_count) / (1 - cutoff_correction))
            if 0 < estimate < count * UNIT:
                discounts[count] = estimate
    return discounts


def probability(
    counts: Sequence[np.ndarray],
    contexts: Sequence[np.ndarray],
    discounts: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute each token's probability from its n-gram counts and contexts, lowest order first."""
    total_mass, reserved_mass = _context_masses(contexts[-1])
    unseen_prob = reserved_mass / total_mass
    if len(counts) > 1:
        lower_order_mass = _context_masses(contexts[-2])[0]
        backoff = (
            unseen_prob * lower_order_mass / (lower_order_mass - contexts[-1][:, 2])
        )
        unseen_prob = backoff * probability(counts[:-1], contexts[:-1], discounts[:-1])
    return np.where(
        counts[-1] > 0, _kept(counts[-1], discounts[-1]) / total_mass, unseen_prob
    )


def _context_masses(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and reserved mass, adding a pseudo-count if none is reserved."""
    pseudo_count = UNIT * (contexts[:, 1] == 0)
    return contexts[:, 0] * UNIT + pseudo_count, contexts[:, 1] + pseudo_count


def _lookup_discounts(counts: np.ndarray | int, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts, mode="clip")


def _kept(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * UNIT - _lookup_discounts(counts, discounts)


def _count_ngrams(corpus: EncodedCorpus, layout: ShardLayout) -> NgramTable:
    def count_block(block: pa.Table) -> pa.Table:
        training_mask = np.repeat(
            flat(block["training"]).astype(np.int64), flat(block["lengths"])
        )
        return layout.partial_sums(
            block_ngrams(block, layout.order), training_mask[:, None]
        )

    return materialize_sums(
        map_blocks(corpus.blocks, count_block, SHARD_FIELDS), corpus.n_tokens, layout
    )


def _compute_count_of_counts(
    table: NgramTable, max_count: int
) -> tuple[dict[int, int], int]:
    """Return a histogram of n-gram counts clipped to ``max_count``, and their unclipped sum."""
    layout = table.layout

    def compute_histogram(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(layout.values(shard), return_counts=True)), ["count", "n"]
        )

    rows = (
        map_blocks(
            table.shards.select("values"), compute_histogram, "count bigint, n bigint"
        )
        .groupBy(F.least("count", F.lit(max_count)))
        .agg(F.sum("n"), F.expr("sum(count * n)"))
        .collect()
    )
    return {count: n for count, n, _ in rows}, sum(total for _, _, total in rows)


def _compute_backoff_weights(
    table: NgramTable,
    lower_order_table: NgramTable,
    discounts: np.ndarray,
    lower_order_discounts: np.ndarray,
    n_tokens: int,
) -> NgramTable:
    count_layout = table.layout
    context_layout = replace(
        count_layout, order=count_layout.order - 1, width=3, max_value=n_tokens * UNIT
    )

    def get_suffixes(shard: pa.Table) -> Ngrams:
        return Ngrams.of(count_layout.ngrams(shard)[:, 1:])

    def sum_context_masses(
        shard: pa.Table, lookup_results: list[np.ndarray]
    ) -> pa.Table:
        counts = count_layout.values(shard)
        masses = (
            counts,
            _lookup_discounts(counts, discounts),
            _kept(lookup_results[0], lower_order_discounts),
        )
        return context_layout.partial_sums(
            Ngrams.of(count_layout.ngrams(shard)[:, :-1]), np.hstack(masses)
        )

    shards = table.shards.withColumnRenamed("shard", "block")
    partial_sums = map_blocks_with_lookups(
        shards,
        n_tokens,
        [(lower_order_table, get_suffixes)],
        sum_context_masses,
        SHARD_FIELDS,
    )
    contexts = materialize_sums(partial_sums, n_tokens, context_layout)
    drop_scratch_tables(partial_sums)
    return contexts
