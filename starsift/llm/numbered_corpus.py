"""Encode a corpus as blocks of word IDs for n-gram counting and scoring.

The text is read once. Only each block's distinct words are shuffled, in one list per shard, so
frequent words cause no skew. Frequent words get small IDs, which compress well.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    answer_groups,
    to_list_array,
    flat,
    map_blocks,
    map_groups,
    lengths_to_offsets,
    limit_arrow_batch_size,
    split_by_shard,
    materialize_blocks,
)
from starsift.llm.ngram_tables import Ngrams
from starsift.llm.text import to_valid_utf8
from starsift.operators.relational import with_global_row_number
from starsift.sources.scratch import (
    materialize,
    drop_scratch_tables,
    eager_shuffle_cleanup,
)

# BOUNDARY is the end-of-document token, and also pads the context before a document's first word.
UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2
WORDS_PER_SHARD = 500_000
DOC_FIELDS = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, tokens binary"
WORD_FIELDS = "words array<string>, counts array<bigint>"


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized document ``blocks`` and a ``vocabulary`` mapping ``word`` to its ID, ``number``.

    In each block, ``numbers`` holds the sorted distinct word IDs and ``tokens`` indexes into them.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    n_tokens: int


def number_words(
    docs: DataFrame, training: Column | bool = True, vocabulary: DataFrame | None = None
) -> EncodedCorpus:
    """Encode each text as the IDs of its ASCII-lowercased words, followed by an end token.

    Rows where ``training`` is true form the training set. Their words make up the vocabulary unless
    an existing one is passed; out-of-vocabulary words map to ``UNKNOWN``. Null text counts as empty.
    """
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.lit(training).eqNullSafe(True).alias("training"),
        to_valid_utf8("text").alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        local_blocks = input_df.mapInArrow(
            _encode_local_blocks, f"{DOC_FIELDS}, {WORD_FIELDS}, n_words bigint"
        )
        local_blocks = materialize_blocks(
            local_blocks.withColumn("block", F.monotonically_increasing_id())
        )
        totals = local_blocks.selectExpr(
            "sum(aggregate(lengths, 0L, (a, b) -> a + b))", "sum(n_words)"
        )
        n_tokens, n_words = (total or 0 for total in totals.first())
        # An existing vocabulary may have far more words than this corpus.
        vocabulary_size = 0 if vocabulary is None else vocabulary.count()
        n_shards = math.ceil(max(n_words, vocabulary_size) / WORDS_PER_SHARD) or 1
        if vocabulary is None:
            vocabulary = _rank_by_frequency(_word_counts(local_blocks, n_shards))
        word_ids = materialize_blocks(
            _lookup_word_ids(local_blocks, vocabulary, n_shards)
        )
        by_block = local_blocks.drop("words", "counts", "n_words").groupBy("block")
        cogrouped = by_block.cogroup(word_ids.groupBy("block"))
        schema = f"{DOC_FIELDS}, numbers binary, block bigint"
        blocks = materialize_blocks(cogrouped.applyInArrow(_remap_token_ids, schema))
    drop_scratch_tables(local_blocks, word_ids)
    return EncodedCorpus(blocks, vocabulary, n_tokens)


def same_vocabulary(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two vocabularies map the same words to the same IDs."""
    checksum = F.count("*"), F.bit_xor(F.xxhash64("word", "number"))
    return left is right or left.agg(*checksum).first() == right.agg(*checksum).first()


def block_ngrams(block: pa.Table, order: int, lag: int = 0) -> Ngrams:
    """Return the n-gram ending ``lag`` tokens before each token in a single-row block table."""
    word_ids = np.cumsum(_unpack(block["numbers"]))
    tokens = _unpack(block["tokens"])
    lengths = flat(block["lengths"])
    position = np.arange(len(tokens)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    boundary_index = np.searchsorted(word_ids, BOUNDARY)
    shifts = reversed(range(lag, lag + order))
    columns = [
        np.where(position < k, boundary_index, np.roll(tokens, k)) for k in shifts
    ]
    if order == 1:
        return Ngrams(word_ids[:, None], columns[0])
    local_ngrams = Ngrams.of(np.column_stack(columns))
    return local_ngrams._replace(distinct=word_ids[local_ngrams.distinct])


def _encode_local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch as one block, with local ``words`` and their training ``counts``."""
    for batch in batches:
        split_text = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_nonempty = pc.not_equal(split_text.flatten(), "")
        words = split_text.flatten().filter(is_nonempty).dictionary_encode()
        doc_indices = np.asarray(pc.list_parent_indices(split_text).filter(is_nonempty))
        local_ids = np.asarray(words.indices)
        tokens = np.full(len(local_ids) + len(batch), BOUNDARY)
        tokens[np.arange(len(local_ids)) + doc_indices] = FIRST_WORD + local_ids
        training_ids = local_ids[np.asarray(batch["training"])[doc_indices]]
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"]),
                "training": to_list_array(batch["training"]),
                "lengths": to_list_array(
                    np.bincount(doc_indices, minlength=len(batch)) + 1
                ),
                "tokens": _pack(tokens),
                "words": to_list_array(words.dictionary),
                "counts": to_list_array(
                    np.bincount(training_ids, minlength=len(words.dictionary))
                ),
                "n_words": [len(words.dictionary)],
            }
        )


def _word_hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return (hashes >> 1).astype(np.int64)


def _shard_by_word(words: pa.Array, n_shards: int, **columns: np.ndarray) -> pa.Table:
    """Hash-partition words and their associated columns into one row per shard."""
    order, shards, offsets = split_by_shard(_word_hashes(words) % n_shards)
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table(
        {
            "shard": shards,
            "words": to_list_array(words.take(order), offsets),
            **list_columns,
        }
    )


def _word_counts(local_blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return each training ``word`` with its count ``n`` and the ``hash`` used to shard it."""

    def shard_counts(block: pa.Table) -> pa.Table:
        words = block["words"][0].values
        counts = flat(block["counts"])
        return _shard_by_word(
            words.filter(counts > 0), n_shards, counts=counts[counts > 0]
        )

    def sum_counts(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        sums = pa.schema({"word": pa.string(), "n": pa.int64()}).empty_table()
        for chunk in chunks:
            chunk_counts = pa.table(
                {"word": pc.list_flatten(chunk["words"]), "n": flat(chunk["counts"])}
            )
            by_word = pa.concat_tables([sums, chunk_counts]).group_by(
                "word", use_threads=False
            )
            sums = by_word.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        yield sums.add_column(1, "hash", pa.array(_word_hashes(sums["word"])))

    partials = map_blocks(
        local_blocks.select("words", "counts"),
        shard_counts,
        f"shard bigint, {WORD_FIELDS}",
    )
    return map_groups(
        partials.groupBy("shard"), sum_counts, "word string, hash bigint, n bigint"
    )


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Assign each word an ID (``number``) in descending order of frequency."""
    counts = materialize(counts)
    ranked = with_global_row_number(counts, [F.desc("n"), "word"], "rank")
    drop_scratch_tables(counts)
    return ranked.select(
        "word", "hash", (F.col("rank") + (FIRST_WORD - 1)).alias("number")
    )


def _lookup_word_ids(
    local_blocks: DataFrame, vocabulary: DataFrame, n_shards: int
) -> DataFrame:
    """Map local word IDs (``places``) to vocabulary IDs (``numbers``) for each block and shard."""

    def build_requests(block: pa.Table) -> pa.Table:
        words = block["words"][0].values
        requests = _shard_by_word(
            words, n_shards, places=np.arange(len(words), dtype=np.int32)
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def shard_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, shards, offsets = split_by_shard(
                np.asarray(batch["hash"]) % n_shards
            )
            list_columns = (
                to_list_array(batch[name].take(order), offsets)
                for name in ("word", "number")
            )
            yield pa.record_batch(
                [shards, *list_columns], ["shard", "words", "numbers"]
            )

    def resolve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        indices = pc.index_in(
            *(pc.list_flatten(table["words"]) for table in (requests, shard))
        )
        word_ids = np.append(flat(shard["numbers"]), UNKNOWN)[
            indices.fill_null(-1).to_numpy()
        ]
        id_lists = to_list_array(
            word_ids, lengths_to_offsets(pc.list_value_length(requests["places"]))
        )
        return requests.select(["block", "places"]).append_column("numbers", id_lists)

    schema = "shard bigint, words array<string>, places array<int>, block bigint"
    return answer_groups(
        map_blocks(local_blocks.select("block", "words"), build_requests, schema),
        vocabulary.mapInArrow(
            shard_vocabulary, "shard bigint, words array<string>, numbers array<bigint>"
        ),
        ["shard"],
        resolve_requests,
        "block bigint, places array<int>, numbers array<bigint>",
    )


def _remap_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    local_ids = flat(answers["places"])
    local_to_global = np.arange(FIRST_WORD + len(local_ids))
    local_to_global[FIRST_WORD + local_ids] = flat(answers["numbers"])
    word_ids, inverse = np.unique(local_to_global, return_inverse=True)
    return (
        block.drop_columns("tokens")
        .append_column("tokens", _pack(inverse[_unpack(block["tokens"])]))
        .append_column("numbers", _pack(np.diff(word_ids, prepend=0)))
    )


def _pack(values: np.ndarray) -> pa.Array:
    """Pack integers into one binary value: the byte width, then byte planes for better compression."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    byte_planes = downcast.view(np.uint8).reshape(len(downcast), -1).T
    return pa.array([bytes([len(byte_planes)]) + byte_planes.tobytes()])


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(column[0].as_buffer(), np.uint8)
    return (
        np.column_stack(data[1:].reshape(data[0], -1))
        .view(f"u{data[0]}")
        .ravel()
        .astype(int)
    )
