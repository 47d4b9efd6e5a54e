"""Count candidate phrases and their one-word extensions across a corpus.

The text is tokenized once and materialized as blocks of word IDs. Each count then broadcasts only
the candidates' hashes. Hashes only select the windows, which are counted by their actual words, so
a hash collision may add an unrequested phrase but never changes a count.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    BATCH_BYTES_SETTING,
    to_list_array,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    split_by_shard,
    materialize_blocks,
)
from starsift.llm.ngram_tables import Ngrams
from starsift.llm.text import to_valid_utf8
from starsift.session import configured
from starsift.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# PIECE_ENDS delimit segments, which phrases cannot cross; SPACES only separate words.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
BLOCK_BYTES = 8 * 2**20
OUTPUT_ROWS = 2**16

# Sentinel token inserted before, between and after a block's segments.
_GAP = -1
# Bit flags for what to count at a match: the phrase with the next word, the previous word, or alone.
_AFTER, _BEFORE, _ALONE = 1, 2, 4


def materialize_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize the text and materialize it as blocks, each with one ``lang`` and a word count ``n``.

    ``tokens`` indexes into the block's distinct ``words`` and their ``counts`` and ``hashes``.
    """
    texts = docs.select(
        F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).alias("lang"),
        F.concat(to_valid_utf8("text"), F.lit("\n")).alias("text"),
    )
    schema = "lang string, n bigint, words array<string>, counts array<bigint>, tokens binary"
    hash_cols = {
        "seed": F.xxhash64("lang"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
    }
    with configured(docs.sparkSession, {BATCH_BYTES_SETTING: BLOCK_BYTES}):
        return materialize_blocks(
            texts.mapInArrow(_build_token_blocks, schema).withColumns(hash_cols)
        )


def count_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Materialize each ``lang`` and one-word ``phrase`` whose count ``a`` is at least ``min_count``."""
    partials = blocks.select("lang", F.inline(F.arrays_zip("words", "counts")))
    return _materialize_frequent_phrases(
        partials.toDF("lang", "phrase", "a"), min_count
    )


def count_around(
    blocks: DataFrame, candidates: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Count one-word right extensions of each candidate ``phrase``, with output as in ``count_words``.

    Where ``verify`` is true, left extensions and the phrase's subphrases are counted too.
    ``candidates`` must be bounded in size: nine bytes are broadcast per subphrase of each row.
    """
    request_table = _index_requests_by_hash(candidates).toArrow()
    requests = blocks.sparkSession.sparkContext.broadcast(
        (
            pd.Index(request_table["hash"].to_numpy().view(np.uint64)),
            request_table["wanted"].to_numpy(),
        )
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, seed, words, hashes, packed_tokens in zip(*batch.columns):
                tokens = np.frombuffer(packed_tokens.as_buffer(), np.int32)
                seeds = np.array([seed.as_py()], np.int64).view(np.uint64)
                word_hashes = hashes.values.to_numpy().view(np.uint64)
                masks = _mark_windows(
                    tokens, seeds, word_hashes, max_words, *requests.value
                )
                for width in range(2, max_words + 1):
                    yield from _count_marked_phrases(
                        lang, words.values, tokens, masks[width], width
                    )

    input_df = blocks.select("lang", "seed", "words", "hashes", "tokens")
    partials = input_df.mapInArrow(
        count_partition, "lang string, phrase string, a bigint"
    )
    counts = _materialize_frequent_phrases(partials, min_count)
    requests.unpersist()
    return counts


def _materialize_frequent_phrases(partials: DataFrame, min_count: int) -> DataFrame:
    counts = partials.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return materialize(counts.where(F.col("a") >= min_count))


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_segment_end = np.isin(np.arange(256), list(PIECE_ENDS))
    is_word_byte = ~np.isin(np.arange(256), list(PIECE_ENDS + SPACES))
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        order, lang_ids, offsets = split_by_shard(np.asarray(langs.indices))
        for lang_id, row_indices in zip(lang_ids, np.split(order, offsets[1:-1])):
            data, _ = to_byte_buffer(pc.ascii_lower(batch["text"].take(row_indices)))
            word_mask = is_word_byte[data]
            starts, ends = (
                np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
            )
            words = to_binary_array(
                data[word_mask], lengths_to_offsets(ends - starts)
            ).dictionary_encode()
            local_ids = np.asarray(words.indices)
            boundaries = np.union1d(
                [0], np.searchsorted(starts, np.flatnonzero(is_segment_end[data]))
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.slice(lang_id, 1),
                    "n": [len(local_ids)],
                    "words": to_list_array(words.dictionary.cast(pa.string())),
                    "counts": to_list_array(np.bincount(local_ids)),
                    "tokens": [np.insert(local_ids, boundaries, _GAP).tobytes()],
                }
            )


def _index_requests_by_hash(candidates: DataFrame) -> DataFrame:
    """Return the ``wanted`` flags per phrase ``hash``, including every prefix of a requested phrase."""

    def update_hash(acc: Column, word: Column) -> Column:
        rotated = F.shiftleft(acc, 1).bitwiseOR(F.shiftrightunsigned(acc, 63))
        return rotated.bitwiseXOR(F.xxhash64(word))

    subphrase = F.slice("words", F.col("start"), F.col("width"))
    flags = F.expr(
        f"IF(width = size(words), IF(verify, {_AFTER | _BEFORE}, {_AFTER}),"
        f" IF(verify AND width > 1, {_ALONE}, 0))"
    )
    return (
        candidates.withColumn("words", F.split("phrase", " "))
        .withColumn(
            "start", F.expr("explode(sequence(1, IF(verify, size(words) - 1, 1)))")
        )
        .withColumn("width", F.expr("explode(sequence(1, size(words) - start + 1))"))
        .select(
            F.aggregate(subphrase, F.xxhash64("lang"), update_hash).alias("hash"),
            flags.alias("wanted"),
        )
        .groupBy("hash")
        .agg(F.bit_or("wanted").cast("tinyint").alias("wanted"))
    )


def _mark_windows(
    tokens: np.ndarray,
    seeds: np.ndarray,
    word_hashes: np.ndarray,
    max_words: int,
    request_hashes: pd.Index,
    request_flags: np.ndarray,
) -> np.ndarray:
    """Mark the windows to count, by width and start. A window grows while its hash has a match."""

    def update_hash(acc: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
        return (acc << 1 | acc >> 63) ^ next_word_hashes

    masks = np.zeros((max_words + 1, len(tokens)), bool)
    is_start_word = np.append(
        request_hashes.get_indexer(update_hash(seeds, word_hashes)) >= 0, False
    )
    starts = np.flatnonzero(is_start_word[tokens])
    hashes = np.repeat(seeds, len(starts))
    for width in range(1, max_words):
        hashes = update_hash(hashes, word_hashes[tokens[starts + (width - 1)]])
        indices = request_hashes.get_indexer(hashes)
        starts = starts[indices >= 0]
        hashes = hashes[indices >= 0]
        flags = request_flags[indices[indices >= 0]]
        masks[width, starts[flags & _ALONE > 0]] = True
        masks[width + 1, starts[flags & _AFTER > 0]] = True
        masks[width + 1, starts[flags & _BEFORE > 0] - 1] = True
        can_extend = tokens[starts + width] != _GAP
        starts = starts[can_extend]
        hashes = hashes[can_extend]
    return masks


def _count_marked_phrases(
    lang: pa.Scalar, words: pa.Array, tokens: np.ndarray, mask: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Count each distinct phrase in a block's marked windows, skipping those that cross a segment."""
    starts = np.flatnonzero(mask)
    starts = starts[(tokens[starts] != _GAP) & (tokens[starts + (width - 1)] != _GAP)]
    phrases = Ngrams.of(tokens[starts[:, None] + np.arange(width)].astype(np.int64))
    counts = np.bincount(phrases.places)
    for offset in range(0, len(counts), OUTPUT_ROWS):
        rows = slice(offset, offset + OUTPUT_ROWS)
        phrase_texts = pc.binary_join_element_wise(
            *map(words.take, phrases.distinct[rows].T), " "
        )
        columns = pa.repeat(lang, len(phrase_texts)), phrase_texts, counts[rows]
        yield pa.record_batch(list(columns), ["lang", "phrase", "a"])
