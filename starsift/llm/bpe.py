"""Speculative byte-level BPE encoding with verification, and BPE decoding.

A token sequence is the BPE encoding of its bytes if and only if each token encodes as itself and
each adjacent pair encodes as that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder therefore proposes greedy longest matches, validates all token boundaries at
once, and falls back to step-by-step merging only for words with an invalid boundary. Each distinct
word in a batch is encoded once.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    to_list_array,
    to_binary_array,
    to_byte_buffer,
    flat,
    iter_slices,
    lengths_to_offsets,
)
from starsift.llm.frames import with_struct_fields
from starsift.llm.text import to_valid_utf8
from starsift.llm.vocabulary import (
    NO_MERGE,
    Vocabulary,
    group_ids_by_word,
    load_vocabulary,
)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text with a byte-level BPE tokenizer file.

    No extra tokens are inserted, and a special token in the text maps to its single ID. Null and
    empty texts produce an empty list. ``ids_sha256`` is the checksum of the IDs as little-endian
    unsigned 32-bit integers, the format trainers usually read. No shuffle is needed. Duplicate rows
    are each encoded, empty input returns no rows, and other columns pass through unless an output
    column has the same name.

    Set ``decode`` to add the output of ``decode_documents`` without a second Python worker per task.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_path)
    encoder = SpeculativeEncoder(vocabulary)
    fields = ["token_ids: array<int>", "ids_sha256: string"] + [
        "decoded_text: string"
    ] * decode

    def encode_slice(texts: pa.Array) -> pa.Array:
        words, offsets = vocabulary.pre_tokenizer.split(texts)
        encoded = encoder.encode(words.dictionary).take(words.indices)
        ids = flat(encoded)
        doc_offsets = np.asarray(encoded.offsets)[offsets]
        checksums = [
            hashlib.sha256(ids[start:end].astype("<u4")).hexdigest()
            for start, end in pairwise(doc_offsets)
        ]
        columns = {
            "token_ids": to_list_array(ids, doc_offsets),
            "ids_sha256": pa.array(checksums, pa.string()),
        }
        if decode:
            columns["decoded_text"] = _decode(columns["token_ids"], vocabulary.tokens)
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(f"struct<{', '.join(fields)}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encode_slice, iter_slices(batches))

    return with_struct_fields(docs, encode(to_valid_utf8("text")))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding each row's ``token_ids``, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokens = load_vocabulary(encoded.sparkSession, tokenizer_path).tokens

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(id_lists, tokens) for id_lists in iter_slices(batches))

    return with_struct_fields(
        encoded, F.struct(decode("token_ids").alias("decoded_text"))
    )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    data, byte_offsets = to_byte_buffer(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    doc_offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
    texts = to_binary_array(data, byte_offsets[doc_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class SpeculativeEncoder:
    """Vectorized BPE encoder. Each merged token must come from one merge of earlier tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ranks = np.arange(len(vocabulary.merged))
        self.born = np.full(len(vocabulary.tokens), -1)
        self.born[vocabulary.merged] = ranks
        max_input_ranks = np.maximum(
            self.born[vocabulary.lefts], self.born[vocabulary.rights]
        )
        if (self.born[vocabulary.merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must be made by exactly one merge, of earlier tokens"
            )

        # Build a trie of the tokens in whole_ids. Edge i maps a (node, byte) pair to node i + 1.
        edges, terminal_nodes = {}, []
        for token in vocabulary.tokens.take(vocabulary.whole_ids).to_pylist():
            node = 0
            for byte in token:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.token_at = np.full(len(edges) + 1, -1, np.int32)
        self.token_at[terminal_nodes] = vocabulary.whole_ids
        self.lengths = np.asarray(pc.binary_length(vocabulary.tokens))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the exact BPE token IDs for each word."""
        proposed = self.propose(words)
        ids = flat(proposed)
        word_indices = np.asarray(pc.list_parent_indices(proposed))
        boundaries = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed = np.unique(
            word_indices[
                boundaries[~self.compatible(ids[boundaries], ids[boundaries + 1])]
            ]
        )
        result_indices = np.arange(len(words))
        result_indices[failed] = len(words) + np.arange(len(failed))
        return pa.concat_arrays(
            [proposed, self.vocabulary.merge(words.take(failed))]
        ).take(result_indices)

    def propose(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each non-empty word by greedy longest match, from left to right."""
        data, offsets = to_byte_buffer(words)
        longest = self._longest_matches(data, np.repeat(offsets[1:], np.diff(offsets)))
        word_indices, ids = [], []
        active = np.arange(len(words))
        positions = offsets[:-1]
        while len(active):
            word_indices.append(active)
            ids.append(longest[positions])
            positions = positions + self.lengths[ids[-1]]
            unfinished = positions < offsets[active + 1]
            active = active[unfinished]
            positions = positions[unfinished]
        return group_ids_by_word(word_indices, ids, len(words))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the bytes of each pair of ``whole_ids`` tokens encode as that pair.

        The merges that built the two tokens are undone in reverse rank order. A pair is
        incompatible if the subtokens at its boundary would have merged before the step just undone.
        """
        vocabulary = self.vocabulary
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE)
        while len(pairs):
            has_boundary_merge = vocabulary.rank(left, right) < rank_limit
            is_compatible[pairs[has_boundary_merge]] = False
            last_rank = np.maximum(self.born[left], self.born[right])
            is_active = ~has_boundary_merge & (last_rank >= 0)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            last_rank = last_rank[is_active]
            # Equal-rank merges apply left to right, so a boundary merge only wins a tie against
            # the right token's merge.
            undo_right = self.born[right] == last_rank
            rank_limit = last_rank + undo_right
            left = np.where(undo_right, left, vocabulary.rights[last_rank])
            right = np.where(undo_right, vocabulary.lefts[last_rank], right)
        return is_compatible

    def _longest_matches(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Find the longest token starting at each byte that does not cross a word boundary."""
        longest = np.empty(len(data), np.int32)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self.edges.get_indexer(nodes * 256 + data[starts + depth]) + 1
            tokens = self.token_at[nodes]
            longest[starts[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
        return longest
