"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file and apply its merges exactly."""

import functools
import heapq
import itertools
import os
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from starsift.llm.batches import (
    to_list_array,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
)
from starsift.llm.pretokens import PreTokenizer, character_kinds
from starsift.sources import files

NO_MERGE = np.iinfo(np.int32).max
# Words up to this many bytes use vectorized merging. Longer ones are merged one by one with a heap.
SHORT_WORD = 48
# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A tokenizer's tokens and ranked merges, stored as arrays that are serialized with the tasks.

    ``tokens`` holds the bytes of each id. The merge of rank r joins ``lefts[r]`` and ``rights[r]``
    into ``merged[r]``. ``whole_ids`` are the tokens verified to encode to themselves in isolation.
    """

    def __init__(
        self,
        tokens: list[bytes],
        merges: np.ndarray,
        special_ids: list[int],
        pre_tokenizer: PreTokenizer,
    ):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.pre_tokenizer = pre_tokenizer
        self.byte_ids = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )
        self.lefts, self.rights, self.merged = merges.T.copy()
        self._pairs = pd.Index(self._pair_keys(self.lefts, self.rights))
        # Two bytes can only be merged if they are adjacent in some vocabulary token.
        data, offsets = to_byte_buffer(self.tokens)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[inner_positions - 1], data[inner_positions]] = True
        # A vocabulary entry may not encode to itself: lower-rank merges can split it differently.
        is_single_token = np.asarray(pc.list_value_length(self.merge(self.tokens))) == 1
        is_single_token[special_ids] = True
        self.whole_ids = np.flatnonzero(is_single_token)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has none."""
        ranks = self._pairs.get_indexer(self._pair_keys(left, right).ravel())
        return np.where(ranks < 0, NO_MERGE, ranks).reshape(left.shape)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token ids by repeatedly applying the lowest-rank merge, leftmost first.

        Words are first split at boundaries that no merge can cross. This breaks the long words of
        scripts without spaces into short pieces, and each distinct piece is merged only once.
        """
        data, offsets = to_byte_buffer(words)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        merged = self._merge_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            merged.values,
            np.asarray(merged.offsets)[np.searchsorted(boundaries, offsets)],
        )

    def _merge_pieces(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        word_indices, ids = self._merge_short(symbols, offsets, lengths)
        long_words = np.flatnonzero(lengths > SHORT_WORD)
        ranks = (
            dict(zip(self._pairs.tolist(), itertools.count()))
            if len(long_words)
            else {}
        )
        for word in long_words:
            ids.append(
                self._merge_long(symbols[offsets[word] : offsets[word + 1]], ranks)
            )
            word_indices.append(np.full(len(ids[-1]), word))
        return group_ids_by_word(word_indices, ids, len(words))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.tokens) + right

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Batch words with equal token counts in a matrix and apply one merge per row per step."""
        word_indices, ids = [], []
        max_width = lengths.max(initial=0, where=lengths <= SHORT_WORD)
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            words = np.concatenate([words, new_words])
            rows = np.vstack(
                [rows, symbols[offsets[new_words, None] + np.arange(width)]]
            )
            ranks = np.full(rows.shape, NO_MERGE)
            ranks[:, :-1] = self.rank(rows[:, :-1], rows[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == NO_MERGE
            word_indices.append(np.repeat(words[done], width))
            ids.append(rows[done].ravel())
            words = words[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            rows = np.where(
                np.arange(width - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(merge_pos)), merge_pos] = self.merged[min_ranks[~done]]
        return word_indices, ids

    def _merge_long(self, symbols: np.ndarray, ranks: dict[int, int]) -> np.ndarray:
        ids = symbols.tolist()
        end = len(symbols)
        n_tokens = len(self.tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(i: int) -> None:
            if i >= 0 and next_pos[i] < end:
                rank = ranks.get(ids[i] * n_tokens + ids[next_pos[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[next_pos[i]]))

        for i in range(end):
            push_candidate(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            if ids[i] == left and ids[next_pos[i]] == right:
                ids[i], ids[next_pos[i]] = int(self.merged[rank]), None
                next_pos[i] = next_pos[next_pos[i]]
                prev_pos[next_pos[i]] = i
                push_candidate(prev_pos[i])
                push_candidate(i)
        return np.array([token for token in ids if token is not None], np.int32)


def group_ids_by_word(
    word_indices: list[np.ndarray], ids: list[np.ndarray], n_words: int
) -> pa.ListArray:
    """Group chunks of token ids into one list per word, using each id's word index."""
    flat_indices = np.concatenate([np.empty(0, np.int64), *word_indices])
    sorted_ids = np.concatenate([np.empty(0, np.int32), *ids])[
        np.argsort(flat_indices, kind="stable")
    ]
    return to_list_array(
        sorted_ids, lengths_to_offsets(np.bincount(flat_indices, minlength=n_words))
    )


@functools.lru_cache(maxsize=4)
def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a tokenizer file, cached per session. Executors do not need a copy of the file.

    A path without a scheme is a local file. Raises ``ValueError`` unless the tokenizer is plain
    byte-level BPE.
    """
    spec = files.read_json(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    ids = spec["model"]["vocab"]
    special_tokens = {token["id"]: token["content"] for token in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special_tokens]) + 1)
    for token, i in ids.items():
        tokens[i] = (
            b"" if i in special_tokens else token.translate(to_latin).encode("latin-1")
        )
    for i, content in special_tokens.items():
        tokens[i] = content.encode()

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    pre_tokenizer = PreTokenizer(character_kinds(), special_tokens.values())
    return Vocabulary(tokens, merges, list(special_tokens), pre_tokenizer)


def _is_plain_byte_level(spec: dict[str, Any]) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
