r"""Batch pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Splitting is equivalent to this regex, but vectorized instead of running one match per word:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.batches import to_binary_array, to_byte_buffer

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The Unicode planes that contain letters and numbers, excluding surrogates. The first range ends
# at the space (U+0020), which would otherwise attach to the next character.
PROBED_CODE_POINTS = (range(0x21), range(0x21, 0xD800), range(0xE000, 0x40000))


def character_kinds() -> np.ndarray:
    """Return the character class of every code point, as defined by the tokenizers library.

    The library is probed directly because its Unicode version differs from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code_points in PROBED_CODE_POINTS:
        for _, (start, end) in pre_tokenize("".join(map(chr, code_points))):
            for kind, example in ((LETTER, "a"), (NUMBER, "1"), (SPACE, "\t")):
                if len(pre_tokenize(example + chr(code_points[start]))) == 1:
                    kinds[code_points.start + start : code_points.start + end] = kind
    return kinds


class PreTokenizer:
    """Splits texts into pre-tokens. A special token is always a single pre-token."""

    def __init__(self, kinds: np.ndarray, special_tokens: Iterable[str]):
        self.kinds = kinds
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens as a dictionary-encoded array, and each text's offset into it."""
        data, byte_offsets = to_byte_buffer(texts)
        char_to_byte = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        is_start = self._starts(
            data.tobytes().decode(), np.searchsorted(char_to_byte, byte_offsets)
        )
        splits = char_to_byte[is_start]
        return to_binary_array(data, splits).dictionary_encode(), np.searchsorted(
            splits, byte_offsets
        )

    def _starts(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        """Return a per-character mask of pre-token starts, with a trailing True as an end marker."""
        chars = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self.special.finditer(joined_text, start, end)
        ]
        is_boundary = np.zeros(len(chars) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True

        kinds = self.kinds[chars]
        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        # Split off the last whitespace character before a word; if a space, attach it to the word.
        last_ws = np.flatnonzero(
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_boundary[1:-1]
        )
        is_start[last_ws] = True
        is_start[last_ws[chars[last_ws] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[chars[matches + step] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start
