"""Token counting that skips BPE encoding for most words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import iter_slices, lengths_to_offsets
from starsift.llm.frames import with_struct_fields
from starsift.llm.text import to_valid_utf8
from starsift.llm.vocabulary import load_vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, each text's exact token count under a byte-level BPE tokenizer file.

    Before the job starts, every vocabulary entry is encoded once to check whether it yields a
    single token. Pre-tokens that match such an entry are counted as 1 by lookup. Only the rest go
    through BPE merging, once per distinct pre-token per batch. No shuffle is needed.

    No special tokens are added, and one that appears in a text counts as one token. Null and empty
    texts have 0 tokens. Texts are never truncated, duplicate rows are counted independently, and
    empty input returns no rows. Other columns are preserved; an existing ``n_tokens`` is replaced.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_path)
    single_token_words = vocabulary.tokens.take(vocabulary.whole_ids)

    def count_slice(texts: pa.Array) -> pa.Array:
        words, offsets = vocabulary.pre_tokenizer.split(texts)
        unmatched = np.flatnonzero(
            pc.invert(pc.is_in(words.dictionary, single_token_words))
        )
        counts = np.ones(len(words.dictionary), np.int64)
        counts[unmatched] = pc.list_value_length(
            vocabulary.merge(words.dictionary.take(unmatched))
        )
        return pa.array(
            np.diff(lengths_to_offsets(counts[np.asarray(words.indices)])[offsets])
        )

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(count_slice, iter_slices(batches))

    return with_struct_fields(
        docs, F.struct(token_count(to_valid_utf8("text")).alias("n_tokens"))
    )
