"""Example queries written as plain Python functions, to use as templates for your own."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.custom import (
    GroupValues,
    flat_map_rows,
    map_then_reduce,
    reduce_groups,
)
from starsift.plans.inputs import load_valid_withdrawals, passages
from starsift.sources.scratch import materialize, resolve_output_dir
from starsift.sources.sinks import write_results


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the word bigrams of each document using a row-level flat map."""
    schema = "doc_id bigint, position int, pair string"
    return flat_map_rows(passages(spark, data_dir), word_pairs, schema)


def median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount per user with multiple withdrawals, using a group reducer."""
    schema = "user_id string, n bigint, median double"
    return reduce_groups(
        load_valid_withdrawals(spark, data_dir),
        "user_id",
        "amount",
        median_of_several,
        schema,
    )


def word_spread(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write frequency statistics for words found in multiple documents, using map-reduce."""
    word_stats = map_then_reduce(
        passages(spark, data_dir),
        counted_words,
        "word string, count bigint",
        spread_over_documents,
        "word string, n_docs bigint, total bigint, max_count bigint",
    )
    # Materialize first: sorting samples its input, which would otherwise run the reducer twice.
    output = resolve_output_dir(spark, output)
    return write_results(
        materialize(word_stats), output, "word_spread", sort_by=["word"]
    )


def word_pairs(doc_id: int, text: str) -> Iterator[tuple[int, int, str]]:
    """Yield each lowercase bigram with its document ID and the position of its first word."""
    for position, pair in enumerate(pairwise(text.lower().split())):
        yield doc_id, position, " ".join(pair)


def median_of_several(
    user_id: str, amounts: GroupValues
) -> tuple[str, int, float] | None:
    """Return the count and median of a user's amounts, or None if there are fewer than two.

    The sorted amounts are scanned only as far as the median.
    """
    n = len(amounts)
    if n < 2:
        return None
    cumulative_count, lower_median = 0, None
    for amount, count in amounts.counted():
        cumulative_count += count
        if lower_median is None and 2 * cumulative_count >= n:
            lower_median = amount
        if 2 * cumulative_count > n:
            break
    return user_id, n, lower_median / 2 + amount / 2


def counted_words(doc_id: int, text: str) -> Iterable[tuple[str, int]]:
    """Return a ``(word, count)`` pair for each distinct lowercase word in a document."""
    return Counter(text.lower().split()).items()


def spread_over_documents(
    word: str, counts: GroupValues
) -> tuple[str, int, int, int] | None:
    """Return a word's document frequency, total count and maximum per-document count.

    Return None if the word appears in fewer than two documents.
    """
    if len(counts) < 2:
        return None
    total = max_count = 0
    for count, n_documents in counts.counted():
        total = total + count * n_documents
        max_count = max(max_count, count)
    return word, len(counts), total, max_count
