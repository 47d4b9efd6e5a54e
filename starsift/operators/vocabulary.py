"""Tokenise reviews, build the vocabulary and compute relative term frequencies.

A word's *frequency* in a review is its count divided by the review's total token count. The
*vocabulary* is the most frequent tokens, including punctuation and stop words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite
from starsift.functions.text import has_token, tokenize
from starsift.operators.text import count_tokens
from starsift.sources.scratch import materialize

VOCABULARY_SIZE = 1000
# Keeps the vocabulary small enough to broadcast safely.
MAX_VOCABULARY_SIZE = 100_000
# Sentinel token for review-level rows. Real tokens are never empty.
WHOLE_REVIEW = ""


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a token and a finite rating, the input to all word statistics.

    Adds ``tokens`` and encodes ``verified`` as 1 if true, otherwise 0. Downstream steps do not
    require ``review_text``, so it need not be stored.
    """
    derived_cols = {
        "tokens": tokenize("review_text"),
        "verified": F.expr("IF(verified, 1, 0)"),
    }
    return reviews.filter(is_finite("overall") & has_token("review_text")).withColumns(
        derived_cols
    )


def compute_token_frequencies(
    reviews: DataFrame, include_review_row: bool = False
) -> DataFrame:
    """Return one row per review and distinct ``token``, with its count ``n`` and ``frequency``.

    Counts come from sorting and run-length encoding each token array, which needs no shuffle or
    review id. Non-text columns are preserved. ``include_review_row`` adds a ``WHOLE_REVIEW``
    sentinel row per review without changing the other frequencies.
    """
    tokens = F.sort_array("tokens")
    tokens = F.array_append(tokens, WHOLE_REVIEW) if include_review_row else tokens
    # Search for a run's start in the smallest lookback window guaranteed to contain it, which keeps
    # the cost linear in the text length.
    lookback_cases = " ".join(
        f"WHEN get(_sorted, _at - {n}) != token THEN {n}" for n in (16, 256, 4096)
    )
    lookback = f"CASE {lookback_cases} ELSE _at + 1 END"
    run_length = f"{lookback} + 1 - array_position(slice(_sorted, _at + 2 - {lookback}, {lookback}), token)"
    return (
        reviews.drop("review_text")
        .withColumn("_sorted", tokens)
        .drop("tokens")
        # The outer explode stops Catalyst from inferring a filter that would repeat tokenisation.
        .selectExpr("*", "posexplode_outer(_sorted) AS (_at, token)")
        .filter("NOT get(_sorted, _at + 1) <=> token")
        .selectExpr("*", f"IF(get(_sorted, _at - 1) = token, {run_length}, 1) AS n")
        .selectExpr(
            "* EXCEPT (_sorted, _at)",
            f"n / (size(_sorted) - {include_review_row:d}) AS frequency",
        )
    )


def validate_vocabulary_size(size: int) -> int:
    """Return the vocabulary size, or raise ValueError if it is out of range."""
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"vocabulary size must be in [1, {MAX_VOCABULARY_SIZE}], got {size}"
        )
    return size


def select_top_tokens(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``size`` rows with the largest ``n``, breaking ties by ascending ``token``."""
    return counts.orderBy(F.desc("n"), "token").limit(validate_vocabulary_size(size))


def build_vocabulary(reviews: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent tokens in the usable reviews as a single ``token`` column."""
    if "review_text" in reviews.columns:
        counts = count_tokens(reviews, "review_text")
    else:
        tokens = reviews.selectExpr("explode_outer(tokens) AS token")
        counts = tokens.groupBy("token").agg(F.count("*").alias("n"))
    return select_top_tokens(counts, size).select("token")


def filter_by_vocabulary(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep rows whose ``token`` is in a vocabulary produced by ``select_top_tokens``."""
    return df.join(F.broadcast(vocabulary), "token", "left_semi")


def explode_vocabulary(vocabulary: DataFrame) -> Column:
    """Return an expression that explodes a summary row into one row per vocabulary ``token``."""
    return F.explode(vocabulary.agg(F.collect_list("token")).scalar()).alias("token")


def compute_vocabulary_coverage(
    reviews: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the vocabulary as ``word, rank, n, n_reviews`` with cumulative token ``coverage``."""
    counts = materialize(
        compute_token_frequencies(reviews)
        .groupBy("token")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_reviews"))
    )
    rank_window = Window.orderBy(F.desc("n"), "token")
    return select_top_tokens(counts, size).select(
        F.col("token").alias("word"),
        F.row_number().over(rank_window).alias("rank"),
        "n",
        "n_reviews",
        (F.sum("n").over(rank_window) / counts.agg(F.sum("n")).scalar()).alias(
            "coverage"
        ),
    )


def compute_relative_frequencies(
    reviews: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the non-zero document-term matrix entries: ``word, n, frequency`` per review."""
    frequencies = filter_by_vocabulary(
        compute_token_frequencies(reviews), build_vocabulary(reviews, size)
    )
    return frequencies.withColumnRenamed("token", "word")


def build_term_observations(
    reviews: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the observations for each word's regression, including zero frequencies.

    Identical observations are aggregated into one ``word, frequency, verified, overall`` row
    weighted by ``n_reviews``. Zeros are counted by subtraction to avoid joining reviews to words
    they do not contain.
    """
    vocabulary = materialize(build_vocabulary(reviews, size))
    group_cols = ["token", "verified", "overall"]
    frequencies = filter_by_vocabulary(compute_token_frequencies(reviews), vocabulary)
    nonzero_counts = materialize(frequencies.groupBy(*group_cols, "frequency").count())
    total_counts = (
        reviews.groupBy("verified", "overall")
        .count()
        .select("*", explode_vocabulary(vocabulary))
    )
    zero_counts = (
        total_counts.unionByName(
            nonzero_counts.selectExpr(*group_cols, "-count AS count")
        )
        .groupBy(*group_cols)
        .agg(F.lit(0.0).alias("frequency"), F.sum("count").alias("count"))
        .filter("count > 0")
    )
    return nonzero_counts.unionByName(zero_counts).selectExpr(
        "token AS word", "frequency", "verified", "overall", "count AS n_reviews"
    )
