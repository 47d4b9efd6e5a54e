"""Word, token and letter statistics of a text column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import round2
from starsift.functions.text import LETTERS, count_letters, split_words, tokenize


def word_count(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the occurrences of each ``word`` as ``n``. Supports streaming.

    Punctuation is preserved, so ``bad,`` and ``bad`` are different words.
    """
    words = documents.select(F.explode(split_words(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def count_tokens(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the occurrences of each ``token`` as ``n``.

    Tokens never span a space, so space-delimited substrings are pre-aggregated, which is cheap, and
    the tokeniser runs only once per distinct substring.
    """
    return (
        documents.select(F.explode(F.split(text_col, " ")).alias("piece"))
        .groupBy("piece")
        .count()
        .select(F.explode(tokenize("piece")).alias("token"), "count")
        .groupBy("token")
        .agg(F.sum("count").alias("n"))
    )


def letter_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode each non-null text into 26 ``letter, n`` rows, including zero counts.

    Other columns are preserved.
    """
    return (
        _with_letter_counts(documents, text_col)
        .selectExpr("* EXCEPT (_counts)", "posexplode_outer(_counts) AS (_at, n)")
        .selectExpr(
            "* EXCEPT (_at, n)", f"substring('{LETTERS}', _at + 1, 1) AS letter", "n"
        )
    )


def letter_stats(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Compute ``total``, ``total_squares``, ``n_docs``, ``mean`` and population ``std`` per letter.

    Every non-null text counts as a document, even if it lacks the letter. The variance uses exact
    integer arithmetic, and mean and std are rounded to 2 decimals. All sums are aggregated into a
    single row, which is the only state kept when streaming.
    """
    letter_aggregates = (
        f"struct('{letter}' AS letter, sum(_counts[{i}]) AS total, "
        f"sum(_counts[{i}] * _counts[{i}]) AS total_squares)"
        for i, letter in enumerate(LETTERS)
    )
    sums = (
        _with_letter_counts(documents, text_col)
        .selectExpr(
            f"array({', '.join(letter_aggregates)}) AS letters", "count(*) AS n_docs"
        )
        .filter("n_docs > 0")
        .selectExpr("inline(letters)", "n_docs")
    )
    total, total_squares, n_docs = (
        F.col(name).cast("decimal(19, 0)")
        for name in ("total", "total_squares", "n_docs")
    )
    return sums.select(
        "*",
        round2(F.expr("total / n_docs")).alias("mean"),
        round2(F.sqrt(n_docs * total_squares - total * total) / F.col("n_docs")).alias(
            "std"
        ),
    )


def _with_letter_counts(documents: DataFrame, text_col: str) -> DataFrame:
    """Drop rows with null text and replace the text column with an array of letter counts."""
    other_cols = [name for name in documents.columns if name != text_col]
    return (
        documents.filter(F.col(text_col).isNotNull())
        .select(*other_cols, F.lower(text_col).alias("_lowered"))
        .select(
            *other_cols,
            count_letters("_lowered").cast("array<bigint>").alias("_counts"),
        )
    )
