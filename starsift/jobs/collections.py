"""Batch jobs over documents, labelled sets and matrices."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import matrices, sets, text
from starsift.sources.lines import Paths, read_documents
from starsift.sources.sinks import write_results


def count_words(
    spark: SparkSession, paths: Paths, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Count word occurrences and write ``word_counts`` sorted by word."""
    counts_df = text.word_count(read_documents(spark, paths))
    return write_results(
        counts_df, output, "word_counts", file_format=file_format, sort_by=["word"]
    )


def describe_letters(
    spark: SparkSession, paths: Paths, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Compute per-document letter count statistics and write ``letter_stats`` sorted by letter."""
    stats_df = text.letter_stats(read_documents(spark, paths))
    return write_results(
        stats_df, output, "letter_stats", file_format=file_format, sort_by=["letter"]
    )


def subtract_sets(
    spark: SparkSession,
    table: str,
    output: str,
    left: str = sets.LEFT_LABEL,
    only_once: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Find the elements present only in the ``left`` set and write them sorted to ``set_difference``.

    The input is a Parquet table with columns ``label, elements``. With ``only_once``, elements
    duplicated within the left set are also excluded.
    """
    difference_df = sets.set_difference(spark.read.parquet(table), left, only_once)
    sort_cols = ["element"]
    return write_results(
        difference_df,
        output,
        "set_difference",
        file_format=file_format,
        sort_by=sort_cols,
    )


def sparsify_matrices(
    spark: SparkSession, table: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the non-zero entries of dense matrices to ``sparse_matrix`` in coordinate (COO) format.

    The input is a Parquet table with columns ``label, i, cells``.
    """
    sparse_df = matrices.to_sparse_matrix(spark.read.parquet(table))
    return write_results(sparse_df, output, "sparse_matrix", file_format=file_format)
