"""Query plans for documents, labelled sets, matrices and keyed vectors."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import split_words
from starsift.jobs import collections as jobs
from starsift.operators import matrices, relational, sets, sketches, text
from starsift.plans.inputs import passages
from starsift.sources.scratch import resolve_output_dir
from starsift.sources.tables import read_table, spread, table_path


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the count of every word in the documents, sorted by word."""
    return jobs.count_words(
        spark, table_path(data_dir, "passages"), resolve_output_dir(spark, output)
    )


def letter_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean and standard deviation of per-document letter counts, sorted by letter."""
    documents_path = table_path(data_dir, "passages")
    return jobs.describe_letters(
        spark, documents_path, resolve_output_dir(spark, output)
    )


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into an array of lowercase words."""
    return passages(spark, data_dir).select(
        "doc_id", split_words("text").alias("words")
    )


def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each letter in each document, including zero counts."""
    return text.letter_counts(passages(spark, data_dir))


def set_difference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the elements of set R that are in no other set, in sorted order."""
    sets_path = table_path(data_dir, "labelled_sets")
    return jobs.subtract_sets(spark, sets_path, resolve_output_dir(spark, output))


def set_difference_only_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of set R that occur exactly once in the entire input."""
    return sets.set_difference(
        read_table(spark, data_dir, "labelled_sets"), only_once=True
    )


def approx_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements unique to set R using a sketch of the other sets. A few may be missed."""
    return sketches.approx_set_difference(read_table(spark, data_dir, "labelled_sets"))


def set_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection and difference sizes for every pair of sets."""
    return sets.compute_set_overlaps(
        spread(read_table(spark, data_dir, "labelled_sets"))
    )


def to_sparse_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dense matrices in sparse coordinate (COO) format."""
    dense_path = table_path(data_dir, "matrix_rows")
    return jobs.sparsify_matrices(spark, dense_path, resolve_output_dir(spark, output))


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transpose of matrix A by matrix B, as in a regression's normal equations."""
    cells = matrices.to_sparse_matrix(read_table(spark, data_dir, "matrix_rows"))
    return matrices.transpose_multiply(cells, "A", "B")


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the vectors for each key element-wise."""
    return relational.sum_by_key(
        read_table(spark, data_dir, "keyed_vectors"), "vec_key", "vals"
    )
