"""Input tables and tokenizer location for the built-in corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files
from starsift.sources.scratch import estimate_size_in_bytes
from starsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs to parallelize expensive text processing."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table too small to give each core a split. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_in_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {TOKENIZER_FILE}"
        )
    return files.join_path(directory, TOKENIZER_FILE)
