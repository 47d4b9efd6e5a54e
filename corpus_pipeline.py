"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages but the last preserve the input columns, including extra ones. Empty input produces
empty output, and texts are never truncated. Duplicate rows are all treated identically, except
that near-duplicate removal keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.line_dedup import drop_repeated_lines
from starsift.llm.plans import round_trip
from starsift.llm.quality import fit_quality_model, filter_quality_documents
from starsift.llm.remains import drop_residual_duplicates_and_stubs
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import (
    repartition_if_small,
    read_documents,
    read_table,
    tokenizer_path,
    read_trusted_ids,
)
from starsift.session import build_session
from starsift.sources.scratch import materialize, drop_scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are null, short, repetitive or rejected by the quality model."""
    docs = repartition_if_small(docs)
    return filter_quality_documents(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines, keeping each in its lowest-id document, and update ``n_chars``.

    No rows are dropped, even if their text is null or becomes empty.
    """
    deduped_df = drop_repeated_lines(repartition_if_small(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Null and blank texts form one group.

    Line deduplication removes too much text for most duplicates to be detected. Rows are therefore
    first grouped by their original text in ``sf_dir``, and those reduced to stubs are also dropped.
    """
    simhash_params = {"shingle_words": 3, "max_distance": 2}
    filtered_df = drop_residual_duplicates_and_stubs(
        repartition_if_small(docs), read_documents(spark, sf_dir), **simhash_params
    )
    return drop_near_duplicates(filtered_df, **simhash_params)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests of the ids and decoded text. Null text has no ids."""
    return round_trip(
        repartition_if_small(docs).select("doc_id", "text"), tokenizer_path()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and read by
    the next, so losing an executor never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
