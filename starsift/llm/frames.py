"""Helpers for adding result columns to DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import KeySplit
from starsift.sources.scratch import estimate_size_in_bytes

BROADCAST_BYTES_SETTING = "spark.starsift.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
SOURCE_PARTITION_COLUMN = "origin"


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    field_names = df.select(struct_col).schema[0].dataType.names
    other_cols = [
        c
        for name, c in zip(df.columns, quoted_columns(df))
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct_col)))


def document_key() -> Column:
    """Build a document key that handles duplicate and null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, join_key: Column | None = None
) -> tuple[DataFrame, str]:
    """Left join ``findings`` as a single struct column; return the result and that column's name.

    ``findings`` must be materialized. Its ``document`` column is matched to ``join_key``, which
    defaults to ``document_key``, and unmatched rows get null. If the findings are small enough,
    they are broadcast to avoid shuffling the texts. Otherwise a shuffle join is used, with hot keys
    salted by source partition. To detect those, each finding's ``n`` must be at least the number of
    rows with its key.
    """
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    keyed_docs = docs.select(
        "*", document_key() if join_key is None else join_key
    ).toDF(*temp_names, "document")
    finding_structs = findings.select(
        "document", F.struct(findings.drop("document").columns).alias("found")
    )
    if can_broadcast(findings):
        joined = keyed_docs.join(F.broadcast(finding_structs), "document", "left")
    else:
        key_split = KeySplit.measure(findings, "document", [SOURCE_PARTITION_COLUMN])
        joined = key_split.join(
            with_source_partition(keyed_docs), finding_structs.hint("merge"), "left"
        )
    finding_col = unique_column_name(docs, "_finding")
    return (
        joined.select(*temp_names, "found").toDF(*docs.columns, finding_col),
        finding_col,
    )


def with_source_partition(df: DataFrame) -> DataFrame:
    """Add each row's source partition id, the only salt available for identical rows."""
    return df.withColumn(SOURCE_PARTITION_COLUMN, F.spark_partition_id())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    limit = broadcast_limit(df)
    return estimate_size_in_bytes(df) <= limit and uncompressed_size_bytes(df) <= limit


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's size limit, in bytes, for a single broadcast by these operators."""
    setting = df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
    return int(setting or DEFAULT_BROADCAST_BYTES)


def uncompressed_size_bytes(df: DataFrame) -> int:
    """Return a DataFrame's size as JSON, since its compressed size on disk can understate it."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
