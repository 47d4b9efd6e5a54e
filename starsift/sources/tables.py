"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starsift.sources import files

BATCH_BYTES_PER_CORE = 256 * 2**20

LINES_SCHEMA = "source_file string, line string"
SCHEMAS = {
    "reviews": (
        "review_id bigint, reviewer_id string, asin string, overall double, verified boolean, "
        "unix_review_time bigint, review_text string"
    ),
    "review_lines": LINES_SCHEMA,
    "target_items": "asin string",
    "withdrawals": "record_id bigint, booked_at timestamp_ntz, user_id string, amount double",
    "withdrawal_lines": LINES_SCHEMA,
    "passages": "doc_id bigint, text string",
    "labelled_sets": "label string, elements array<bigint>",
    "matrix_rows": "label string, i bigint, cells array<double>",
    "keyed_vectors": "vec_key string, vals array<bigint>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return files.join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving in a directory, or read a single file as a stream."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by file count or by bytes per core."""
    # By default, Spark skips late files whose timestamp is over a week older than the newest.
    reader = spark.readStream.option("maxFileAge", "100000d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    n_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few partitions to use the available cores.

    Useful before expensive per-row work, such as parsing or tokenising. Large inputs already have
    enough splits and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores) if df.rdd.getNumPartitions() <= 0.75 * n_cores else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )
