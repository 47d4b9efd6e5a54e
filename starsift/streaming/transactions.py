"""Streaming jobs that ingest transactions, sample them and compute sample statistics."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED, KEY_HASH_BITS, key_hash
from starsift.jobs.intake import TRANSACTIONS
from starsift.jobs.samples import parse_hash_samples, with_key_position
from starsift.operators.moments import (
    MOMENTS_SCHEMA,
    finalize_moments,
    build_moment_aggregates,
    merge_moments,
)
from starsift.operators.sampling import (
    Design,
    compute_hash_sample_moments,
    filter_valid_rows,
    sample_by_key_hash,
)
from starsift.sources import files
from starsift.sources.settings import pin_settings
from starsift.sources.store import Store, Table
from starsift.sources.tables import LINES_SCHEMA, SCHEMAS, empty_table, stream_parquet
from starsift.sources.transactions import (
    TRANSACTION_SCHEMA,
    parse_transactions,
    stream_transactions,
)
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    start_stream,
    start_line_stream,
    start,
)

SAMPLE_USERS = 100

SAMPLE_MOMENTS = Table(
    "sample_moments", f"key string, fraction double, {MOMENTS_SCHEMA}"
)
SAMPLED_USERS = Table("sampled_users", f"user_id string, hash bigint, {MOMENTS_SCHEMA}")


def land_transactions(
    spark: SparkSession,
    path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> RunningJob:
    """Append valid incoming lines to the ``transactions`` table and quarantine the rest."""
    store = Store(spark, output)
    append = partial(store.append, TRANSACTIONS)
    return start_line_stream(
        path,
        store,
        parse_transactions,
        append,
        lambda snapshot: snapshot.read(TRANSACTIONS),
        pace,
        strict,
    )


def stream_key_sample(
    spark: SparkSession,
    path: str,
    output: str,
    design: Design,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Append transactions whose keys fall in one hash bucket to the Parquet table ``sampled_rows``.

    The design's key is ``user_id`` or ``record_key``. The stream is stateless.
    """
    pin_settings(spark, output, asdict(design))
    transactions = stream_transactions(
        spark, path, files_per_batch=pace.files_per_batch
    )
    sample_df = sample_by_key_hash(transactions, design).drop("source_file")
    table_path = files.join_path(output, "sampled_rows")
    query = start(
        sample_df.writeStream.format("parquet").option("path", table_path), output, pace
    )
    return RunningJob(
        query, lambda: spark.read.schema(TRANSACTION_SCHEMA).parquet(table_path)
    )


def stream_sample_stats(
    spark: SparkSession,
    path: str,
    output: str,
    designs: Sequence[Design],
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> RunningJob:
    """Maintain ``n_rows, mean, std`` of the amounts in each design's hash sample.

    The designs come from ``make_field_design``. The only state is one stored row of moments per
    design, into which each batch is merged. Before the first file arrives, every sample is empty.
    """
    pin_settings(spark, output, {"designs": [asdict(design) for design in designs]})
    store = Store(spark, output)
    parse = partial(parse_hash_samples, designs)

    def compute_moments(df: DataFrame) -> DataFrame:
        return compute_hash_sample_moments(df, designs).drop("n_buckets")

    def merge_batch(batch_df: DataFrame) -> None:
        combined_df = store.read(SAMPLE_MOMENTS).unionByName(compute_moments(batch_df))
        store.replace(SAMPLE_MOMENTS, merge_moments(combined_df, ["key", "fraction"]))

    def read_result(snapshot: Store) -> DataFrame:
        if not snapshot.has_table(SAMPLE_MOMENTS):
            return with_key_position(
                finalize_moments(
                    compute_moments(parse(empty_table(spark, LINES_SCHEMA)))
                )
            )
        return with_key_position(finalize_moments(snapshot.read(SAMPLE_MOMENTS)))

    return start_line_stream(path, store, parse, merge_batch, read_result, pace, strict)


def stream_fixed_size_sample(
    spark: SparkSession,
    path: str,
    output: str,
    size: int = SAMPLE_USERS,
    seed: int = DEFAULT_SEED,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain ``n_rows, mean, std`` of withdrawals for the ``size`` users with the smallest hashes.

    The hash cutoff never increases, so a sampled user has been in the sample since their first
    row, an evicted user never returns, and the sample itself is the only state needed.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    pin_settings(spark, output, {"size": size, "seed": seed})
    store = Store(spark, output)

    def merge_batch(batch_df: DataFrame) -> None:
        sample_df = store.read(SAMPLED_USERS)
        cutoff_df = sample_df.selectExpr(
            f"IF(count(*) < {size:d}, {2**KEY_HASH_BITS}, max(hash))"
        )
        candidates = (
            filter_valid_rows(batch_df, "user_id")
            .withColumn("hash", key_hash("user_id", seed))
            .filter(F.col("hash") <= cutoff_df.scalar())
            .groupBy("user_id", "hash")
            .agg(*build_moment_aggregates("amount"))
        )
        merged_df = merge_moments(
            sample_df.unionByName(select_bottom_k(candidates)), ["user_id", "hash"]
        )
        store.replace(SAMPLED_USERS, select_bottom_k(merged_df))

    def select_bottom_k(users: DataFrame) -> DataFrame:
        return users.orderBy("hash", "user_id").limit(size)

    def read_result(snapshot: Store) -> DataFrame:
        return finalize_moments(snapshot.read(SAMPLED_USERS)).drop("hash")

    withdrawals = stream_parquet(
        spark, path, SCHEMAS["withdrawals"], pace.files_per_batch
    )
    return start_stream(
        withdrawals.select("user_id", "amount"), store, merge_batch, read_result, pace
    )
