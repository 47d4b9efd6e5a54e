"""Incremental, exactly-once ingestion of source files into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.feed_audit import audit_review_feed
from starsift.sources.lines import (
    Paths,
    list_deliveries,
    read_lines_with_delivery,
    read_lines,
)
from starsift.sources.quarantine import (
    QUARANTINE,
    QUARANTINE_SCHEMA,
    get_invalid_lines,
    parsed_once,
    get_valid_rows,
)
from starsift.sources.reviews import REVIEW_SCHEMA, parse_reviews
from starsift.sources.sinks import write_results
from starsift.sources.store import Store, Table
from starsift.sources.transactions import TRANSACTION_SCHEMA, parse_transactions

Parser = Callable[[DataFrame], DataFrame]
Update = Callable[[DataFrame], object]

MAX_NAMED_FILES = 10_000

LOADED_FILES = Table("loaded_files", "source_file string")
QUARANTINED = Table(QUARANTINE, QUARANTINE_SCHEMA)
REVIEWS = Table("reviews", REVIEW_SCHEMA)
TRANSACTIONS = Table("transactions", TRANSACTION_SCHEMA)


def ingest_files(
    store: Store,
    paths: Paths,
    parse_fn: Parser,
    update_fn: Update,
    strict: bool = False,
) -> None:
    """Parse the files not yet loaded into the store and pass their valid rows to ``update_fn``.

    The writes made by ``update_fn``, the quarantined lines and the file names are committed
    atomically. A file is identified by its path, or by its name and its archive's path, so
    ingestion is idempotent.
    """
    lines = _read_new_lines(store, paths)
    if lines is None:
        return
    with parsed_once(parse_fn(lines), strict) as parsed_df, store.commit():
        store.append(
            LOADED_FILES, parsed_df.selectExpr("delivery AS source_file").distinct()
        )
        store.append(QUARANTINED, get_invalid_lines(parsed_df))
        update_fn(get_valid_rows(parsed_df))


def load_reviews(
    spark: SparkSession, paths: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Append new JSON Lines files to the typed ``reviews`` table and return the full table."""
    store = Store(spark, output)
    ingest_files(
        store, paths, parse_reviews, lambda df: store.append(REVIEWS, df), strict
    )
    return store.read(REVIEWS)


def load_transactions(
    spark: SparkSession, paths: Paths, output: str, strict: bool = False
) -> DataFrame:
    """Append new CSV files to the typed ``transactions`` table and return the full table."""
    store = Store(spark, output)
    ingest_files(
        store,
        paths,
        parse_transactions,
        lambda df: store.append(TRANSACTIONS, df),
        strict,
    )
    return store.read(TRANSACTIONS)


def audit_reviews(spark: SparkSession, paths: Paths, output: str) -> DataFrame:
    """Report how many lines of each review file the jobs would drop."""
    audit_df = audit_review_feed(read_lines(spark, paths))
    return write_results(audit_df, output, "feed_audit")


def _read_new_lines(store: Store, paths: Paths) -> DataFrame | None:
    """Return the lines of files not yet loaded into the store, or None if there are no new files."""
    lines = read_lines_with_delivery(store.spark, paths)
    if not store.has_table(LOADED_FILES):
        return lines
    loaded_df = store.read(LOADED_FILES).toDF("delivery")
    pending_df = list_deliveries(store.spark, paths).join(
        loaded_df, "delivery", "left_anti"
    )
    new_files = pending_df.select("source_file", "delivery").take(MAX_NAMED_FILES + 1)
    if not new_files:
        return None
    if len(new_files) > MAX_NAMED_FILES:
        return lines.join(loaded_df, "delivery", "left_anti")
    file_names, delivery_paths = zip(*new_files)
    # This filter is pushed down to the scan, so previously loaded files are never opened.
    return lines.filter(
        F.col("source_file").isin(*file_names) & F.col("delivery").isin(*delivery_paths)
    )
