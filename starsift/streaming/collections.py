"""Native Spark streaming aggregations over documents and labelled sets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sets import LEFT_LABEL, count_element_occurrences
from starsift.operators.text import letter_stats, word_count
from starsift.sources.settings import pin_settings
from starsift.sources.store import DELETED, Store, Table
from starsift.sources.tables import SCHEMAS, stream_parquet
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    RunningJob,
    start_stream,
    state_on_disk,
)

WORD_COUNTS = Table("word_counts", "word string, n bigint", ("word",))
LETTER_STATS = Table(
    "letter_stats",
    "letter string, total bigint, total_squares bigint, n_docs bigint, mean double, std double",
)
SET_DIFFERENCE = Table("set_difference", "element bigint", ("element",))


def stream_word_count(
    spark: SparkSession, path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> RunningJob:
    """Maintain running word counts. Each micro-batch upserts only the words it contains."""
    documents = stream_parquet(spark, path, SCHEMAS["passages"], pace.files_per_batch)
    return _upsert_updates(
        word_count(documents), Store(spark, output), WORD_COUNTS, pace
    )


def stream_letter_stats(
    spark: SparkSession, path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> RunningJob:
    """Maintain the mean and std of each letter's count per document, using 26 rows of state."""
    documents = stream_parquet(spark, path, SCHEMAS["passages"], pace.files_per_batch)
    store = Store(spark, output)
    overwrite = partial(store.replace, LETTER_STATS)
    stats = letter_stats(documents)
    return start_stream(
        stats,
        store,
        overwrite,
        lambda snapshot: snapshot.read(LETTER_STATS),
        pace,
        "complete",
    )


def stream_set_difference(
    spark: SparkSession,
    path: str,
    output: str,
    left: str = LEFT_LABEL,
    pace: Pace = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the elements unique to set ``left``, deleting any that appear in another set."""
    pin_settings(spark, output, {"left": left})
    labelled_sets = stream_parquet(
        spark, path, SCHEMAS["labelled_sets"], pace.files_per_batch
    )
    changes = count_element_occurrences(labelled_sets, left).selectExpr(
        "element", f"NOT only_left AS {DELETED}"
    )
    return _upsert_updates(changes, Store(spark, output), SET_DIFFERENCE, pace)


def _upsert_updates(
    agg_df: DataFrame, store: Store, table: Table, pace: Pace
) -> RunningJob:
    upsert = partial(store.upsert, table)
    with state_on_disk(store.spark):
        return start_stream(
            agg_df, store, upsert, lambda snapshot: snapshot.read(table), pace, "update"
        )
