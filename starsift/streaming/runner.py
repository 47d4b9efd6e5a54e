"""Start streams that commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.jobs.intake import QUARANTINED, Parser, Update
from starsift.sources import files
from starsift.sources.lines import stream_lines
from starsift.sources.quarantine import get_invalid_lines, parsed_once, get_valid_rows
from starsift.sources.store import Store, Table
from starsift.sources.tables import spread

# Keep per-key state on disk, and use changelog checkpointing so a batch uploads only its changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Otherwise it processes all
    available files and stops, which suits scheduled jobs. ``files_per_batch`` limits each
    micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started stream. ``current()`` reads its result as of the last completed batch."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait until the stream stops, and return its result."""
        self.query.awaitTermination()
        return self.current()


def start(writer: DataStreamWriter, output: str, trigger: Pace) -> StreamingQuery:
    """Start a stream with its checkpoint in the output directory."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    checkpoint_path = files.join_path(output, "_checkpoint")
    return (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def start_stream(
    stream: DataFrame,
    store: Store,
    update: Update,
    read_result: Callable[[Store], DataFrame],
    trigger: Pace,
    output_mode: str = "append",
) -> RunningJob:
    """Run ``update`` on each micro-batch within a single store commit.

    Spark replays a batch if it stopped between that commit and its own. The store records the
    batch ID, so the replay is idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Stateful operators update their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id):
            update(batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    query = start(writer, store.root, trigger)
    return RunningJob(query, lambda: read_result(Store(store.spark, store.root)))


def start_line_stream(
    path: str,
    store: Store,
    parse: Parser,
    update: Update,
    read_result: Callable[[Store], DataFrame],
    trigger: Pace,
    strict: bool,
) -> RunningJob:
    """Stream raw lines, passing valid rows to ``update`` and quarantining the rest in one commit."""

    def process_batch(lines: DataFrame) -> None:
        with parsed_once(parse(spread(lines)), strict) as parsed_df:
            store.append(QUARANTINED, get_invalid_lines(parsed_df))
            update(get_valid_rows(parsed_df))

    stream = stream_lines(store.spark, path, trigger.files_per_batch)
    return start_stream(stream, store, process_batch, read_result, trigger)


def start_stateful_stream(
    path: str,
    store: Store,
    parse: Parser,
    stateful_op: Callable[[DataFrame], DataFrame],
    update: Update,
    result_table: Table,
    trigger: Pace,
    strict: bool,
) -> RunningJob:
    """Stream raw lines through a stateful operator and pass the changed rows to ``update``.

    Invalid lines bypass the operator and are quarantined in the same commit.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with parsed_once(batch_df, strict) as df:
            store.append(QUARANTINED, get_invalid_lines(df))
            update(get_valid_rows(df))

    parsed_df = parse(stream_lines(store.spark, path, trigger.files_per_batch))
    stream = stateful_op(get_valid_rows(parsed_df)).unionByName(
        get_invalid_lines(parsed_df), allowMissingColumns=True
    )
    with state_on_disk(store.spark):
        return start_stream(
            stream,
            store,
            process_batch,
            lambda snapshot: snapshot.read(result_table),
            trigger,
            "update",
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in the block, unless the session overrides it."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
