"""Arrow and NumPy batch utilities for operators that run Python code in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starsift.session import configured
from starsift.sources.scratch import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20
PORTION_BYTES = 16 * 2**20
# Parquet's defaults suit small rows. With large rows, a writer or reader would buffer gigabytes.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at 4 MB, since intermediate arrays are many times larger.

    A text that exceeds the limit is not split; it becomes the last row of its batch.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    return configured(spark, {BATCH_BYTES_SETTING: min(current_limit, BATCH_BYTES)})


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Split values into lists at ``offsets``, or wrap them in one list if no offsets are given."""
    offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield slices of about a million bytes or list elements, without splitting a text or list."""
    for batch in batches:
        is_list = pa.types.is_nested(batch.type)
        sizes = (pc.list_value_length if is_list else pc.binary_length)(
            batch
        ).fill_null(0)
        bounds = [
            0,
            *np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1,
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(bounds))


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block (a row of large arrays), passed as a single-row Arrow table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(pa.table(batch.slice(i, 1))).to_batches()

    return blocks.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData,
    func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``func`` in chunks of about ``PORTION_BYTES`` bytes."""
    chunk_bytes = PORTION_BYTES

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            if buffered_bytes >= chunk_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        yield pa.Table.from_batches(buffer)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(iter_chunks(batches)):
            yield from result.to_batches()

    return groups.applyInArrow(process_group, schema)


def answer_groups(
    questions: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``answer`` on each chunk of a key's ``questions``, with all its ``known`` rows.

    Unlike a cogroup, only the build side (``known``) is fully buffered for each key. It is sorted
    ahead of the probe side (``questions``), which is streamed.
    """

    def process_group(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        known_chunks = []
        for chunk in chunks:
            n_known = len(chunk) - pc.sum(chunk["asks"]).as_py()
            if n_known or not known_chunks:
                known_chunks.append(chunk.slice(0, n_known))
            if n_known < len(chunk):
                yield answer(chunk.slice(n_known), pa.concat_tables(known_chunks))

    combined = known.withColumn("asks", F.lit(False)).unionByName(
        questions.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )
    sorted_df = combined.repartition(*keys).sortWithinPartitions(*keys, "asks")
    return map_groups(sorted_df.groupBy(*keys), process_group, schema)


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize a DataFrame with Parquet options tuned for multi-megabyte rows."""
    return materialize(blocks, **LARGE_ROW_OPTIONS)


def split_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices by shard, the distinct shard IDs, and their offsets."""
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sorted_shards = shards[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    return order, sorted_shards[starts], np.append(starts, len(order))
