"""Running a caller's own Python functions over rows and over groups.

Rows travel in Arrow batches and are streamed, so memory does not grow with a partition or a group.
Built-in expressions are much faster wherever they can do the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.functions.hashing import hash_slot

COMBINE_SLICES = 256

_BATCH_ROWS = 10_000


class GroupValues:
    """One key's values in ascending order, nulls first. They can be read once.

    ``len`` is known up front. Iterate for the single values, or call ``counted`` for each distinct
    value with its count, which is far quicker for a hot key.
    """

    def __init__(self, size: int, runs: Iterator[tuple[Any, int]]) -> None:
        self._size = size
        self._runs: Iterator[tuple[Any, int]] | None = runs

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[Any]:
        for value, count in self.counted():
            yield from repeat(value, count)

    def counted(self) -> Iterator[tuple[Any, int]]:
        """Each distinct value, with how often it occurs."""
        if self._runs is None:
            raise RuntimeError(
                "these values were already read; copy them to a list to reread"
            )
        runs, self._runs = self._runs, None
        return runs


RowFunction = Callable[..., Iterable[Sequence[Any]]]
GroupFunction = Callable[[Any, GroupValues], Sequence[Any] | None]
Combiner = Callable[[Any, GroupValues], Any]


def flat_map_rows(
    rows: DataFrame, function: RowFunction, schema: StructType | str
) -> DataFrame:
    """Call ``function`` with each row's values, and keep the tuples of ``schema`` that it gives."""

    def mapped(partition: Iterator[tuple]) -> Iterator[Sequence[Any]]:
        for row in partition:
            yield from function(*row)

    return _map_partitions(rows, mapped, schema)


def reduce_groups(
    rows: DataFrame,
    key: str,
    value: str,
    function: GroupFunction,
    schema: StructType | str,
    combine: Combiner | None = None,
) -> DataFrame:
    """Call ``function(key, values)`` once per key; it gives a tuple of ``schema``, or None.

    Equal values are counted before the shuffle, so a hot key reaches its task as its distinct
    values only, and those are streamed. If they are still too many and the reduction can be done
    in parts, pass ``combine(key, values)``. It turns a slice of a key's values into one value of
    the same type, in many tasks, and ``function`` then sees those partial results.
    """
    pairs = rows.select(F.col(key).alias("key"), F.col(value).alias("value"))
    if combine:
        sliced = pairs.withColumn("slice", hash_slot(COMBINE_SLICES, "value"))
        pairs = _reduce_pairs(
            sliced,
            ["key", "slice"],
            lambda group, values: (group, combine(group, values)),
            pairs.schema.toNullable(),
        )
    return _reduce_pairs(pairs, ["key"], function, schema)


def map_then_reduce(
    rows: DataFrame,
    mapper: RowFunction,
    mapped_schema: StructType | str,
    reducer: GroupFunction,
    schema: StructType | str,
    combine: Combiner | None = None,
) -> DataFrame:
    """Turn rows into ``(key, value)`` pairs of ``mapped_schema``, then reduce them by key."""
    pairs = flat_map_rows(rows, mapper, mapped_schema)
    if len(pairs.columns) != 2:
        raise ValueError(f"the mapper must give a key and a value, got {pairs.columns}")
    return reduce_groups(pairs, *pairs.columns, reducer, schema, combine)


def _reduce_pairs(
    pairs: DataFrame, by: list[str], function: GroupFunction, schema: StructType | str
) -> DataFrame:
    # Each group's size is a row of its own, sorted ahead of its values, so nothing is buffered.
    runs = (
        pairs.groupingSets([[*by, "value"], by], *by, "value")
        .agg(F.count("*").alias("count"), F.grouping("value").alias("is_size"))
        .repartition(*by)
        .sortWithinPartitions(*by, F.desc("is_size"), "value")
        .select("key", "value", "count")
    )

    def reduced(partition: Iterator[tuple]) -> Iterator[Sequence[Any]]:
        for key, _, size in partition:
            group = _iter_group_value_counts(partition, size)
            result = function(key, GroupValues(size, group))
            for _ in group:
                pass
            if result is not None:
                yield result

    return _map_partitions(runs, reduced, schema)


def _iter_group_value_counts(
    partition: Iterator[tuple], size: int
) -> Iterator[tuple[Any, int]]:
    """The partition's next values with their counts, until ``size`` values are through."""
    while size:
        _, value, count = next(partition)
        size -= count
        yield value, count


def _map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[Sequence[Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Pass each partition through ``transform`` as an iterator of tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return rows.mapInArrow(run, struct)
