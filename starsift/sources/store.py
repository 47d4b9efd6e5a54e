"""A Parquet table store with atomic multi-table commits for incremental jobs.

Every write goes to a new subdirectory. A commit then creates a small JSON manifest that lists the
subdirectories making up each table. A job that stops before the manifest exists has changed
nothing and can safely be rerun. A store supports a single writer and any number of readers.
"""

import copy
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.tables import empty_table

DELETED = "deleted"

# Once a table has more appended directories than this, the small ones are compacted.
MAX_APPENDS = 64
# Once a keyed table has more change sets than this, they are compacted into one, or merged into
# the base data if they exceed MAX_CHANGE_SHARE of its size.
MAX_CHANGE_SETS = 8
MAX_CHANGE_SHARE = 0.25
# A DataFrame read from the store stays valid for at least this many subsequent commits.
RETAINED_COMMITS = 16


@dataclass(frozen=True)
class Table:
    """A stored table's name and schema. ``keys`` are the non-null key columns for upserts."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()


class Store:
    """A transactional store for the tables under ``root``, opened at the latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        latest_manifest = next(
            files.glob_relative_paths(spark, root, "_commits/*.json"), None
        )
        self._state = (
            files.read_json(spark, files.join_path(root, latest_manifest))
            if latest_manifest
            else {"version": 0, "batch_id": -1, "rows": {}, "changes": {}}
        )
        self._committing = False
        self._own_paths: set[str] = set()
        self._recent_paths: deque[set[str]] = deque(maxlen=RETAINED_COMMITS + 1)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        if batch_id < self._state["batch_id"]:
            raise ValueError(
                f"{self.root} is past batch {batch_id}; was its checkpoint removed?"
            )
        return batch_id == self._state["batch_id"]

    def has_table(self, table: Table) -> bool:
        """Return whether the table exists in the store."""
        return table.name in self._state["rows"]

    def read(self, table: Table) -> DataFrame:
        """Read a table, including writes pending in the current commit. Empty if never written."""
        base_df = self._scan(self._state["rows"].get(table.name, []), table.schema)
        if not self._state["changes"].get(table.name):
            return base_df
        changed_keys = self._scan(self._state["changes"][table.name], table.schema)
        unchanged = base_df.join(changed_keys, list(table.keys), "left_anti").select(
            *base_df.columns
        )
        return unchanged.unionByName(
            self._net_changes(table).filter(~F.col(DELETED)).drop(DELETED)
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows that match ``keys_df``, using all its columns as the join key.

        ``keys_df`` should be materialized or cached so that Spark knows its size. If it is small,
        Spark broadcasts it and filters the table during the scan, avoiding a shuffle.
        """
        table_df = self.read(table)
        return table_df.join(keys_df, keys_df.columns, "left_semi").select(
            *table_df.columns
        )

    def unused_paths(self) -> list[str]:
        """List the data directories superseded or orphaned as of the current version."""
        referenced_dirs = self._listed_folders()
        return [
            files.join_path(self.root, data_dir)
            for data_dir in files.glob_relative_paths(
                self.spark, self.root, "tables/*/*"
            )
            if data_dir not in referenced_dirs
            and int(data_dir.split("/")[-1].split("-")[0]) <= self.version
        ]

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[None]:
        """Atomically commit the writes made within the context, rolling back on error."""
        previous_state, self._committing = copy.deepcopy(self._state), True
        try:
            yield
            self._state["version"] += 1
            if batch_id is not None:
                self._state["batch_id"] = batch_id
            manifest_path = f"_commits/{self.version:012d}.json"
            files.create_json(
                self.spark, files.join_path(self.root, manifest_path), self._state
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._committing = False
        self._remove_superseded(manifest_path)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        data_dirs = self._state["rows"].setdefault(table.name, [])
        data_dirs.append(self._write(table, rows, table.schema))
        if len(data_dirs) > MAX_APPENDS:
            self._fold_appends(table)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""
        self._state["rows"][table.name] = [self._write(table, rows, table.schema)]
        self._state["changes"].pop(table.name, None)

    def keep_copy(self, table: Table, destination: Table) -> None:
        """Shallow-clone a table's current contents to ``destination``. No data is copied."""
        for dirs_by_table in (self._state["rows"], self._state["changes"]):
            dirs_by_table[destination.name] = list(dirs_by_table.get(table.name, []))

    def upsert(self, table: Table, changes: DataFrame) -> DataFrame:
        """Insert or update one row per key, or delete it if its ``deleted`` column is true.

        Writes only the changes and returns a DataFrame of their keys.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if not self.has_table(table):
            self.replace(table, changes.filter(~F.col(DELETED)))
            return self.read(table).select(*table.keys)
        change_dir = self._write(table, changes, _change_schema(table))
        change_sets = self._state["changes"].setdefault(table.name, [])
        change_sets.append(change_dir)
        if len(change_sets) > MAX_CHANGE_SETS:
            self._fold_changes(table)
        return self._scan([change_dir], table.schema).select(*table.keys)

    def compact(self, table: Table) -> None:
        """Rewrite a table with its changes applied, so that reads do not need a join."""
        if self._state["changes"].get(table.name):
            self.replace(table, self.read(table))

    def _net_changes(self, table: Table) -> DataFrame:
        """Return the latest change for each key."""
        change_dfs = [
            self._scan([change_dir], _change_schema(table)).withColumn(
                "_order", F.lit(index)
            )
            for index, change_dir in enumerate(self._state["changes"][table.name])
        ]
        changes = reduce(DataFrame.unionByName, change_dfs)
        if len(change_dfs) > 1:
            max_order = F.max("_order").over(Window.partitionBy(*table.keys))
            # Rebalance so that downstream joins do not assume a union preserves this partitioning.
            changes = (
                changes.withColumn("_last", max_order)
                .filter("_order = _last")
                .hint("rebalance")
            )
        return changes.drop("_order", "_last")

    def _fold_appends(self, table: Table) -> None:
        """Compact the smallest directories into one, skipping any larger than the rest combined."""
        sizes = {
            data_dir: self._size(data_dir)
            for data_dir in self._state["rows"][table.name]
        }
        small_dirs = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
        while len(small_dirs) > 2 and sizes[small_dirs[-1]] > sum(
            map(sizes.get, small_dirs[:-1])
        ):
            small_dirs.pop()
        compacted_dir = self._write(
            table, self._scan(small_dirs, table.schema), table.schema
        )
        self._state["rows"][table.name] = [
            *sorted(sizes.keys() - small_dirs),
            compacted_dir,
        ]

    def _fold_changes(self, table: Table) -> None:
        base_bytes = sum(map(self._size, self._state["rows"][table.name]))
        change_bytes = sum(map(self._size, self._state["changes"][table.name]))
        if change_bytes > MAX_CHANGE_SHARE * base_bytes:
            self.compact(table)
        else:
            compacted_dir = self._write(
                table, self._net_changes(table), _change_schema(table)
            )
            self._state["changes"][table.name] = [compacted_dir]

    def _size(self, data_dir: str) -> int:
        return files.size_in_bytes(self.spark, files.join_path(self.root, data_dir))

    def _scan(self, data_dirs: list[str], schema: str) -> DataFrame:
        if not data_dirs:
            return empty_table(self.spark, schema)
        paths = [files.join_path(self.root, data_dir) for data_dir in data_dirs]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, table: Table, rows: DataFrame, schema: str) -> str:
        if not self._committing:
            raise RuntimeError("a store is written inside `with store.commit():`")
        data_dir = f"tables/{table.name}/{self.version + 1:012d}-{uuid.uuid4().hex}"
        rows.to(StructType.fromDDL(schema)).write.parquet(
            files.join_path(self.root, data_dir)
        )
        self._own_paths.add(data_dir)
        return data_dir

    def _listed_folders(self) -> set[str]:
        return set().union(
            *self._state["rows"].values(), *self._state["changes"].values()
        )

    def _remove_superseded(self, manifest_path: str) -> None:
        """Delete paths written by this instance that no retained commit references.

        Files from earlier runs are left in place.
        """
        self._own_paths.add(manifest_path)
        self._recent_paths.append({manifest_path} | self._listed_folders())
        for path in self._own_paths.difference(*self._recent_paths):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, files.join_path(self.root, path)
            )
            fs.delete(hadoop_path, True)
            self._own_paths.remove(path)


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff ``old_df`` and ``new_df`` into inserts, updates and deletes for ``Store.upsert``."""
    value_struct = F.struct(*(name for name in old_df.columns if name not in keys))
    joined_df = old_df.select(*keys, value_struct.alias("old")).join(
        new_df.select(*keys, value_struct.alias("new")), list(keys), "full"
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        *keys, "new.*", f"new IS NULL AS {DELETED}"
    )


def _change_schema(table: Table) -> str:
    return f"{table.schema}, {DELETED} boolean"
