"""Materialize intermediate tables on shared storage so they survive executor loss."""

import functools
import logging
import tempfile
import uuid
import weakref
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import configured
from starsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the checkpoint directory."""
    if chosen:
        return chosen
    output_dir = files.join_path(
        get_checkpoint_dir(spark), "starsift-results", uuid.uuid4().hex
    )
    _log.info("No output folder was given; writing to %s", output_dir)
    return output_dir


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    Besides truncating lineage, this gives the planner accurate size statistics: it broadcasts the
    table only if it is small, and otherwise plans a join that AQE can optimize for skew.
    A scratch table lasts until it is dropped or the application ends. ``options`` are passed to
    the Parquet writer.
    """
    spark = rows.sparkSession
    path = files.join_path(
        _create_scratch_dir(spark, get_checkpoint_dir(spark)), uuid.uuid4().hex
    )
    rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only DataFrames returned by ``materialize`` in this run are affected; others are ignored.
    """
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a multi-step pipeline needs disk
    space for all its shuffles at once.
    """
    return configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a stored table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(rows) <= threshold


def materialize_unless_broadcastable(rows: DataFrame) -> DataFrame:
    """Materialize a join input unless it is already known to be small enough to broadcast."""
    return rows if is_broadcastable(rows) else materialize(rows)


@functools.lru_cache(maxsize=8)
def _create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create a scratch directory unique to this run and register it for deletion on exit."""
    scratch_dir = files.join_path(parent, f"starsift-scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
