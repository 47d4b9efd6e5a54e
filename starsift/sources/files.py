"""File system operations that DataFrame readers and writers do not provide."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path components to ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_relative_paths(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield paths matching a glob pattern, relative to ``folder``, in descending name order."""
    fs, hadoop_path = resolve_hadoop_path(spark, join_path(folder, pattern))
    depth = len(pattern.split("/"))
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield "/".join(status.getPath().toString().split("/")[-depth:])


def contains_only_matching(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return True if ``folder`` does not exist or all its entries match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    matches = fs.globStatus(hadoop_path.suffix(f"/{pattern}"))
    return len(matches or []) == len(fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path, which may be a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, raising ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was created by another writer")
