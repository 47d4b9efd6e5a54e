"""Read raw input as rows of ``(source_file, line)``.

Lines come from text files, plain or compressed, or from a Parquet archive that already has those
two columns. A path ending in ``.parquet`` is treated as an archive. Directories of text files are
read recursively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.tables import LINES_SCHEMA, spread, stream_parquet, stream_reader

Paths = str | Sequence[str]

_SOURCE_FILE = "_metadata.file_path AS source_file"
_DELIVERY = "_metadata.file_path AS delivery"
_ARCHIVED_DELIVERY = "concat_ws('#', _metadata.file_path, source_file) AS delivery"
# Gzip files are not splittable. Above this size, lines are rebalanced before parsing.
LARGE_GZIP_BYTES = 64 * 2**20


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines from files, directories or globs, partitioned for parallel parsing."""
    return read_lines_with_delivery(spark, paths).drop("delivery")


def read_lines_with_delivery(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines with a ``delivery`` column that uniquely identifies each line's input file.

    The value is the file path for text files, and ``<parquet path>#<source_file>`` for archives.
    """
    paths = _as_list(paths)
    if _are_archives(paths):
        archive_df = spark.read.schema(LINES_SCHEMA).parquet(*paths)
        return spread(archive_df.selectExpr("*", _ARCHIVED_DELIVERY))
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    lines = text_df.selectExpr(_SOURCE_FILE, "value AS line", _DELIVERY)
    return lines.hint("rebalance") if _has_large_gzip(spark, paths) else spread(lines)


def list_deliveries(spark: SparkSession, paths: Paths) -> DataFrame:
    """List each ``source_file`` and ``delivery`` under ``paths`` without reading line contents."""
    paths = _as_list(paths)
    if _are_archives(paths):
        archive_df = spark.read.schema(LINES_SCHEMA).parquet(*paths)
        return archive_df.selectExpr("source_file", _ARCHIVED_DELIVERY).distinct()
    return (
        _list_files(spark, paths, "*")
        .filter("length > 0")
        .selectExpr(_SOURCE_FILE, _DELIVERY)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory. Files must be added atomically."""
    if _are_archives([path]):
        return stream_parquet(spark, path, LINES_SCHEMA, files_per_batch)
    text_df = stream_reader(spark, files_per_batch).text(path, recursiveFileLookup=True)
    return text_df.selectExpr(_SOURCE_FILE, "value AS line")


def read_documents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a ``text`` column from Parquet files, or from text files with one document per line."""
    paths = _as_list(paths)
    if _are_archives(paths):
        return spread(spark.read.parquet(*paths).select("text"))
    return read_lines(spark, paths).selectExpr("line AS text")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _are_archives(paths: Sequence[str]) -> bool:
    archive_flags = {path.rstrip("/").endswith(".parquet") for path in paths}
    if len(archive_flags) != 1:
        raise ValueError(
            f"expected either text files or Parquet archives, got {list(paths)}"
        )
    return archive_flags.pop()


def _has_large_gzip(spark: SparkSession, paths: list[str]) -> bool:
    return (
        not _list_files(spark, paths, "*.gz")
        .filter(f"length > {LARGE_GZIP_BYTES}")
        .isEmpty()
    )


def _list_files(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    # The binaryFile source lists files without opening them unless its content column is used.
    return spark.read.load(
        paths, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
