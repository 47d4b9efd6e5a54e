"""Write results as Parquet, JSON Lines or CSV, and read them back losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "json": {}, "csv": _CSV_OPTIONS}
# CSV encodes null as an empty field and the empty string as "". Spark distinguishes them on read
# only if nullValue is set to something else; U+FFFF is a code point that Unicode never assigns.
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": "\uffff",
    },
}
FORMATS = tuple(_WRITE_OPTIONS)
# Matches the files that a completed or interrupted write leaves in its directory.
_RESULT_FILES_GLOB = "{part-*,.part-*,_SUCCESS,_temporary,__magic*}"


def write_results(
    df: DataFrame,
    output: str,
    table_name: str,
    *,
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``<output>/<table_name>`` and return a DataFrame that reads it back.

    A rerun overwrites only that table. Raises ``FileExistsError`` if the table directory contains
    unrelated files. With ``sort_by`` the rows are range-partitioned, so they are globally sorted
    when the files are read in name order.
    """
    _check_format(file_format)
    path = _table_path(output, table_name)
    if not files.contains_only_matching(df.sparkSession, path, _RESULT_FILES_GLOB):
        raise FileExistsError(f"{path} is not an earlier result, so it is not replaced")
    output_df = df.orderBy(*sort_by) if sort_by else df
    writer = output_df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.mode("overwrite").save(path)
    return read_results(
        df.sparkSession, output, table_name, df.schema, file_format=file_format
    )


def read_results(
    spark: SparkSession,
    output: str,
    table_name: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_results``. The explicit schema keeps ``007`` a string."""
    _check_format(file_format)
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(_table_path(output, table_name))


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {file_format!r}")


def _table_path(output: str, table_name: str) -> str:
    if not output or not table_name.isidentifier():
        raise ValueError(
            f"expected an output folder and a table name, got {output!r}, {table_name!r}"
        )
    return files.join_path(output, table_name)
