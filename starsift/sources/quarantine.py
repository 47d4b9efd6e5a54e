"""Split parsed input into valid rows and quarantined lines.

A parser returns one row per line: ``source_file``, the typed columns, and for an invalid line the
rejection ``reason`` and the raw ``line``. Both are null on valid rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starsift.sources.sinks import write_results

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "source_file string, line string, reason string"


class InvalidLineError(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows without the ``line`` and ``reason`` columns."""
    return parsed.filter("reason IS NULL").drop("line", "reason")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select("source_file", "line", "reason")


@contextmanager
def parsed_once(parsed: DataFrame, strict: bool = False) -> Iterator[DataFrame]:
    """Cache ``parsed`` within the context. In strict mode, fail fast on any invalid line."""
    parsed.persist()
    try:
        if strict and (invalid := get_invalid_lines(parsed).first()):
            raise InvalidLineError(
                f"{invalid.source_file}: {invalid.reason}: {invalid.line!r}"
            )
        yield parsed
    finally:
        parsed.unpersist()


@contextmanager
def quarantining(
    parsed: DataFrame, output: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Write invalid lines to ``<output>/quarantine`` and yield the valid rows."""
    with parsed_once(parsed, strict) as cached_df:
        write_results(get_invalid_lines(cached_df), output, QUARANTINE)
        yield get_valid_rows(cached_df)
