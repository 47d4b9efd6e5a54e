"""Helpers for building small tables and comparing results."""

import math
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.skew import ROWS_PER_SLICE_SETTING
from starsift.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-9
# Force the large-input code paths: treat keys as hot and disable automatic broadcast joins.
LARGE_INPUT_SETTINGS = {
    ROWS_PER_SLICE_SETTING: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Disable AQE coalescing so small inputs keep multiple shuffle partitions, as large inputs do.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def create_arrow_table(schema: str, rows: Sequence[Sequence[Any]]) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result into a sorted list of tuples."""
    table = _to_arrow(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a DuckDB query against the named tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    tables = [_to_arrow(actual), _to_arrow(expected)]
    schemas = [from_arrow_schema(table.schema, True).simpleString() for table in tables]
    assert schemas[0] == schemas[1], schemas
    assert_rows(tables[0], collect_sorted_rows(tables[1]))


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: Sequence[tuple],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that a result has exactly the expected rows, in any order, within a float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"got {len(actual_rows)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plans of DataFrames written within the context."""
    plans = []

    def wrap_write(write):
        def record_and_write(writer, *args):
            plans.append(get_physical_plan(writer._df))
            write(writer, *args)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield plans


@contextmanager
def recorded_costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, filled on exit, of ``rows`` and ``bytes`` the jobs shuffled and wrote."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }:
        if status_tracker.getStageInfo(stage_id):
            last_attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["rows"] += (
                last_attempt.shuffleWriteRecords() + last_attempt.outputRecords()
            )
            metrics["bytes"] += (
                last_attempt.shuffleWriteBytes() + last_attempt.outputBytes()
            )


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output once per job within the context.

    Fault injection races with the tasks. If no stage is retried, skip the test as inconclusive.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnHost(host)
                affected_job_ids.update(new_job_ids)

    host = spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    if not any(stage.currentAttemptId for stage in stages):
        pytest.skip("no stage had to be run again")


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, then by floats rounded so precision errors cannot reorder rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in row
    ]
