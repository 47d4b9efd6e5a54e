"""Window functions over ordered groups that may be too large for a single task.

Rows are range-partitioned by group and sort keys, so a large group spans consecutive partitions.
Each function runs once within partitions, and once across one summary row per group and partition.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column
from starsift.sources.scratch import materialize


class WindowMeasure(NamedTuple):
    """A window function over ``value`` that can be evaluated across multiple partitions.

    ``summary`` aggregates a group's values within one partition, given their sort key. ``combine``
    merges the within-partition result with the cross-partition result, which is null for groups
    contained in a single partition.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Sum ``value`` over the group's preceding rows, or return 0 if there are none."""
    return WindowMeasure(
        as_column(value),
        lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda col, sort_key: F.sum(col),
        lambda within, across: F.coalesce(within + across, within, across, F.lit(0)),
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum ``value`` over the entire group."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        as_column(value),
        lambda col, window: F.sum(col).over(window.rowsBetween(*full_frame)),
        lambda col, sort_key: F.sum(col),
        lambda within, across: F.coalesce(across, within),
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return ``value`` from the previous row (lag), or null for the group's first row."""
    return _build_offset_measure(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return ``value`` from the next row (lead), or null for the group's last row."""
    return _build_offset_measure(value, F.lead, F.min_by)


def with_window_measures(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, evaluated over each group in ascending order, nulls first.

    Null keys form their own group. Tied rows stay in one partition in nondeterministic order, so
    ``order_by`` should be unique within a group. ``rows`` is scanned twice, first to sample the
    range boundaries.
    """
    repartitioned = rows.repartitionByRange(*group_by, *order_by)
    partitioned_rows = materialize(
        repartitioned.withColumn("_piece", F.spark_partition_id())
    )
    local_window = Window.partitionBy("_piece", *group_by).orderBy(*order_by)
    global_window = Window.partitionBy(*group_by).orderBy("_piece")
    join_key = F.struct("_piece", *group_by).alias("_place")
    sort_key = F.struct(*order_by)

    global_cols = (
        measure.over(F.col(name), global_window).alias(f"_far_{name}")
        for name, measure in measures.items()
    )
    # Keep only groups that cross a partition boundary, leaving at most two rows per partition.
    boundary_results = (
        partitioned_rows.groupBy("_piece", *group_by)
        .agg(
            *(
                measure.summary(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            join_key,
            F.count("*").over(Window.partitionBy(*group_by)).alias("_n_pieces"),
            *global_cols,
        )
        .filter("_n_pieces > 1")
    )
    local_cols = (
        measure.over(measure.value, local_window).alias(f"_near_{name}")
        for name, measure in measures.items()
    )
    result_cols = (
        measure.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
        for name, measure in measures.items()
    )
    joined = partitioned_rows.select("*", join_key, *local_cols).join(
        F.broadcast(boundary_results), "_place", "left"
    )
    return joined.select(*rows.columns, *result_cols)


def _build_offset_measure(
    value: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing row.
    return WindowMeasure(
        F.struct(as_column(value).alias("value")),
        lambda col, window: offset_fn(col).over(window),
        boundary_agg,
        lambda within, across: F.coalesce(within, across)["value"],
    )
