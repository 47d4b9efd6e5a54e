"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def select_without_pushdown(*columns: ColumnOrName) -> Column:
    """Select expensive columns, blocking predicate pushdown so filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions.
    It does not push filters through a generator, and this generator yields exactly one row.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_scalars(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row using a scalar subquery."""
    scalars = single_row_df.select(F.struct(*single_row_df.columns)).scalar()
    return df.select("*", F.inline(F.array(scalars)))
