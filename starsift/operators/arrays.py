"""Moving between Arrow list columns and NumPy arrays inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MATRIX_ROWS_SCHEMA = "row int, cells array<double>"


class Cells(NamedTuple):
    """Some cells of a matrix, as three parallel arrays."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, which: np.ndarray) -> "Cells":
        """The cells that a mask or an array of indices selects."""
        return Cells(self.rows[which], self.columns[which], self.values[which])


def frequency_cells(tokens: pa.ListArray, vocabulary: list[str]) -> Cells:
    """A batch's non-zero relative frequencies, ordered by review (row) and then word (column)."""
    lengths = pc.list_value_length(tokens).to_numpy()
    words = pc.index_in(pc.list_flatten(tokens), pa.array(vocabulary, pa.string()))
    words = words.fill_null(-1).to_numpy()
    reviews = np.repeat(np.arange(len(lengths)), lengths)
    places, counts = np.unique(
        (reviews * len(vocabulary) + words)[words >= 0], return_counts=True
    )
    rows, columns = np.divmod(places, max(len(vocabulary), 1))
    return Cells(rows, columns, counts / lengths[rows])


def to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_matrix_rows(
    matrix: np.ndarray, rows: np.ndarray | None = None
) -> pa.RecordBatch:
    """A matrix as a batch of ``row, cells``, numbered from 0 unless ``rows`` says otherwise."""
    height, width = matrix.shape
    offsets = pa.array(np.arange(height + 1) * width, pa.int32())
    return pa.record_batch(
        {
            "row": pa.array(np.arange(height) if rows is None else rows, pa.int32()),
            "cells": pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel())),
        }
    )


def sum_matrices(parts: DataFrame) -> DataFrame:
    """Add up the matrices that tasks emitted as ``row, cells``. Rows are summed as they come."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch["row"].to_pylist(), to_matrix(batch["cells"])):
                totals[row] = totals.get(row, 0.0) + cells
        if totals:
            yield to_matrix_rows(
                np.stack(list(totals.values())), np.array(list(totals))
            )

    return parts.repartition("row").mapInArrow(add_up, MATRIX_ROWS_SCHEMA)
