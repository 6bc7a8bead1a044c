"""Array columns as matrices: conversion of Arrow batches and sums over all rows.

Sums such as cross products come back as one small matrix, whatever the number of
rows: every partition adds up its own batches, and Spark adds up the partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_of(arrays: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix, one row each."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def arrays_of(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(matrix, dtype=float).ravel()))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches that keep equal keys together; they come sorted by their key, the first column."""
    held = None
    for batch in batches:
        if batch.num_rows:
            held = pa.concat_batches([held, batch]) if held else batch
            keys = held.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held:
        yield held


def summed(rows: DataFrame, shape: tuple[int, ...], part: Callable[[pa.RecordBatch], np.ndarray],
           batched: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> np.ndarray:
    """The sum over all batches of ``part``, which makes an array of ``shape`` from a batch.

    ``batched`` may cut a task's batches anew first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batched(batches):
            if batch.num_rows:
                total += part(batch)
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["place", "part"])

    total = np.zeros(int(np.prod(shape)))
    for r in rows.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect():
        total[r["place"]] = r["part"]
    return total.reshape(shape)
