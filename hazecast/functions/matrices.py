"""Helpers for applying NumPy functions to Arrow batches of numeric columns."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns into a float64 matrix. Equal-length lists expand to one column per element."""
    blocks = [
        (
            column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for column in columns
    ]
    return np.column_stack(blocks).astype(np.float64, copy=False)


def apply_scalar_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply ``func`` to each batch's matrix of ``columns``, returning one double per row."""

    def compute_scalars(*batch: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(batch)), pa.float64())

    return arrow_udf(compute_scalars, DoubleType())(*columns)


def apply_vector_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply a matrix-to-matrix ``func`` to each batch, returning one array of doubles per row."""

    def compute_vectors(*batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return arrow_udf(compute_vectors, ArrayType(DoubleType()))(*columns)
