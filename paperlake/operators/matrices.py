"""Process vector columns as NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.runtime import ship_package

# Compute matrix products in slices of about this many cells to bound memory and improve CPU cache locality.
_CELLS_PER_SLICE = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal dimension to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, np.asarray(matrix, float).ravel()
    )


def normalize_rows(
    vectors: pa.Array | pa.ChunkedArray, epsilon: float = 0.0
) -> np.ndarray:
    """Divide each vector by its L2 norm plus ``epsilon``. Zero vectors stay zero."""
    matrix = to_matrix(vectors)
    normalized = np.empty(matrix.shape, np.result_type(matrix, 1.0))
    for chunk in row_slices(*matrix.shape):
        max_abs = np.abs(matrix[chunk]).max(axis=1, keepdims=True, initial=0.0)
        max_abs[max_abs == 0] = 1.0
        scaled = np.divide(matrix[chunk], max_abs, out=normalized[chunk])
        norms = np.linalg.norm(scaled, axis=1, keepdims=True) + epsilon / max_abs
        np.divide(scaled, norms, out=scaled, where=norms > 0)
    return normalized


def row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Split the rows of a ``num_rows`` by ``num_cols`` matrix into slices of bounded size."""
    rows_per_slice = max(_CELLS_PER_SLICE // max(num_cols, 1), 1)
    return (
        slice(start, min(start + rows_per_slice, num_rows))
        for start in range(0, num_rows, rows_per_slice)
    )


def sum_over_batches(
    vectors: DataFrame,
    agg_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``agg_func`` to each L2-normalized batch of the ``vector`` column and sum the fixed-size results."""
    return sum_over_tasks(
        vectors.select("vector"),
        lambda batch: agg_func(normalize_rows(batch["vector"])),
        shape,
    )


def sum_over_tasks(
    df: DataFrame,
    agg_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``agg_func`` to each Arrow batch and sum the fixed-size results.

    Each task emits one partial sum and Spark aggregates them, so only the total is collected to the driver.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregates = (agg_func(batch) for batch in batches if len(batch))
        values = sum(aggregates, np.zeros(shape)).ravel()
        positions = np.flatnonzero(values)
        yield pa.record_batch({"position": positions, "value": values[positions]})

    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total
