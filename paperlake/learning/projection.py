"""Project paper embeddings to two dimensions with principal component analysis (PCA)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from paperlake.operators.matrices import sum_over_batches, normalize_rows


def project_papers(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return each paper's ``x`` and ``y`` along the top two principal components of the normalized vectors.

    The first pass computes the moments and the second projects the vectors. Only the moment matrix, of size
    O(dimension^2), is collected to the driver. Each component is signed so its largest-magnitude element is positive.
    """
    moments = sum_over_batches(
        vectors, _compute_moments, (dimension + 1, dimension + 1)
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors_ascending = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    components = eigenvectors_ascending[:, [-1, -2]]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])

    @arrow_udf("x double, y double")
    def project(batch: pa.Array) -> pa.Array:
        x, y = components.T @ (normalize_rows(batch) - mean).T
        return pa.StructArray.from_arrays([x, y], ["x", "y"])

    return vectors.select("id", project("vector").alias("at")).select(
        col("id").alias("paper_id"), "at.*"
    )


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """Compute the second moments, sums and count in one matrix product by appending a column of ones."""
    augmented = np.column_stack([points, np.ones(len(points))])
    return augmented.T @ augmented
