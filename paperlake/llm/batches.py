"""Helpers for running text UDFs on size-bounded Arrow batches and for indexing ragged arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from paperlake.functions.text import empty_if_null
from paperlake.runtime import ship_package

SLICE_BYTES = 1 << 20


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can always decode the text."""
    return make_valid_utf8(empty_if_null(text))


def apply_text_udf(
    df: DataFrame,
    text_column: str,
    output_column: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the sanitized text and store the result in ``output_column``. No other column leaves the JVM.

    ``func`` receives whole texts in slices of about ``slice_bytes``, which bounds its memory use.
    """
    ship_package(df.sparkSession)

    @arrow_udf(from_arrow_type(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield func(texts[batch_slice])

    return df.withColumn(output_column, apply(sanitize_utf8(text_column)))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index of each value, and the values themselves."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
