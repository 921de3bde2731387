"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point error."""

import math
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from paperlake.sources.exports import TABLE_SCHEMAS


def run_sql(query: str, export_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{export_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, export_dir: str) -> None:
    expected = run_sql(query, export_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(collect_rows(data), key=_sort_key) for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts with {list(expected_row.values())[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_rows(data: DataFrame | list[dict]) -> list[dict]:
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else data


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted(
        (row[0] if len(columns) == 1 else row for row in rows), key=_nulls_first_key
    )


def _nulls_first_key(value) -> tuple:
    if isinstance(value, tuple | list):
        return (True, [_nulls_first_key(item) for item in value])
    return (value is not None, value)


def _values_match(actual, wanted) -> bool:
    if actual == wanted:
        return True
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return (
            math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-13)
            or math.isnan(actual)
            and math.isnan(wanted)
        )
    return False


def _sort_key(row: dict) -> tuple:
    """Sort by non-float columns first, so that rounding error only affects the order of otherwise equal rows."""
    exact_keys, float_keys = [], []
    for _, value in sorted(row.items()):
        if (
            isinstance(value, float)
            or isinstance(value, list)
            and value
            and isinstance(value[0], float)
        ):
            float_keys.append((np.round(np.array(value, float), 6) + 0.0).tobytes())
        else:
            exact_keys.append(
                repr(value.timestamp() if isinstance(value, datetime) else value)
            )
    return exact_keys, float_keys
