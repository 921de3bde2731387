"""Builders for small test inputs. All names, titles and addresses in this module are synthetic."""

import json
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paperlake import schemas
from paperlake.operators.derive import with_derived_columns
from paperlake.runtime import create_local_dataframe


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(schema: StructType, rows: list[dict], **defaults) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns from ``defaults`` or with null."""
    assert all(row.keys() <= set(schema.names) for row in rows)
    records = [
        tuple({**defaults, **row}.get(name) for name in schema.names) for row in rows
    ]
    return create_local_dataframe(SparkSession.active(), records, schema)


def make_text_df(*values: str | None) -> DataFrame:
    return make_df(
        schemas.build_schema(text=schemas.STRING), [{"text": value} for value in values]
    )


def papers(*rows: dict) -> DataFrame:
    defaults = {
        "primary_category": "cs.CV",
        "version": 1,
        "date_published": date(2022, 1, 10),
    }
    return with_derived_columns(make_df(schemas.BASE_PAPER, list(rows), **defaults))


def make_lake_records_df(*rows: dict) -> DataFrame:
    defaults = {
        "lake_category": "cs.CV",
        "yyyymm": 202201,
        "primary_category": "cs.CV",
        "version": 1,
    }
    timestamps = {"published": "2022-01-10T08:00:00+00:00", "updated": "2022-01-10"}
    return make_df(
        schemas.PARTITIONED_LAKE_RECORD, list(rows), **defaults, **timestamps
    )


def make_feed_result(
    short_id: str, published: str, fetched: str | None = None, **fields
) -> dict:
    return {
        "entry_id": f"http://preprints.example/abs/{short_id}",
        "primary_category": "cs.CV",
        "categories": ["cs.CV"],
        "published": parse_utc(published),
        "updated": parse_utc(published),
        "fetched_at": parse_utc(fetched or published),
        **fields,
    }


def results(*rows: dict) -> DataFrame:
    return make_df(schemas.FEED_RESULT, list(rows))


def taxonomy() -> DataFrame:
    category_names = {"cs.CV": "Vision", "cs.RO": "Robotics"}
    rows = [
        {"category_id": category, "category_name": name}
        for category, name in category_names.items()
    ]
    return make_df(schemas.TAXONOMY, rows, category_group="cs")


def make_snapshot_line(
    paper_id: str | None, created: str = "Mon, 10 Jan 2022 08:00:00 GMT", **fields
) -> str:
    versions = [{"version": "v1", "created": created}]
    return json.dumps(
        {"id": paper_id, "categories": "cs.CV", "versions": versions, **fields},
        ensure_ascii=False,
    )


def make_vector_df(matrix: np.ndarray, prefix: str = "p") -> DataFrame:
    """Build a DataFrame with one vector per matrix row and IDs that increase with the row index."""
    rows = [
        {"id": f"{prefix}{i:05d}", "vector": list(row)} for i, row in enumerate(matrix)
    ]
    return make_df(schemas.build_schema(id=schemas.STRING, vector=schemas.VECTOR), rows)


def generate_clustered_points(
    num_points: int, num_clusters: int, dimension: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(num_clusters, dimension))
    return centers[rng.integers(num_clusters, size=num_points)] + 0.3 * rng.normal(
        size=(num_points, dimension)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Stop(Exception):
    """Raised to simulate an application crash."""


def stop(*args, **kwargs):
    raise Stop
