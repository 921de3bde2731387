"""Generate a test copy of an export with about 10% of its optional values replaced by synthetic edge cases."""

import json
import math
import random
from contextlib import suppress
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from paperlake import schemas
from paperlake.sources.exports import STORED_DIMENSION, TABLE_SCHEMAS

_ONES = [1.0] * STORED_DIMENSION
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "a\r\nb",
    "\U0001f600 \uffff",
    "İ survey",
    "NA",
    "\u2028 pad\x1f",
    "github.com.example/A/b.",
    "%s",
]
_EDGE_CASES_BY_TYPE = {
    schemas.STRING: _EDGE_CASE_STRINGS,
    schemas.STRING_ARRAY: [
        [],
        [None],
        ["", None, "cs.CV", "cs.CV"],
        ["cs.RO", " cs.CV"],
        ["\U0001f600", "\uffff"],
    ],
    schemas.VECTOR: [
        [],
        _ONES,
        [0.0] * STORED_DIMENSION,
        [None, *_ONES[1:]],
        [-math.inf, *_ONES[1:]],
        [*_ONES, 1.0],
    ],
    schemas.LONG: [0, -1, 2**40],
    schemas.DOUBLE: [math.nan, math.inf, 0.0],
    schemas.DATE: [date(1969, 12, 31), date(2030, 1, 1)],
}
_JSON_VALUES = [
    *_EDGE_CASE_STRINGS,
    None,
    1,
    True,
    [],
    {},
    [[]],
    [None],
    [[1]],
    [{"created": "30 Feb 2022 01:00:00 GMT"}],
]

# Columns that are always populated in an export. These are never corrupted.
_REQUIRED_COLUMNS = {
    "feed_pages": ("page_id", "fetched_at", "body"),
    "feed_results": ("entry_id", "published", "updated", "fetched_at"),
    "lake_records": ("file_path",),
    "papers": ("paper_id", "date_published"),
    "paper_embeddings": ("paper_id", "model_version", "embedded_at"),
    "paper_keywords": ("paper_id", "keyword", "extracted_at"),
    "category_taxonomy": ("category_id",),
    "keyword_titles": ("task_id",),
    "search_requests": ("query_id",),
}
_TABLES_WITH_CONFLICTING_ROWS = ("feed_results", "lake_records")


def write_edge_case_export(source_dir: str, target_dir: str) -> str:
    rng = random.Random(1)
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name == "snapshot_lines":
            rows = [
                {**row, "line": _corrupt_line(row["line"], rng)}
                for row in table.to_pylist()
            ]
        elif table_name in _TABLES_WITH_CONFLICTING_ROWS:
            rows = [_corrupt_row(table_name, row, rng) for row in table.to_pylist() * 3]
        else:
            # Seed from the required columns so that duplicate rows stay identical.
            rows = [
                _corrupt_row(
                    table_name,
                    row,
                    random.Random(
                        str([row[column] for column in _REQUIRED_COLUMNS[table_name]])
                    ),
                )
                for row in table.to_pylist()
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
    return target_dir


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> dict:
    optional_fields = [
        field
        for field in TABLE_SCHEMAS[table_name]
        if field.name not in _REQUIRED_COLUMNS[table_name]
    ]
    sampled_fields = [field for field in optional_fields if rng.random() < 0.1]
    return row | {
        field.name: rng.choice([None, *_EDGE_CASES_BY_TYPE.get(field.dataType, [])])
        for field in sampled_fields
    }


def _corrupt_line(line: str, rng: random.Random) -> str:
    with suppress(ValueError, TypeError):
        entry = json.loads(line)
        return json.dumps(
            entry
            | {key: rng.choice(_JSON_VALUES) for key in entry if rng.random() < 0.05}
        )
    return line
