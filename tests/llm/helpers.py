"""Helpers for testing with small synthetic corpora."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from paperlake.runtime import create_local_dataframe
from tests.comparison import assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

_SYLLABLES = "ba be bo da de do fa fe ga ge ka ke la le ma me na ne pa pe ra re sa se ta te va ve za ze".split()


def make_df(spark, rows, schema="doc_id long, text string"):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def generate_text(rng: random.Random, word_count: int) -> str:
    def generate_word(index):
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + "." * (
            index % 9 == 8
        )

    return " ".join(map(generate_word, range(word_count)))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def brute_force_components(ids, has_edge):
    """Map each ID to the minimum ID in its connected component, using pairwise comparisons."""
    component_by_id, unvisited = {}, set(ids)
    for root in sorted(ids):
        stack = [root] if root in unvisited else []
        unvisited.discard(root)
        while stack:
            node = stack.pop()
            component_by_id[node] = root
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            stack += neighbours
    return component_by_id


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
