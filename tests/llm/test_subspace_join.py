import math

import numpy as np
import pytest

from paperlake.llm import queries, sql
from paperlake.llm.subspace_join import near_duplicate_vectors
from tests.comparison import values
from tests.llm.helpers import assert_matches_sql, make_df, brute_force_components

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def test_query_matches_sql(spark, export_dir):
    assert_matches_sql(
        queries.embedding_groups(spark, export_dir), sql.COSINE_COMPONENTS, export_dir
    )


@pytest.mark.parametrize(
    "dimension, min_cosine, cell_rows",
    [(64, 0.98, 4096), (19, 0.98, 60), (2, 0.9999, 20)],
)
def test_edges_and_components_match_brute_force_with_skewed_clusters(
    spark, dimension, min_cosine, cell_rows
):
    rng = np.random.default_rng(dimension)
    centers = rng.normal(size=(150, dimension))
    cluster_ids = np.r_[np.zeros(300, int), rng.integers(0, 150, 600)]
    vectors = centers[cluster_ids] + rng.normal(size=(900, dimension)) * math.sqrt(
        1 - min_cosine
    )
    vectors[-30:] = vectors[:30]
    labels = np.r_[np.zeros(300, int), rng.integers(0, 2, 600)]

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    components = brute_force_components(range(900), lambda a, b: adjacency[a, b])
    assert adjacency.sum() > 5000

    vectors_df = make_df(
        spark, list(zip(range(900), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result_df = near_duplicate_vectors(
        vectors_df, min_cosine, "label", cell_rows=cell_rows
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (i, adjacency[i].sum(), components[i], components[i] == i) for i in range(900)
    ]


def test_handles_edge_case_rows(spark):
    unit_vector = [1.0, 0.0, 0.0, 0.0]
    invalid_vectors = [[1.0, None, 0.0, 0.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]
    unmatched_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        *invalid_vectors,
        unit_vector[:3],
    ]
    rows = [
        (1, unit_vector, 0),
        (1, unit_vector, 0),
        (2, [49.0, 7.0, 7.0, 1.0], 0),
        (None, [1e300, -1e298, 0.0, 0.0], 0),
        (3, unit_vector, 1),
        (4, unit_vector, None),
        (5, unit_vector, None),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(unmatched_vectors, 6)),
    ]
    vectors_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 node", "2 kept", "3 id"
    )
    result_df = near_duplicate_vectors(vectors_df, within="label")
    matched = [(None, 2, 1, False), (1, 3, 1, True), (1, 3, 1, True), (2, 2, 1, False)]
    assert values(result_df, *RESULT_COLUMNS) == [
        *matched,
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 14)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_df(spark, [], SCHEMA)).count() == 0
