import math

import numpy as np
import pytest

from paperlake.llm import queries, sql
from paperlake.llm.kd_search import KdTree, top_inner_products
from tests.comparison import values
from tests.llm.helpers import assert_matches_sql, make_df

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_search(query_rows, corpus_rows, k):
    hits = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector) for vec_id, vector in corpus_rows if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def test_query_matches_sql(spark, export_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, export_dir),
        sql.TOP_INNER_PRODUCTS,
        export_dir,
    )


@pytest.mark.parametrize("dimension, largest", [(3, 2), (12, 200), (4, 10**9)])
def test_sharded_search_matches_brute_force_with_ties_and_duplicates(
    spark, dimension, largest
):
    points = np.random.default_rng(dimension).integers(
        -largest, largest + 1, (900, dimension)
    )
    points[::3] = points[0]
    corpus = list(enumerate(points.tolist()))
    query_df = make_df(spark, corpus[::7], INTEGER_VECTOR_SCHEMA)
    hits_df = top_inner_products(
        query_df,
        make_df(spark, corpus, INTEGER_VECTOR_SCHEMA),
        5,
        shard_rows=90,
        leaf_rows=4,
    )
    assert values(hits_df, *HIT_COLUMNS) == brute_force_search(corpus[::7], corpus, 5)


@pytest.mark.parametrize("spread", [1.0, 0.0])
def test_tree_scans_few_leaves_for_low_dimensional_and_duplicate_points(spread):
    rng = np.random.default_rng(0)
    points = np.rint(1000 * spread * rng.normal(size=(8000, 3))) + 1
    query_vectors = np.rint(50 * rng.normal(size=(40, 3)))
    tree = KdTree(points, 16)
    indices, _ = tree.search(query_vectors, 5, np.full(40, -np.inf), np.full(40, -1))
    assert (
        indices.tolist()
        == np.argsort(-(query_vectors @ points.T), kind="stable")[:, :5].tolist()
    )
    assert tree.scanned_leaves < 0.1 * 40 * tree.leaves


def test_lower_bound_above_all_scores_prunes_all_leaves():
    tree = KdTree(np.random.default_rng(0).random((500, 8)), 16)
    tree.search(np.ones((3, 8)), 5, np.full(3, 9.0), np.full(3, -1))
    assert tree.scanned_leaves == 0


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    valid = [("a", [1.0, 2.0]), ("b", [0.5]), ("c", []), ("d", [-1.0, 0.0, 7.0])]
    invalid = [
        ("e", None),
        ("f", [1.0, None]),
        ("g", [math.nan, 1.0]),
        ("h", [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_df(
        spark,
        [*valid, *invalid, ("a", [1.0, 2.0]), ("b", [0.25])],
        "vec_id string, embedding array<float>",
    )
    df = df.selectExpr("*", "1 score", "2 shard", "3 id")
    assert values(top_inner_products(df, df, 5), *HIT_COLUMNS) == brute_force_search(
        valid, valid, 5
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    df = make_df(spark, [(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = make_df(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        top_inner_products(df, empty_df, 5).count()
        == top_inner_products(empty_df, df, 5).count()
        == 0
    )
