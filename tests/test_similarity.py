"""Test the broadcast and tiled matching strategies against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, posexplode

from paperlake.operators import similarity
from paperlake.operators.similarity import (
    Matching,
    VectorSet,
    find_matches,
    with_matches,
)
from tests.brute_force import top_k_indices
from tests.comparison import assert_same_rows, values
from tests.rows import l2_normalize, make_vector_df

_RNG = np.random.default_rng(3)
QUERIES = _RNG.choice([-1.0, 1.0, 2.0], size=(40, 4))
CANDIDATES = _RNG.choice([-1.0, 1.0, 2.0], size=(150, 4))
SCORES = l2_normalize(QUERIES) @ l2_normalize(CANDIDATES).T


@pytest.fixture(params=["broadcast", "tiled"], autouse=True)
def way(request, spark, monkeypatch):
    if request.param == "tiled":
        monkeypatch.setattr(similarity, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(similarity, "BLOCK_BYTES", 1500)
    return request.param


def expected_pair(query: int, candidate: int) -> dict:
    return {
        "query": f"q{query:05d}",
        "candidate": f"p{candidate:05d}",
        "similarity": SCORES[query, candidate],
    }


def expected_top_k_pairs(k: int) -> list[dict]:
    return [
        {**expected_pair(query, candidate), "rank": rank}
        for query, top_indices in enumerate(top_k_indices(SCORES, k))
        for rank, candidate in enumerate(top_indices, 1)
    ]


def test_top_k_handles_ties_and_extreme_magnitudes(way):
    scaled = CANDIDATES * _RNG.choice([1e-200, 1.0, 1e200], size=(len(CANDIDATES), 1))
    queries = VectorSet(make_vector_df(QUERIES, "q"))
    assert (queries.shared is None) == (way == "tiled")
    assert_same_rows(
        find_matches(queries, make_vector_df(scaled), Matching(5)),
        expected_top_k_pairs(5),
    )


def test_returns_all_pairs_at_or_above_threshold():
    actual = find_matches(
        VectorSet(make_vector_df(QUERIES, "q")),
        make_vector_df(CANDIDATES),
        Matching(threshold=0.5),
    )
    assert_same_rows(
        actual,
        [
            expected_pair(*indices)
            for indices in np.argwhere(np.round(SCORES, 9) >= 0.5)
        ],
    )


@pytest.mark.parametrize("count", [3, 200])
def test_with_matches_returns_ranked_matches_per_row(count):
    queries_df = make_vector_df(QUERIES, "q").withColumnRenamed("id", "query")
    matched_df = with_matches(
        queries_df,
        "query",
        col("vector"),
        VectorSet(make_vector_df(CANDIDATES)),
        Matching(count),
    )
    exploded_df = matched_df.select("query", posexplode("matches"))
    assert_same_rows(
        exploded_df.select("query", "col.*", (col("pos") + 1).alias("rank")),
        expected_top_k_pairs(count),
    )


def test_empty_queries_or_candidates_return_no_matches():
    empty_vectors = VectorSet(make_vector_df(np.empty((0, 4))))
    assert (
        find_matches(empty_vectors, make_vector_df(CANDIDATES), Matching(5)).count()
        == 0
    )
    matched_df = with_matches(
        make_vector_df(QUERIES[:2]), "id", col("vector"), empty_vectors, Matching(5)
    )
    assert values(matched_df, "matches") == [[], []]


def test_sparse_candidate_scores_match_brute_force():
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(3, 400))
    candidates = np.zeros((12, 400))
    for i, row in enumerate(candidates):
        row[rng.choice(400, i % 4, replace=False)] = rng.normal(size=i % 4)
    scores = (
        l2_normalize(queries)
        @ candidates.T
        / np.maximum(np.linalg.norm(candidates, axis=1), 1e-300)
    )
    matched_df = with_matches(
        make_vector_df(queries),
        "id",
        col("vector"),
        VectorSet(make_vector_df(candidates)),
        Matching(9),
    )
    for row, expected, top_indices in zip(
        sorted(matched_df.collect()), scores, top_k_indices(scores, 9), strict=True
    ):
        assert [match.candidate for match in row.matches] == [
            f"p{idx:05d}" for idx in top_indices
        ]
        np.testing.assert_allclose(
            [match.similarity for match in row.matches],
            expected[top_indices],
            atol=1e-12,
        )
