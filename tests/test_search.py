from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    lit,
    spark_partition_id,
    substring,
)

from paperlake import schemas
from paperlake.operators.similarity import Matching, VectorSet, find_matches
from paperlake.search import cells, hybrid, index, neighbours, queries
from paperlake.search.answers import build_cited_context, build_extractive_answers
from paperlake.search.exact import (
    get_request_vectors,
    search_vectors,
    search_with_filters,
)
from paperlake.search.index import VectorIndex
from paperlake.search.neighbours import find_nearest_neighbours
from paperlake.search.sql import VECTOR_SEARCH_HITS
from paperlake.sources.exports import STORED_DIMENSION, TABLE_SCHEMAS, Export
from tests.brute_force import load_unit_vectors
from tests.comparison import run_sql, values
from tests.rows import (
    Stop,
    parse_utc,
    generate_clustered_points,
    make_df,
    papers,
    stop,
    l2_normalize,
    make_vector_df,
)

pytestmark = pytest.mark.usefixtures("spark")

MATCH_COLUMNS = ("query", "rank", "candidate", "similarity")
HIT_SCHEMA = schemas.build_schema(
    query_id=schemas.LONG,
    hit_rank=schemas.INT,
    paper_id=schemas.STRING,
    title=schemas.STRING,
    abstract=schemas.STRING,
)


def make_requests_df(*rows):
    rows_with_ids = [
        {"query_id": query_id, **row} for query_id, row in enumerate(rows, 1)
    ]
    return make_df(
        TABLE_SCHEMAS["search_requests"], rows_with_ids, embedding=[1.0, 0.0]
    )


def make_embeddings_and_papers():
    embeddings = [
        {
            "paper_id": "a",
            "embedding": [0.0, 1.0],
            "embedded_at": parse_utc("2025-01-01"),
        },
        {"paper_id": "a", "embedding": [3.0, 0.0]},
        {
            "paper_id": "a",
            "embedding": [0.0, 0.0],
            "embedded_at": parse_utc("2027-01-01"),
        },
        {"paper_id": "unknown", "embedding": [2.0, 1.0]},
        {"paper_id": "b", "embedding": [1.0, 1.0]},
        {"paper_id": "c", "embedding": [-1.0, 0.0]},
    ]
    papers_df = papers(
        {"paper_id": "a", "authors": ["Ada", None, "Bo"]},
        {
            "paper_id": "b",
            "all_categories": [None, "cs.RO"],
            "date_published": date(2020, 5, 1),
        },
        {
            "paper_id": "c",
            "all_categories": ["cs.RO", "cs.CV"],
            "date_published": date(2020, 4, 30),
        },
    )
    return (
        make_df(
            schemas.PAPER_EMBEDDING, embeddings, embedded_at=parse_utc("2026-01-01")
        ),
        papers_df,
    )


def test_hit_without_matching_paper_leaves_rank_gap():
    requests = make_requests_df({}, {"embedding": [0.0, 0.0]}, {"embedding": None})
    hits = search_vectors(requests, *make_embeddings_and_papers(), 2, count=3).select(
        "hit_rank", "paper_id", "authors", "similarity"
    )
    assert hits.collect() == [(1, "a", "Ada, Bo", 1.0), (3, "b", None, 0.7071)]


def test_filters_apply_before_ranking():
    requests = make_requests_df(
        {"category_id": "cs.RO"},
        {"from_date": date(2020, 5, 1)},
        {"category_id": "cs.ro"},
    )
    assert values(
        search_with_filters(requests, *make_embeddings_and_papers(), 2),
        "query_id",
        "hit_rank",
        "paper_id",
    ) == [
        (1, 1, "b"),
        (1, 2, "c"),
        (2, 1, "a"),
        (2, 2, "b"),
    ]


def test_context_always_keeps_first_passage_and_stops_at_length_limit():
    lengths = {(1, 2): 100, (1, 3): 1, (2, 1): 4, (2, 2): 6, (2, 3): 30, (2, 4): 0}
    rows = [
        dict(query_id=q, hit_rank=r, paper_id=str(r), abstract="😀" * n or None)
        for (q, r), n in lengths.items()
    ]
    assert values(
        build_cited_context(make_df(HIT_SCHEMA, rows), max_length=20),
        "paper_ids",
        "context",
    ) == [
        (["1", "2"], f"[1] \n{'😀' * 4}\n\n[2] \n{'😀' * 6}"),
        (["2"], f"[2] \n{'😀' * 100}"),
    ]


def test_answer_quotes_most_relevant_sentence_per_hit_without_duplicates():
    abstracts = {
        "a": "We start here. Robots\ngrasp cups. Done.",
        "copy": "Robots grasp cups.",
        "b": "Robots walk.",
    }
    rows = [
        {"paper_id": paper_id, "abstract": text} for paper_id, text in abstracts.items()
    ]
    rows += [{"paper_id": "c", "title": "Only a title"}, {"paper_id": "empty"}]
    hits = make_df(
        HIT_SCHEMA,
        [{**row, "hit_rank": rank} for rank, row in enumerate(rows, 1)],
        query_id=1,
    )
    answer = build_extractive_answers(
        make_requests_df({"query_text": "How do robots grasp?"}), hits, sentence_count=9
    ).first()
    assert answer.answer == "Robots grasp cups. [a] Robots walk. [b] Only a title [c]"


def test_every_request_with_hits_gets_grounded_answer(spark, export_dir):
    sources = defaultdict(dict)
    for hit in run_sql(VECTOR_SEARCH_HITS, export_dir).to_pylist():
        sources[hit["query_id"]][
            hit["paper_id"]
        ] = f"{hit['title']} {hit['abstract']}".split()
    answers = queries.rag_answers(spark, export_dir).collect()
    assert len(answers) == Export(spark, export_dir).table("search_requests").count()
    assert sorted(row.query_id for row in answers if row.answer) == sorted(sources)
    for row in answers:
        remaining_text = row.answer
        for paper_id in row.paper_ids:
            quote, _, remaining_text = remaining_text.partition(f" [{paper_id}]")
            assert " ".join(quote.split()) in " ".join(sources[row.query_id][paper_id])
        assert not remaining_text


def compute_recall(
    hits: list[tuple], query_ids: list, ids: list[str], scores: np.ndarray
) -> float:
    """Validate (query, rank, id, similarity) hits and return recall@10, counting ties at the cutoff as correct."""
    k = min(10, int(np.isfinite(scores).sum(axis=1).min()))
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    index_by_id = {paper_id: i for i, paper_id in enumerate(ids)}
    hit_indices = np.array([index_by_id[hit[2]] for hit in hits]).reshape(-1, k)
    true_scores = np.take_along_axis(scores, hit_indices, axis=1)
    np.testing.assert_allclose(
        [hit[3] for hit in hits], true_scores.ravel(), atol=1e-12
    )
    for row_indices, row_scores in zip(hit_indices, np.round(true_scores, 9)):
        sort_keys = list(zip(-row_scores, row_indices))
        assert sort_keys == sorted(set(sort_keys))
    return np.mean(true_scores >= np.sort(scores, axis=1)[:, [-k]] - 1e-9)


def make_embeddings_df(vectors_df, embedded_at: str):
    return vectors_df.toDF("paper_id", "embedding").withColumn(
        "embedded_at", lit(parse_utc(embedded_at))
    )


def pairwise_scores_excluding_self(points: np.ndarray) -> np.ndarray:
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    return scores


@pytest.mark.parametrize(
    "query",
    [queries.ann_search, queries.ann_index_update, queries.ann_index_compact],
    ids=lambda query: query.__name__,
)
def test_ann_search_meets_recall_target(spark, export_dir, query):
    ids, points = load_unit_vectors(export_dir)
    request_vectors_df = get_request_vectors(
        Export(spark, export_dir).table("search_requests"), STORED_DIMENSION
    )
    query_ids, query_vectors = zip(*values(request_vectors_df, "id", "vector"))
    hits_df = query(spark, export_dir)
    assert query is queries.ann_search or hits_df.first().indexed_papers == len(ids)
    hits = values(hits_df, "query_id", "hit_rank", "paper_id", "similarity")
    assert (
        compute_recall(
            hits, query_ids, ids, l2_normalize(np.array(query_vectors)) @ points.T
        )
        >= 0.95
    )


def test_related_papers_meet_recall_target(spark, export_dir):
    ids, points = load_unit_vectors(export_dir)
    related = queries.related_papers(spark, export_dir)
    assert (
        compute_recall(
            values(related, *related.columns),
            ids,
            ids,
            pairwise_scores_excluding_self(points),
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "shape", ["a third are copies", "no structure", "three vectors"]
)
def test_index_handles_edge_case_vector_distributions(spark, tmp_path, shape):
    points = np.random.default_rng(1).normal(
        size=(3 if shape == "three vectors" else 900, 32)
    )
    if shape == "a third are copies":
        points = generate_clustered_points(900, 12)
        points[::3] = points[0] * np.arange(1, 301)[:, None]
    df = make_vector_df(points)
    ids = values(df, "id")
    assert (
        compute_recall(
            values(find_nearest_neighbours(df), *MATCH_COLUMNS),
            ids,
            ids,
            pairwise_scores_excluding_self(l2_normalize(points)),
        )
        >= 0.95
    )

    VectorIndex(spark, str(tmp_path)).update(
        make_embeddings_df(df, "2025-01-01"), points.shape[1]
    )
    reopened = VectorIndex(spark, str(tmp_path))
    assert (
        compute_recall(
            values(reopened.search(df), *MATCH_COLUMNS),
            ids,
            ids,
            l2_normalize(points) @ l2_normalize(points).T,
        )
        >= 0.95
    )
    assert values(reopened.search(df.limit(1), count=1000), "candidate") == ids


def test_index_update_upserts_vectors_and_preserves_existing_files(
    spark, tmp_path, monkeypatch
):
    vector_index = VectorIndex(spark, str(tmp_path))
    points = generate_clustered_points(700, 12)
    initial_points = np.r_[-points[:100], points[100:600]]
    assert vector_index.search(make_vector_df(points[:1])).isEmpty()
    assert (
        vector_index.update(
            make_embeddings_df(make_vector_df(initial_points), "2024-01-01"),
            16,
            cell_size=6,
        )
        == 600
    )
    initial_paths = set(tmp_path.rglob("*"))

    changes = make_embeddings_df(
        make_vector_df(points).filter("id < 'p00100' OR id >= 'p00600'"), "2025-01-01"
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(index._Segment, "complete", stop)
        vector_index.update(changes, 16)
    assert [vector_index.update(changes, 16) for _ in range(2)] == [
        200,
        0,
    ] and initial_paths < set(tmp_path.rglob("*"))

    ids = values(make_vector_df(points), "id")
    query_vectors = np.r_[initial_points[:50], points[::10]]
    assert values(vector_index.entries(), "paper_id") == ids
    hits = values(vector_index.search(make_vector_df(query_vectors)), *MATCH_COLUMNS)
    assert (
        compute_recall(
            hits,
            ids[: len(query_vectors)],
            ids,
            l2_normalize(query_vectors) @ l2_normalize(points).T,
        )
        >= 0.9
    )


def test_compaction_keeps_all_papers_and_drops_unreferenced_vectors(spark, tmp_path):
    old_index = VectorIndex(spark, str(tmp_path / "old"))
    path = str(tmp_path / "new")
    points = generate_clustered_points(20, 4)
    assert old_index.compacted(path).entries().isEmpty()
    old_index.update(make_embeddings_df(make_vector_df(points), "2024-01-01"), 16)
    old_index.update(make_embeddings_df(make_vector_df(points[15:]), "2025-01-01"), 16)

    new_index = old_index.compacted(path)
    [segment] = new_index._segments()
    entry_columns = ("paper_id", "direction", "embedded_at")
    assert values(new_index.entries(), *entry_columns) == values(
        old_index.entries(), *entry_columns
    )
    assert (
        segment.entries.read().count(),
        segment.tree.size,
        len(old_index._segments()),
    ) == (20, 15, 2)
    with pytest.raises(ValueError, match="already holds an index"):
        old_index.compacted(path)


def test_comparisons_per_vector_grow_slower_than_sqrt_n(monkeypatch):
    original_match_within_cells = cells.match_within_cells
    original_with_matches = cells.with_matches
    comparisons = []

    def spy_match_within_cells(queries_df, candidates_df, config):
        comparisons[-1] += (
            queries_df.select("cell").join(candidates_df.select("cell"), "cell").count()
        )
        return original_match_within_cells(queries_df, candidates_df, config)

    def spy_with_matches(df, key, vector, candidates, config):
        comparisons[-1] += df.count() * candidates.count
        return original_with_matches(df, key, vector, candidates, config)

    monkeypatch.setattr(cells, "with_matches", spy_with_matches)
    for module in (cells, neighbours):
        monkeypatch.setattr(module, "match_within_cells", spy_match_within_cells)
    for size in (1000, 16_000):
        comparisons.append(0)
        points = l2_normalize(generate_clustered_points(size, size // 50))
        hits_df = find_nearest_neighbours(make_vector_df(points), cell_size=16).filter(
            "query < 'p00300'"
        )
        ids = [f"p{i:05d}" for i in range(size)]
        scores = points[:300] @ points.T
        np.fill_diagonal(scores, -np.inf)
        assert (
            compute_recall(values(hits_df, *MATCH_COLUMNS), ids[:300], ids, scores)
            >= 0.95
        )
        comparisons[-1] /= size
    assert comparisons[1] < 2 * comparisons[0]


def test_checkpoints_do_not_duplicate_vectors_per_probed_cell(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    vector_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        vector_counts.append(
            checkpointed_df.count() * ("vector" in checkpointed_df.columns)
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert (
        find_nearest_neighbours(
            make_vector_df(generate_clustered_points(1500, 30)), cell_size=8
        ).count()
        == 15_000
    )
    assert max(vector_counts) <= 1500


def test_returns_k_neighbours_when_probed_cells_have_too_few_candidates():
    df = make_vector_df(generate_clustered_points(200, 4)).withColumn(
        "id", substring("id", 2, 5).cast("long")
    )
    hits = values(
        find_nearest_neighbours(df, count=60, recall=0.1, cell_size=6),
        "query",
        "rank",
        "candidate",
    )
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in range(200) for rank in range(1, 61)
    ]
    assert len(
        {(query, candidate) for query, _, candidate in hits if query != candidate}
    ) == len(hits)


def test_search_processes_large_vector_batches_in_chunks(spark):
    def enforce_memory_limit(query_batch, candidate_batch):
        if candidate_batch.nbytes > 16 << 20:
            raise MemoryError(f"{len(candidate_batch)} vectors at once")
        return np.ones((len(query_batch), len(candidate_batch)), bool)

    vector = array_append(array_repeat(lit(1.0), 767), col("id").cast("double")).alias(
        "vector"
    )
    candidates_df = spark.range(4000, numPartitions=1).select("id", vector)
    hits_df = find_matches(
        VectorSet(make_vector_df(np.eye(768)[[0, -1]])),
        candidates_df,
        Matching(2, admits=enforce_memory_limit),
    )
    assert [hit[2] for hit in values(hits_df, *MATCH_COLUMNS)] == [0, 1, 3999, 3998]


def test_bm25_partitions_scale_with_paper_count(spark, monkeypatch):
    monkeypatch.setattr(hybrid, "_GAINS_PER_TASK", 400, raising=False)
    num_papers = 800 * spark.sparkContext.defaultParallelism
    papers_df = spark.range(num_papers).selectExpr(
        "id AS paper_id", "'robot' AS title", "'zebra' AS abstract"
    )
    scores = hybrid.compute_bm25_scores(
        make_requests_df({"query_text": "robot"}, {"query_text": "zebra"}), papers_df
    )
    partition_sizes = np.bincount(
        values(scores.withColumn("task", spark_partition_id()), "task")
    )
    assert partition_sizes.sum() == 2 * num_papers and partition_sizes.max() < 600
