import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_date,
    format_string,
    isnull,
    lit,
    when,
)

from paperlake import schemas
from paperlake.enrichment.sql import PAPER_TAGS
from paperlake.learning import queries
from paperlake.learning.areas import (
    assign_clusters,
    summarize_clusters,
    load_clusters,
    save_clusters,
)
from paperlake.learning.categories import fit_category_model, predict_categories
from paperlake.learning.projection import project_papers
from paperlake.learning.propensity import (
    fit_propensity_model,
    is_held_out,
    predict_publication_probability,
)
from paperlake.learning.themes import (
    _infer,
    fit_topic_model,
    tokenize_papers,
    infer_topic_mixtures,
)
from paperlake.operators.kmeans import fit_clusters
from tests.brute_force import load_unit_vectors
from tests.comparison import assert_same_rows, run_sql, values
from tests.rows import generate_clustered_points, make_df, papers, make_vector_df

pytestmark = pytest.mark.usefixtures("spark")


def compute_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids], axis=1
    )


def total_sum_of_squares(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_clusters_converge_with_low_inertia(spark, export_dir):
    ids, points = load_unit_vectors(export_dir)
    actual = (
        queries.paper_clusters(spark, export_dir).toPandas().sort_values("paper_id")
    )
    assert list(actual.paper_id) == ids and set(actual.cluster_id) == set(range(20))
    labels = actual.cluster_id.to_numpy()
    distances = compute_distances(
        points, [points[labels == cluster].mean(axis=0) for cluster in range(20)]
    )
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(ids)), labels], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (actual.distance**2).sum() <= 0.7 * total_sum_of_squares(points)


def test_clusters_match_after_repartition_save_and_load(spark, tmp_path):
    vectors_df = make_vector_df(generate_clustered_points(600, 9))
    save_clusters(
        spark, fit_clusters(vectors_df.repartition(3), 5), str(tmp_path / "areas")
    )
    loaded_model = load_clusters(spark, str(tmp_path / "areas"))
    assert_same_rows(
        assign_clusters(vectors_df, loaded_model),
        assign_clusters(vectors_df, fit_clusters(vectors_df, 5)),
    )


def test_one_cluster_per_direction_when_k_exceeds_distinct_directions():
    points = np.vstack(
        [np.outer(np.arange(1, 2001), [0.1, 0.2, 0.3]), [[1, 0, 0], [0, 1, 0]]]
    )
    vectors_df = make_vector_df(points)
    sizes_df = (
        assign_clusters(vectors_df, fit_clusters(vectors_df, 4))
        .groupBy("cluster_id")
        .count()
    )
    assert values(sizes_df, "cluster_id") == [0, 1, 2] and values(
        sizes_df, "count"
    ) == [1, 1, 2000]


def test_cluster_summaries_are_consistent_with_centroids(spark, export_dir):
    ids, points = load_unit_vectors(export_dir)
    clusters = sorted(queries.cluster_topics(spark, export_dir).collect())
    assert [cluster.cluster_id for cluster in clusters] == list(range(20))
    distances = compute_distances(points, [cluster.centre for cluster in clusters])
    assert (distances.min(axis=1) ** 2).sum() <= 0.7 * total_sum_of_squares(points)
    tags = defaultdict(list)
    for row in run_sql(PAPER_TAGS, export_dir).to_pylist():
        tags[row["paper_id"]].append(row["keyword"])
    for cluster in clusters:
        members = np.flatnonzero(distances.argmin(axis=1) == cluster.cluster_id)
        counts = Counter(tag for member in members for tag in tags[ids[member]])
        assert cluster.paper_count == len(members)
        assert (
            cluster.typical_paper_id
            == ids[
                members[np.round(distances[members, cluster.cluster_id], 9).argmin()]
            ]
        )
        assert (
            cluster.top_keywords
            == sorted(counts, key=lambda tag: (-counts[tag], tag))[:5]
        )


def test_summary_includes_clusters_without_tags():
    vectors_df = make_vector_df(np.array([[2.0, 0.0], [1.0, 0.0], [0.0, 1.0]]))
    tags_df = make_df(
        schemas.build_schema(paper_id=schemas.STRING, tags=schemas.STRING_ARRAY),
        [{"paper_id": "p00001", "tags": ["k"]}],
    )
    summary_df = summarize_clusters(vectors_df, tags_df, fit_clusters(vectors_df, 20))
    assert values(
        summary_df, "centre", "paper_count", "typical_paper_id", "top_keywords"
    ) == [
        ([0.0, 1.0], 1, "p00002", []),
        ([1.0, 0.0], 2, "p00000", ["k"]),
    ]


def test_projection_handles_empty_input_single_vector_and_opposite_vectors():
    points = np.array([[0.0, 5.0, 0.0], [0.0, -1e-200, 0.0]])
    projections = [
        values(project_papers(make_vector_df(points[:count]), 3), "paper_id", "x", "y")
        for count in range(3)
    ]
    assert projections == [
        [],
        [("p00000", 0, 0)],
        [("p00000", 1, 0), ("p00001", -1, 0)],
    ]


def test_projection_matches_numpy_svd(spark, export_dir):
    ids, points = load_unit_vectors(export_dir)
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred, full_matrices=False).Vh[:2]
    ]
    actual = queries.embedding_map(spark, export_dir).toPandas().sort_values("paper_id")
    assert list(actual.paper_id) == ids
    np.testing.assert_allclose(
        actual[["x", "y"]], centred @ np.transpose(axes), atol=1e-9
    )


def test_category_classifier_meets_accuracy_threshold_on_unseen_papers(
    spark, export_dir
):
    predictions = queries.category_classifier(spark, export_dir).toPandas()
    unseen_sql = "SELECT paper_id FROM papers WHERE date_published >= '2025-01-01' OR primary_category IS NULL"
    assert sorted(predictions.paper_id) == sorted(
        run_sql(unseen_sql, export_dir)["paper_id"].to_pylist()
    )
    assert predictions.predicted_category.notna().all()
    labelled = predictions.dropna()
    assert np.mean(labelled.primary_category == labelled.predicted_category) >= 0.7


def test_saved_category_model_predicts_unseen_papers(tmp_path):
    train_df = papers(
        {"title": "image pixels"},
        {"title": "image"},
        {"abstract": "arm", "primary_category": "cs.RO"},
    )
    fit_category_model(train_df).save(str(tmp_path / "model"))
    test_df = papers(
        {"paper_id": "a", "title": "An ARM"},
        {"paper_id": "b", "primary_category": None},
    )
    predictions_df = predict_categories(
        test_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert values(predictions_df, "paper_id", "predicted_category") == [
        ("a", "cs.RO"),
        ("b", "cs.CV"),
    ]
    assert values(
        predict_categories(test_df, fit_category_model(papers())), "predicted_category"
    ) == [None, None]


def test_held_out_probabilities_meet_auc_and_calibration_thresholds(spark, export_dir):
    predictions = queries.publication_propensity(spark, export_dir).toPandas()
    labels_sql = """SELECT paper_id, doi IS NOT NULL OR journal_ref IS NOT NULL AS is_published,
        md5(paper_id)[1] IN ('0', '1', '2') AS held_out FROM papers"""
    assert_same_rows(
        predictions.drop(columns="probability").to_dict("records"),
        run_sql(labels_sql, export_dir).to_pylist(),
    )
    assert predictions.probability.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    pos_scores, neg_scores = (
        held_out.probability[held_out.is_published == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(np.sign(pos_scores[:, None] - neg_scores) + 1) / 2 >= 0.7
    assert abs(held_out.probability.mean() - held_out.is_published.mean()) <= 0.05


def test_held_out_labels_do_not_leak_into_training():
    papers_df = papers(
        *(
            {
                "paper_id": str(n),
                "version": n % 4 or None,
                "doi": "" if n % 4 > 1 else None,
            }
            for n in range(60)
        )
    )
    flipped_df = papers_df.withColumn("doi", when(is_held_out() == isnull("doi"), ""))
    baseline_df, actual_df = (
        predict_publication_probability(papers_df, fit_propensity_model(train_df))
        for train_df in (papers_df, flipped_df)
    )
    assert_same_rows(baseline_df, actual_df)


@pytest.mark.parametrize("doi", [None, ""])
def test_single_class_training_data_yields_probability_zero_or_one(doi):
    papers_df = papers(*({"paper_id": str(n), "doi": doi} for n in range(9)))
    predictions_df = predict_publication_probability(
        papers_df, fit_propensity_model(papers_df)
    )
    assert set(values(predictions_df, "probability")) == {float(doi is not None)}


def test_topics_separate_papers_with_disjoint_vocabularies():
    rng = np.random.default_rng(5)
    texts = [
        " ".join(f"field{n % 5}word{word}" for word in rng.integers(12, size=30))
        for n in range(200)
    ]
    rows = [
        {"paper_id": f"{n:03d}", "title": "The", "abstract": text}
        for n, text in enumerate(texts)
    ]
    documents_df = tokenize_papers(papers(*rows, {"paper_id": "wordless"}))
    *nonempty_docs, empty_doc = sorted(
        infer_topic_mixtures(documents_df, fit_topic_model(documents_df, 10)).collect()
    )
    assert all(
        sum(row.topic_mixture) == pytest.approx(1)
        for row in [*nonempty_docs, empty_doc]
    )
    assert empty_doc.topic_id is None
    assert (
        np.mean(
            [
                row.topic_words[0].startswith(f"field{n % 5}")
                for n, row in enumerate(nonempty_docs)
            ]
        )
        >= 0.8
    )


def test_topic_model_trains_on_all_papers_and_shared_words(spark):
    pair_title = concat_ws(
        " ",
        *(
            format_string(f"{letter}%d", (col("id") / 2).cast("int"))
            for letter in "abcd"
        ),
    )
    papers_df = spark.range(13_000).select(
        col("id").alias("paper_id"), pair_title.alias("title")
    )
    documents_df = tokenize_papers(
        papers_df.withColumns({"abstract": lit(""), "date_published": current_date()})
    )
    model = fit_topic_model(documents_df, 3)
    assert len(model.words) > 24_000
    assert (
        model.probabilities.max(axis=1) > 10 * model.probabilities.min(axis=0).max()
    ).all()
    assert infer_topic_mixtures(documents_df, model).where("topic_id IS NULL").isEmpty()


def test_nearest_embedding_neighbours_share_topics_above_random_baseline(
    spark, export_dir
):
    ids, points = load_unit_vectors(export_dir)
    topic_by_paper = dict(
        values(queries.abstract_topics(spark, export_dir), "paper_id", "topic_id")
    )
    topics = np.array([topic_by_paper.get(paper_id) for paper_id in ids])
    nearest = np.argsort(-points[:1000] @ points.T, axis=1)[:, 1]
    random_baseline = sum(
        (count / len(topics)) ** 2 for count in Counter(topics).values()
    )
    assert np.mean(topics[: len(nearest)] == topics[nearest]) >= 5 * random_baseline


def test_topic_inference_matches_reference_without_allocating_per_token_matrix():
    rng = np.random.default_rng(2)
    term_ids = np.arange(0, 60, 2)
    probabilities = rng.dirichlet(np.ones(len(term_ids)), 20).T
    documents = [rng.integers(60, size=size) for size in (8, 8, 30, 50_000)]
    batch = pa.array([*documents, [], [1]], pa.list_(pa.int64()))
    tracemalloc.start()
    mixtures, counts = _infer(batch, term_ids, probabilities)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    expected_counts = np.zeros_like(probabilities)
    for tokens, mixture in zip(documents, mixtures):
        term_indices = tokens[tokens % 2 == 0] // 2
        weights = np.ones(20)
        for _ in range(10):
            responsibilities = (
                probabilities[term_indices]
                * weights
                / (probabilities[term_indices] @ weights)[:, None]
            )
            totals = responsibilities.sum(axis=0) + 1 / 20
            weights = totals**2 / (totals + 0.5)
        np.add.at(expected_counts, term_indices, responsibilities)
        np.testing.assert_allclose(mixture, totals / totals.sum(), rtol=1e-9)
    np.testing.assert_allclose(counts, expected_counts, rtol=1e-9)
    assert not mixtures[len(documents) :].any()
    assert peak_bytes < responsibilities.nbytes
