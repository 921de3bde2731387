"""Queries that fit models on an export, save them to the shared scratch directory and apply them."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paperlake.enrichment.queries import read_stored_vectors
from paperlake.enrichment.stored import get_paper_tags
from paperlake.learning.areas import (
    NUM_CLUSTERS,
    assign_clusters,
    summarize_clusters,
    save_clusters,
)
from paperlake.learning.categories import fit_category_model, predict_categories
from paperlake.learning.projection import project_papers
from paperlake.learning.propensity import (
    fit_propensity_model,
    predict_publication_probability,
)
from paperlake.learning.themes import (
    TopicModel,
    fit_topic_model,
    tokenize_papers,
    infer_topic_mixtures,
)
from paperlake.operators.kmeans import fit_clusters
from paperlake.runtime import cut_lineage, new_scratch_path
from paperlake.sources.exports import STORED_DIMENSION, Export


def paper_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each paper with an embedding to one of 20 research-area clusters."""
    vectors = cut_lineage(read_stored_vectors(Export(spark, sf_dir)))
    clustering = fit_clusters(vectors, NUM_CLUSTERS)
    save_clusters(spark, clustering, new_scratch_path(spark, "research-areas"))
    return assign_clusters(vectors, clustering)


def cluster_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's size, representative paper and most frequent keywords."""
    export = Export(spark, sf_dir)
    vectors = cut_lineage(read_stored_vectors(export))
    return summarize_clusters(
        vectors,
        get_paper_tags(export.table("paper_keywords")),
        fit_clusters(vectors, NUM_CLUSTERS),
    )


def embedding_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 2D PCA coordinates for each paper with an embedding."""
    return project_papers(
        cut_lineage(read_stored_vectors(Export(spark, sf_dir))), STORED_DIMENSION
    )


def category_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories for uncategorised papers and those published since 2025, training on the rest."""
    papers = Export(spark, sf_dir).table_on_all_cores("papers")
    is_training = (col("date_published") < date(2025, 1, 1)) & col(
        "primary_category"
    ).isNotNull()
    model = fit_category_model(papers.filter(is_training))
    _save(spark, model, "category-model")
    return predict_categories(papers.filter(~is_training), model)


def publication_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each paper's probability of having a journal record."""
    papers = Export(spark, sf_dir).table("papers")
    model = fit_propensity_model(papers)
    _save(spark, model, "propensity-model")
    return predict_publication_probability(papers, model)


def abstract_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 20-topic model on titles and abstracts and return each paper's topic mixture."""
    documents = tokenize_papers(Export(spark, sf_dir).table_on_all_cores("papers"))
    model = fit_topic_model(documents)
    _save(spark, model, "topic-model")
    return infer_topic_mixtures(documents, model)


def _save(
    spark: SparkSession, model: PipelineModel | TopicModel | None, name: str
) -> None:
    if model is not None:
        model.save(new_scratch_path(spark, name))
