"""Queries that compute the dashboard tiles and trend reports from an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paperlake.enrichment.stored import get_latest_vectors, get_paper_tags
from paperlake.enrichment.vocabulary import extract_vocabulary_terms
from paperlake.operators.models import paper_facts, staged_papers
from paperlake.reports import (
    authors,
    categories,
    cooccurrence,
    dashboard,
    history,
    topics,
    wording,
)
from paperlake.sources.exports import STORED_DIMENSION, Export


def category_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count papers per category from 15 March 2018 to 14 February 2026."""
    export = Export(spark, sf_dir)
    papers = dashboard.published_between(
        export.papers(), date(2018, 3, 15), date(2026, 2, 14)
    )
    return dashboard.category_shares(
        paper_facts(papers, export.table("category_taxonomy"))
    )


def publication_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count papers per category and year from 2015 to 2026."""
    export = Export(spark, sf_dir)
    papers = dashboard.published_in_years(export.papers())
    return dashboard.yearly_counts(
        paper_facts(papers, export.table("category_taxonomy"))
    )


def scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total papers, code adoption rate and published rate."""
    return dashboard.scorecards(staged_papers(Export(spark, sf_dir).papers()))


def code_adoption_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the code adoption rate per category and year."""
    export = Export(spark, sf_dir)
    return dashboard.code_adoption(
        paper_facts(export.papers(), export.table("category_taxonomy"))
    )


def subject_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute scorecards at every level of the dashboard's drill-down."""
    export = Export(spark, sf_dir)
    return dashboard.rollup_scorecards(
        paper_facts(export.papers(), export.table("category_taxonomy"))
    )


def snapshot_publication_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count papers per category and year directly from the raw snapshot."""
    export = Export(spark, sf_dir)
    return history.snapshot_trend(
        export.snapshot_entries(), export.table("category_taxonomy")
    )


def revision_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revision frequency and median time to first revision."""
    return history.revision_stats(Export(spark, sf_dir).snapshot_entries())


def category_monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly submissions and trailing 12-month growth per category."""
    return categories.monthly_growth(Export(spark, sf_dir).papers())


def cross_listing_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cross-listed papers for each pair of primary and secondary category."""
    return categories.cross_listings(Export(spark, sf_dir).papers())


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each category's embedding cohesion and year-over-year drift."""
    export = Export(spark, sf_dir)
    vectors = get_latest_vectors(
        export.table_on_all_cores("paper_embeddings"), STORED_DIMENSION
    )
    return categories.embedding_drift(export.papers(), vectors)


def topic_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-over-year growth per keyword."""
    export = Export(spark, sf_dir)
    return topics.keyword_growth(
        export.papers(), get_paper_tags(export.table("paper_keywords"))
    )


def topic_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scorecards and latest survey for each keyword."""
    export = Export(spark, sf_dir)
    return topics.scorecards(
        export.papers(), get_paper_tags(export.table("paper_keywords"))
    )


def category_top_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per category."""
    export = Export(spark, sf_dir)
    return topics.top_keywords(
        export.papers(), get_paper_tags(export.table("paper_keywords"))
    )


def topic_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual monthly paper counts per keyword for 2026."""
    export = Export(spark, sf_dir)
    return topics.forecast_keyword_counts(
        export.papers(), get_paper_tags(export.table("paper_keywords")), 2026
    )


def keyword_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute score quantiles per keyword, for choosing tagging thresholds."""
    return topics.score_quantiles(Export(spark, sf_dir).table("paper_keywords"))


def keyword_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-occurring keyword pairs with their Jaccard similarity."""
    return cooccurrence.keyword_overlaps(
        get_paper_tags(Export(spark, sf_dir).table("paper_keywords"))
    )


def keyword_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster keywords into families by co-occurrence."""
    return cooccurrence.cluster_keywords(
        get_paper_tags(Export(spark, sf_dir).table("paper_keywords"))
    )


def frequent_title_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent title bigrams, including out-of-vocabulary ones."""
    export = Export(spark, sf_dir)
    return wording.title_phrases(
        export.papers(), extract_vocabulary_terms(export.table("keyword_titles"))
    )


def tfidf_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each paper's top eight tokens by TF-IDF."""
    return wording.top_tfidf_terms(Export(spark, sf_dir).table("papers"))


def author_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each author name to its most frequent variant and count papers across all its variants."""
    return authors.name_variants(Export(spark, sf_dir).table("papers"))


def author_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute publication statistics per author."""
    return authors.author_stats(Export(spark, sf_dir).papers())


def approx_active_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per category and year."""
    return authors.active_authors(Export(spark, sf_dir).papers())


def coauthor_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each author's connected component in the co-authorship graph."""
    return authors.author_communities(Export(spark, sf_dir).papers())


def author_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph."""
    return authors.author_centrality(Export(spark, sf_dir).papers())


def code_repository_owners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the papers' code links by repository owner."""
    return authors.repository_owners(Export(spark, sf_dir).papers())
