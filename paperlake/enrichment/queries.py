"""Tagging and embedding queries that run on an export with the hashing encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from paperlake.enrichment.stored import (
    get_latest_vectors,
    get_paper_tags,
    with_enrichment,
)
from paperlake.enrichment.vocabulary import (
    EncodedVocabulary,
    build_sorted_vocabulary,
    get_stored_term_vectors,
)
from paperlake.operators.models import encoder_input
from paperlake.plans.flows import refresh
from paperlake.plans.warehouse import Warehouse
from paperlake.sources.exports import (
    AS_OF,
    REFRESH_DATE,
    RUN_TIME,
    STORED_DIMENSION,
    STORED_MODEL,
    Export,
)
from paperlake.sources.seeds import read_keyword_titles


def read_stored_vectors(export: Export) -> DataFrame:
    return get_latest_vectors(
        export.table_on_all_cores("paper_embeddings"), STORED_DIMENSION
    )


def get_added_embeddings(warehouse: Warehouse, export: Export) -> DataFrame:
    """Return the warehouse embeddings of papers that had no embedding in the export."""
    existing_ids = export.table("paper_embeddings").select("paper_id").distinct()
    return warehouse.embeddings.read().join(existing_ids, "paper_id", "left_anti")


def keyword_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sorted vocabulary from a CSV file of task titles."""
    return build_sorted_vocabulary(
        read_keyword_titles(spark, Export(spark, sf_dir).csv_files("keyword_titles"))
    )


def enriched_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per enriched paper with its metadata, scored keywords and embedding."""
    export = Export(spark, sf_dir)
    papers = encoder_input(export.papers(), export.table("category_taxonomy"))
    return with_enrichment(
        papers.select("paper_id", "title", "category", "date_published"),
        export.table("paper_embeddings"),
        export.table("paper_keywords"),
    )
