"""Queries that run an export's saved search requests through each supported search method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from paperlake.enrichment.queries import read_stored_vectors
from paperlake.functions.dates import utc_date
from paperlake.plans.warehouse import Warehouse
from paperlake.runtime import new_scratch_path
from paperlake.search.answers import build_cited_context, build_extractive_answers
from paperlake.search.exact import (
    matches_to_hits,
    get_request_vectors,
    search_text,
    search_vectors,
    search_with_filters,
)
from paperlake.search.hybrid import search_hybrid
from paperlake.search.index import VectorIndex
from paperlake.search.neighbours import find_nearest_neighbours
from paperlake.sources.exports import RUN_TIME, STORED_DIMENSION, Export

_SEARCH_TABLES = ("search_requests", "paper_embeddings", "papers")


def vector_topk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten stored vectors nearest to each request's vector, with paper metadata."""
    return search_vectors(
        *map(Export(spark, sf_dir).table, _SEARCH_TABLES), STORED_DIMENSION
    )


def filtered_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest papers that match each request's category and date filters."""
    return search_with_filters(
        *map(Export(spark, sf_dir).table, _SEARCH_TABLES), STORED_DIMENSION
    )


def rag_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cited context from the abstracts retrieved for each request."""
    return build_cited_context(vector_topk(spark, sf_dir))


def rag_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a cited extractive answer from the abstracts retrieved for each request."""
    return build_extractive_answers(
        Export(spark, sf_dir).table("search_requests"), vector_topk(spark, sf_dir)
    )


def hybrid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten papers for each request, combining BM25 and vector rankings."""
    return search_hybrid(
        *map(Export(spark, sf_dir).table, _SEARCH_TABLES), STORED_DIMENSION
    )


def ann_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top ten papers per request from an index built independently of the requests."""
    export = Export(spark, sf_dir)
    index = VectorIndex(spark, new_scratch_path(spark, "index"))
    index.update(export.table_on_all_cores("paper_embeddings"), STORED_DIMENSION)
    return matches_to_hits(
        index.search(
            get_request_vectors(export.table("search_requests"), STORED_DIMENSION)
        )
    )


def ann_index_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top ten papers per request from an incrementally updated index.

    Embeddings are loaded in three batches: before, during and after 2025.
    """
    export = Export(spark, sf_dir)
    return _search_with_index_metadata(export, _build_updated_index(export))


def ann_index_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top ten papers per request after compacting the incrementally updated index."""
    export = Export(spark, sf_dir)
    return _search_with_index_metadata(
        export, _build_updated_index(export).compacted(new_scratch_path(spark, "index"))
    )


def related_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every embedded paper."""
    neighbours = matches_to_hits(
        find_nearest_neighbours(read_stored_vectors(Export(spark, sf_dir)))
    )
    return neighbours.toDF("paper_id", "neighbour_rank", "related_id", "similarity")


def _build_updated_index(export: Export) -> VectorIndex:
    index = VectorIndex(export.spark, new_scratch_path(export.spark, "index"))
    year = F.year(utc_date("embedded_at"))
    for batch_filter in (year < 2025, year == 2025, year > 2025):
        index.update(
            export.table_on_all_cores("paper_embeddings").filter(batch_filter),
            STORED_DIMENSION,
        )
    return index


def _search_with_index_metadata(export: Export, index: VectorIndex) -> DataFrame:
    hits = index.search(
        get_request_vectors(export.table("search_requests"), STORED_DIMENSION)
    )
    return matches_to_hits(hits, "embedded_at").withColumn(
        "indexed_papers", lit(index.entries().count()).cast("long")
    )
