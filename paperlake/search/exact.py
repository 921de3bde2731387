"""Exact cosine search. All requests share one scan of the vectors, and ties are broken by lowest paper id."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull

from paperlake.enrichment.encoders import Encoder, embedding_of
from paperlake.enrichment.stored import get_latest_vectors
from paperlake.functions.dates import utc_midnight
from paperlake.functions.vectors import is_valid_vector
from paperlake.operators.similarity import Matching, VectorSet, find_matches
from paperlake.runtime import broadcast_if_small, create_local_dataframe
from paperlake.schemas import LONG, STRING, build_schema

DEFAULT_TOP_K = 10

BYTES_PER_HIT = 128


def get_request_vectors(
    requests: DataFrame, dimension: int, *filter_columns: str
) -> DataFrame:
    """Return requests with a valid ``embedding`` as ``id``, ``vector`` and the given filter columns."""
    valid_requests = requests.filter(is_valid_vector("embedding", dimension))
    return valid_requests.select(
        col("query_id").alias("id"), col("embedding").alias("vector"), *filter_columns
    )


def matches_to_hits(matches: DataFrame, *extra_columns: str) -> DataFrame:
    return matches.select(
        col("query").alias("query_id"),
        col("rank").alias("hit_rank"),
        col("candidate").alias("paper_id"),
        *extra_columns,
        "similarity",
    )


def search_vectors(
    requests: DataFrame,
    embeddings: DataFrame,
    papers: DataFrame,
    dimension: int,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the papers nearest to each request's ``embedding``, in rank order, with their metadata.

    Metadata is joined after ranking, so a hit that is missing from ``papers`` leaves a gap in the ranks.
    """
    queries = VectorSet(get_request_vectors(requests, dimension))
    hits = _find_top_hits(
        queries, get_latest_vectors(embeddings, dimension), Matching(count)
    )
    return _sort_hits_by_rank(papers.join(hits, "paper_id")).select(
        "query_id",
        "hit_rank",
        "paper_id",
        "title",
        array_join("authors", ", ").alias("authors"),
        utc_midnight("date_published").alias("date_published"),
        "primary_category",
        "abstract",
        F.round("similarity", 4).alias("similarity"),
    )


def search_text(
    requests: DataFrame | Sequence[str] | str,
    embeddings: DataFrame,
    papers: DataFrame,
    encoder: Encoder,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run free-text search for a string, a sequence of strings, or a DataFrame of ``query_id`` and ``query_text``.

    Only vectors produced by ``encoder`` are searched, since embeddings from other models are not comparable.
    A null query text returns no hits.
    """
    if not isinstance(requests, DataFrame):
        texts = [requests] if isinstance(requests, str) else requests
        requests = create_local_dataframe(
            papers.sparkSession,
            list(enumerate(texts, 1)),
            build_schema(query_id=LONG, query_text=STRING),
        )
    valid_requests = requests.filter(isnotnull("query_text"))
    encoded_requests = valid_requests.select(
        "query_id", embedding_of(col("query_text"), encoder).alias("embedding")
    )
    model_embeddings = embeddings.filter(col("model_version") == encoder.version)
    return search_vectors(
        encoded_requests, model_embeddings, papers, encoder.dimension, count
    )


def search_with_filters(
    requests: DataFrame,
    embeddings: DataFrame,
    papers: DataFrame,
    dimension: int,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search the papers in each request's ``category_id`` that were published on or after its ``from_date``.

    A null filter matches every paper. Filters are applied before ranking, so ranks have no gaps.
    """
    queries = VectorSet(
        get_request_vectors(requests, dimension, "category_id", "from_date")
    )
    paper_metadata = papers.select(
        col("paper_id").alias("id"), "all_categories", "date_published"
    )
    candidates = get_latest_vectors(embeddings, dimension).join(paper_metadata, "id")
    hits = _find_top_hits(queries, candidates, Matching(count, admits=_passes_filters))
    hits_with_metadata = _sort_hits_by_rank(papers.join(hits, "paper_id"))
    return hits_with_metadata.select(
        "query_id", "hit_rank", "paper_id", "title", "similarity"
    )


def _find_top_hits(
    queries: VectorSet, candidates: DataFrame, match_config: Matching
) -> DataFrame:
    """Return the top hits per query, with a broadcast hint if the result is small.

    The hit count is known in advance, so a small result can be joined to the papers without shuffling them.
    """
    hits = matches_to_hits(find_matches(queries, candidates, match_config))
    return broadcast_if_small(hits, queries.count * match_config.count * BYTES_PER_HIT)


def _sort_hits_by_rank(hits: DataFrame) -> DataFrame:
    """Sort hits within each request. A global sort would run the upstream join twice, once for range sampling."""
    return hits.repartition("query_id").sortWithinPartitions("query_id", "hit_rank")


def _passes_filters(requests: pa.Table, papers: pa.Table) -> np.ndarray:
    requested_categories = pc.unique(requests["category_id"]).drop_null()
    no_filter_index = len(requested_categories)
    other_index = len(requested_categories) + 1
    paper_categories = papers["all_categories"].combine_chunks()
    category_indices = (
        pc.index_in(pc.list_flatten(paper_categories), requested_categories)
        .fill_null(other_index)
        .to_numpy()
    )
    paper_indices = np.repeat(
        np.arange(len(papers)), pc.list_value_length(paper_categories).fill_null(0)
    )
    membership = np.zeros((len(requested_categories) + 2, len(papers)), bool)
    membership[category_indices, paper_indices] = True
    membership[no_filter_index] = True
    in_category = membership[
        pc.index_in(requests["category_id"], requested_categories)
        .fill_null(no_filter_index)
        .to_numpy()
    ]
    before_from_date = (
        papers["date_published"].to_numpy() < requests["from_date"].to_numpy()[:, None]
    )
    return in_category & ~before_from_date
