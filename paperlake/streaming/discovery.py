"""Streaming paper enrichment and saved-search alerts on new embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from paperlake.enrichment.jobs import enrich
from paperlake.enrichment.tagging import KEYWORD_COUNT
from paperlake.enrichment.vocabulary import EncodedVocabulary
from paperlake.functions.vectors import is_valid_vector
from paperlake.operators.ranking import greatest_per_key
from paperlake.operators.similarity import Matching, VectorSet, find_matches
from paperlake.plans.warehouse import Warehouse
from paperlake.search.exact import get_request_vectors
from paperlake.streaming.micro_batches import StreamRunner
from paperlake.streaming.monitors import LiveTables, fold_alerts

ALERT_SIMILARITY_THRESHOLD = 0.85


def start_enrichment(
    papers_df: DataFrame,
    warehouse: Warehouse,
    vocabulary: EncodedVocabulary,
    runner: StreamRunner,
    keyword_count: int = KEYWORD_COUNT,
) -> StreamingQuery:
    """Tag and embed each incoming paper once. The embedding table tracks processed papers, so replays are idempotent."""

    def process_batch(batch_df: DataFrame) -> None:
        enrich(
            warehouse,
            vocabulary,
            greatest_per_key(batch_df, "paper_id", []),
            keyword_count=keyword_count,
        )

    return runner.start(
        papers_df.select("paper_id", "title", "abstract"), process_batch
    )


def start_alerts(
    embeddings_df: DataFrame,
    requests_df: DataFrame,
    tables: LiveTables,
    runner: StreamRunner,
    dimension: int,
    threshold: float = ALERT_SIMILARITY_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert per saved search and matching paper, with its first match time and highest similarity.

    Each micro-batch writes only its own matches. The table merges them with earlier matches on read.
    """
    query_vectors = VectorSet(get_request_vectors(requests_df, dimension))
    tables.alerts.open_for_writing()

    def process_batch(batch_df: DataFrame) -> None:
        matches_df = find_matches(
            query_vectors, batch_df, Matching(threshold=threshold)
        ).select(
            col("query").alias("query_id"),
            "candidate.paper_id",
            col("candidate.embedded_at").alias("first_matched_at"),
            col("similarity").alias("best_similarity"),
        )
        tables.alerts.amend(fold_alerts(matches_df))

    candidates_df = embeddings_df.filter(
        is_valid_vector("embedding", dimension)
    ).select(
        struct("paper_id", "embedded_at").alias("id"), col("embedding").alias("vector")
    )
    return runner.start(candidates_df, process_batch)
