"""Queries that replay an exported table through a streaming job in micro-batches and return its output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paperlake.enrichment.queries import get_added_embeddings
from paperlake.plans.warehouse import Warehouse
from paperlake.runtime import new_scratch_path
from paperlake.sources.exports import STORED_DIMENSION, Export
from paperlake.streaming.discovery import start_alerts, start_enrichment
from paperlake.streaming.ingestion import start_landing, start_upserts
from paperlake.streaming.micro_batches import StreamRunner, read_file_stream
from paperlake.streaming.monitors import (
    LiveTables,
    start_daily_counts,
    start_revision_tracking,
    start_scorecards,
)

_BATCH_COUNT = 3
_BYTES_PER_FILE = 64 << 20
_ARRIVAL_ORDER = {
    "feed_results": ("fetched_at", "entry_id"),
    "papers": ("date_published", "paper_id"),
    "paper_embeddings": ("embedded_at", "paper_id"),
}


class TableReplay:
    """Replays an exported table as a new stream by copying its rows unchanged into files of bounded size."""

    def __init__(self, export: Export, table_name: str = "feed_results") -> None:
        files_per_batch = math.ceil(
            export.size_in_bytes(table_name) / _BYTES_PER_FILE / _BATCH_COUNT
        )
        file_count = files_per_batch * _BATCH_COUNT
        source_df = export.table(table_name)
        scratch_dir = new_scratch_path(export.spark, table_name)
        # Use the row index as the last range key so that heavily duplicated rows also spread across files.
        indexed_df = source_df.withColumn("place", col("_metadata.row_index"))
        partitioned_df = indexed_df.repartitionByRange(
            file_count, *_ARRIVAL_ORDER[table_name], "place"
        )
        partitioned_df.drop("place").write.parquet(f"{scratch_dir}/landed")
        self.rows = read_file_stream(
            export.spark,
            f"{scratch_dir}/landed",
            source_df.schema,
            files_per_batch=files_per_batch,
        )
        self.progress = StreamRunner(
            f"{scratch_dir}/progress", state_partitions=file_count
        )
        self.tables = LiveTables(export.spark, scratch_dir)


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into the paper table and return the table's contents."""
    export = Export(spark, sf_dir)
    replay = TableReplay(export)
    papers_table = Warehouse.restored(export, papers=True).papers
    start_upserts(replay.rows, papers_table, replay.progress).awaitTermination()
    papers_table.fold()
    return papers_table.read()


def stream_feed_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into a new lake and return the lake's contents."""
    replay = TableReplay(Export(spark, sf_dir))
    lake = Warehouse.in_scratch(spark).lake
    start_landing(replay.rows, lake, replay.progress).awaitTermination()
    return lake.read(period=None)


def stream_daily_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return submission counts per day and category."""
    replay = TableReplay(Export(spark, sf_dir))
    start_daily_counts(replay.rows, replay.tables, replay.progress).awaitTermination()
    return replay.tables.daily_counts.read()


def stream_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return the scorecard for each category."""
    replay = TableReplay(Export(spark, sf_dir))
    start_scorecards(replay.rows, replay.tables, replay.progress).awaitTermination()
    return replay.tables.scorecards()


def stream_revision_tracker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return each paper's revision history."""
    replay = TableReplay(Export(spark, sf_dir))
    start_revision_tracking(
        replay.rows, replay.tables, replay.progress
    ).awaitTermination()
    return replay.tables.revisions.read()


def stream_search_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the embeddings and return the resulting saved-search alerts."""
    export = Export(spark, sf_dir)
    replay = TableReplay(export, "paper_embeddings")
    requests_df = export.table("search_requests")
    start_alerts(
        replay.rows, requests_df, replay.tables, replay.progress, STORED_DIMENSION
    ).awaitTermination()
    return replay.tables.alerts.read()
