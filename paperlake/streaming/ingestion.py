"""Streaming ingestion of feed results from any month into the lake and the paper table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from paperlake.functions.dates import parse_date_prefix, month_key
from paperlake.operators.normalize import (
    normalize_feed_results,
    explode_listed_categories,
)
from paperlake.schemas import PARTITIONED_LAKE_RECORD
from paperlake.scope import TRACKED_CATEGORIES
from paperlake.sources.lake import Lake
from paperlake.sources.tables import MonthlyTable
from paperlake.streaming.latest_fetch import build_stateful_updates, upsert_latest
from paperlake.streaming.micro_batches import StreamRunner


def start_upserts(
    feed_df: DataFrame,
    papers_table: MonthlyTable,
    runner: StreamRunner,
    categories: Sequence[str] = TRACKED_CATEGORIES,
) -> StreamingQuery:
    """Upsert the latest fetched record for each paper. Each micro-batch writes only its own papers to the change log."""
    papers_table.open_for_writing()
    return runner.start(
        build_stateful_updates(feed_df, categories),
        lambda batch_df: upsert_latest(batch_df, papers_table),
    )


def start_landing(
    feed_df: DataFrame,
    lake: Lake,
    runner: StreamRunner,
    categories: Sequence[str] = TRACKED_CATEGORIES,
) -> StreamingQuery:
    """Append deduplicated records to the lake, partitioned by each tracked category they list and by month.

    The state store keeps a hash of each record, so refetched duplicates are dropped without reading the lake.
    Only the first batch after startup is checked against the lake, because it may have been partially written.
    """
    records_df = normalize_feed_results(
        explode_listed_categories(feed_df, categories), keep=["lake_category"]
    )
    with_month_df = records_df.withColumn(
        "yyyymm", month_key(parse_date_prefix(col("published")))
    )
    row_hash = unhex(sha2(to_json(struct(*PARTITIONED_LAKE_RECORD.names)), 256))
    deduplicated_df = (
        with_month_df.withColumn("digest", row_hash)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    is_first_batch = True

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal is_first_batch
        lake.append(batch_df, skip_stored=is_first_batch)
        is_first_batch = False

    return runner.start(deduplicated_df, process_batch)
