"""Read-only queries that run each ingestion and modelling step in isolation against an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from paperlake.operators.derive import derive_papers, rejected_records
from paperlake.operators.models import paper_facts, staged_papers
from paperlake.operators.normalize import (
    earliest_submissions,
    normalize_feed_results,
    assign_snapshot_partitions,
    assign_feed_partitions,
    normalize_snapshot_entries,
)
from paperlake.operators.versions import latest_papers, preview_merge
from paperlake.scope import TRACKED_CATEGORIES, SubmissionWindow
from paperlake.sources.exports import AS_OF, BACKFILL_PERIOD, REFRESH_DATE, Export


def snapshot_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize every valid snapshot entry into a lake record."""
    return normalize_snapshot_entries(Export(spark, sf_dir).snapshot_entries())


def snapshot_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records selected by a 2022 backfill, with their category and month partition columns."""
    return assign_snapshot_partitions(
        snapshot_normalize(spark, sf_dir), TRACKED_CATEGORIES, BACKFILL_PERIOD
    )


def category_month_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records in the full snapshot by tracked category and month."""
    partitioned = assign_snapshot_partitions(
        snapshot_normalize(spark, sf_dir), TRACKED_CATEGORIES
    )
    return partitioned.groupBy("lake_category", "yyyymm").agg(
        count("*").alias("record_count")
    )


def feed_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize every feed result into a lake record."""
    return normalize_feed_results(Export(spark, sf_dir).table("feed_results"))


def feed_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records fetched by the daily run of 15 March 2026, once per queried category."""
    window = SubmissionWindow.month_to_date(REFRESH_DATE)
    return assign_feed_partitions(
        Export(spark, sf_dir).table("feed_results"), window, TRACKED_CATEGORIES
    )


def feed_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 earliest submissions to each tracked category in the first quarter of 2026."""
    window = SubmissionWindow.parse("2026-01-01T00:00", "2026-03-31T23:59")
    return earliest_submissions(
        Export(spark, sf_dir).table("feed_results"), window, TRACKED_CATEGORIES, 50
    )


def derive_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform every valid lake record to the paper schema, regardless of its path."""
    return derive_papers(Export(spark, sf_dir).table("lake_records"), AS_OF)


def load_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records that a bulk load rejects, with the reason for each."""
    return rejected_records(Export(spark, sf_dir).tracked_records())


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a bulk load batch, keeping the most recently updated record for each paper."""
    return latest_papers(Export(spark, sf_dir).tracked_records(), as_of=AS_OF)


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the merge action that a bulk load would take for each incoming paper."""
    return preview_merge(
        dedup_latest(spark, sf_dir), Export(spark, sf_dir).table("papers")
    )


def stg_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the staging model."""
    return staged_papers(Export(spark, sf_dir).papers())


def fct_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fact rows from the paper table without materialising the mart."""
    export = Export(spark, sf_dir)
    return paper_facts(export.papers(), export.table("category_taxonomy"))
