"""Built-in queries that run each reader against an export table."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.runtime import new_scratch_path
from paperlake.scope import MonthRange
from paperlake.sources.exports import Export
from paperlake.sources.feed import parse_feed_pages
from paperlake.sources.lake import Lake
from paperlake.sources.snapshot import read_snapshot


def snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid snapshot entries from JSON Lines files."""
    return read_snapshot(spark, Export(spark, sf_dir).snapshot_files())


def feed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse landed XML responses into feed results, quarantining malformed responses."""
    pages_df = (
        Export(spark, sf_dir).table_on_all_cores("feed_pages").select("page_id", "body")
    )
    return parse_feed_pages(
        pages_df, broken_path=new_scratch_path(spark, "broken-responses")
    )


def lake_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the tracked categories from a lake that also contains other categories."""
    return _build_full_lake(Export(spark, sf_dir)).read()


def lake_prune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read two categories from November 2019 to February 2026, pruning all other partitions."""
    return _build_full_lake(Export(spark, sf_dir)).read(
        ["cs.CV", "cs.RO"], MonthRange(201911, 202602)
    )


def _build_full_lake(export: Export) -> Lake:
    lake = Lake(export.spark, new_scratch_path(export.spark, "lake"))
    lake.append(export.filed_records())
    return lake
