"""Batch job entry points. Each runs in a scratch warehouse built from an export and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paperlake.operators.models import encoder_input
from paperlake.operators.versions import latest_papers
from paperlake.plans.flows import backfill, bootstrap, catch_up, refresh, refresh_facts
from paperlake.plans.landing import land_feed, land_snapshot
from paperlake.plans.loading import load_lake, load_month, upsert_papers
from paperlake.plans.marts import build_marts, load_taxonomy, register_views
from paperlake.plans.warehouse import Warehouse
from paperlake.scope import MonthRange, SubmissionWindow, parse_utc_minute
from paperlake.sources.exports import AS_OF, BACKFILL_PERIOD, REFRESH_DATE, Export
from paperlake.sources.feed import parse_feed_pages
from paperlake.sources.seeds import read_taxonomy


def taxonomy_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the taxonomy seed CSV and return the taxonomy table."""
    warehouse = Warehouse.in_scratch(spark)
    load_taxonomy(
        warehouse,
        read_taxonomy(spark, Export(spark, sf_dir).csv_files("category_taxonomy")),
    )
    return warehouse.taxonomy.read()


def snapshot_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing 2022 category-month partitions from the snapshot and return the lake."""
    export = Export(spark, sf_dir)
    lake = Warehouse.restored(export, lake=True).lake
    land_snapshot(lake, export.snapshot_files(), BACKFILL_PERIOD)
    return lake.read()


def snapshot_to_lake_forced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite every category-month partition that has papers in the snapshot and return the lake."""
    export = Export(spark, sf_dir)
    lake = Warehouse.restored(export, lake=True).lake
    land_snapshot(lake, export.snapshot_files(), MonthRange(200701, 202612), force=True)
    return lake.read()


def feed_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a feed window starting in February 2026 without overwriting; return that month's lake records."""
    export = Export(spark, sf_dir)
    lake = Warehouse.restored(export, lake=True).lake
    window = SubmissionWindow.parse(
        "2026-02-01T00:00:00.000000000Z", "2026-03-15T23:59:00.000000000Z"
    )
    land_feed(lake, export.table("feed_results"), window)
    return lake.read(period=MonthRange.month_of(window.start))


def load_bulk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full lake, keeping each paper's latest update, and return the papers table."""
    warehouse = Warehouse.restored(Export(spark, sf_dir), lake=True, papers=True)
    load_lake(warehouse, as_of=AS_OF)
    return warehouse.papers.read()


def load_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full lake, taking each paper from its latest monthly partition, and return the papers table."""
    warehouse = Warehouse.restored(Export(spark, sf_dir), lake=True, papers=True)
    load_lake(warehouse, monthly=True, as_of=AS_OF)
    return warehouse.papers.read()


def load_single_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the March 2026 lake partitions and return the papers table."""
    warehouse = Warehouse.restored(Export(spark, sf_dir), lake=True, papers=True)
    load_month(
        warehouse, parse_utc_minute("2026-03-01T00:00:00.000000000Z"), as_of=AS_OF
    )
    return warehouse.papers.read()


def upsert_if_newer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert lake records, skipping any older than the stored row, and return the papers table."""
    export = Export(spark, sf_dir)
    table = Warehouse.restored(export, papers=True).papers
    upsert_papers(
        table, latest_papers(export.tracked_records(), as_of=AS_OF), only_if_newer=True
    )
    return table.read()


def papers_with_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SQL view that joins staged papers to their category name and group."""
    export = Export(spark, sf_dir)
    register_views(export.papers(), export.table("category_taxonomy"))
    return spark.table("int_papers_categories")


def mart_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all models and return the fact table."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.in_scratch(spark)
    build_marts(warehouse, export.table("category_taxonomy"), export.papers())
    return warehouse.facts.read()


def fct_embedding_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild only the encoder input mart and return it."""
    export = Export(spark, sf_dir)
    table = Warehouse.in_scratch(spark).encoder_input
    table.overwrite(encoder_input(export.papers(), export.table("category_taxonomy")))
    return table.read()


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill 2022 from the snapshot and return the fact table."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.restored(export, lake=True, papers=True)
    taxonomy = export.table("category_taxonomy")
    backfill(warehouse, export.snapshot_files(), taxonomy, BACKFILL_PERIOD, as_of=AS_OF)
    return warehouse.facts.read()


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily refresh for 15 March 2026 and return the fact table."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.restored(export, lake=True, papers=True)
    feed_results = export.table("feed_results")
    taxonomy = export.table("category_taxonomy")
    refresh(warehouse, feed_results, taxonomy, REFRESH_DATE, as_of=AS_OF)
    return warehouse.facts.read()


def mart_refresh_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the marts, then refresh only the changed fact partitions. The result matches ``daily_refresh``."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.restored(export, lake=True, papers=True)
    build_marts(warehouse, export.table("category_taxonomy"))
    refresh_facts(warehouse, export.table("feed_results"), REFRESH_DATE, as_of=AS_OF)
    return warehouse.facts.read()


def daily_refresh_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up on the daily runs from 26 February to 3 March 2026 and return the fact table."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.restored(export, lake=True, papers=True)
    feed_results = export.table("feed_results")
    taxonomy = export.table("category_taxonomy")
    catch_up(
        warehouse,
        feed_results,
        taxonomy,
        date(2026, 2, 26),
        date(2026, 3, 3),
        as_of=AS_OF,
    )
    return warehouse.facts.read()


def warehouse_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the full snapshot and raw Q1 2026 feed responses; return the fact table."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.in_scratch(spark)
    feed_results = parse_feed_pages(
        export.table_on_all_cores("feed_pages"), warehouse.broken_responses
    )
    inputs = (export.snapshot_files(), feed_results, export.table("category_taxonomy"))
    month_ends = [date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31)]
    bootstrap(warehouse, *inputs, MonthRange(200701, 202612), month_ends, as_of=AS_OF)
    return warehouse.facts.read()
