"""Entry points that run data quality checks and reconciliations against an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paperlake.operators.frames import union_by_name
from paperlake.operators.models import encoder_input, paper_facts
from paperlake.operators.normalize import (
    assign_snapshot_partitions,
    normalize_snapshot_entries,
)
from paperlake.plans.marts import build_marts, read_models
from paperlake.plans.warehouse import Warehouse
from paperlake.quality import enrichment, ingestion
from paperlake.quality.profile import partition_layout, profile_tables
from paperlake.quality.rules import check_models, null_failures, find_duplicate_values
from paperlake.scope import TRACKED_CATEGORIES
from paperlake.sources.exports import (
    BACKFILL_PERIOD,
    STORED_DIMENSION,
    STORED_MODEL,
    Export,
)


def model_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the models and return the result of each declared data test."""
    export = Export(spark, sf_dir)
    warehouse = Warehouse.in_scratch(spark)
    papers = export.papers()
    build_marts(warehouse, export.table("category_taxonomy"), papers)
    return check_models(read_models(warehouse, papers))


def dq_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows in the lake and the papers table with a null paper ID or primary category."""
    combined = _union_with_table_name(Export(spark, sf_dir), "lake_records", "papers")
    failures = null_failures(combined, ["paper_id", "primary_category"])
    return failures.select(
        "table_name", "column_name", "paper_id", "title", "file_path"
    )


def dq_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return paper IDs duplicated within the lake, the papers table or the embeddings table."""
    export = Export(spark, sf_dir)
    return union_by_name(
        find_duplicate_values(export.table(name), "paper_id").select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("lake_records", "papers", "paper_embeddings")
    )


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the schemas and row counts of the five warehouse tables."""
    export = Export(spark, sf_dir)
    papers = export.papers()
    taxonomy = export.table("category_taxonomy")
    return profile_tables(
        {
            "papers": papers,
            "fct_papers": paper_facts(papers, taxonomy),
            "fct_papers_embeddings": encoder_input(papers, taxonomy),
            "paper_embeddings": spark.read.parquet(export.path_of("paper_embeddings")),
            "paper_keywords": spark.read.parquet(export.path_of("paper_keywords")),
        }
    )


def table_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return statistics for each monthly partition of the papers table."""
    return partition_layout(
        Warehouse.restored(Export(spark, sf_dir), papers=True).papers
    )


def snapshot_filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count snapshot lines by filter outcome for the 2022 backfill."""
    return ingestion.count_line_outcomes(
        Export(spark, sf_dir).table_on_all_cores("snapshot_lines"), BACKFILL_PERIOD
    )


def load_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return partition and row counts for each monthly load and the bulk load."""
    return ingestion.load_counts(Export(spark, sf_dir).tracked_records())


def lake_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report lake partition completeness against the snapshot's papers in tracked categories."""
    export = Export(spark, sf_dir)
    expected = assign_snapshot_partitions(
        normalize_snapshot_entries(export.snapshot_entries()), TRACKED_CATEGORIES
    )
    return ingestion.lake_gaps(expected, export.tracked_records())


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the papers table with its sources, flagging missing and stale papers."""
    export = Export(spark, sf_dir)
    snapshot = normalize_snapshot_entries(export.snapshot_entries())
    return ingestion.reconcile_sources(
        snapshot, export.table("feed_results"), export.table("papers")
    )


def feed_missed_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return papers that arrived in the feed too late for any daily run."""
    export = Export(spark, sf_dir)
    return ingestion.late_arrivals(export.table("feed_results"), export.table("papers"))


def embedding_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count papers, embedding rows and papers with an embedding."""
    export = Export(spark, sf_dir)
    return enrichment.coverage(export.table("papers"), export.table("paper_embeddings"))


def embedding_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five embedding rows with their vector dimensions."""
    return enrichment.preview_embeddings(
        Export(spark, sf_dir).table("paper_embeddings")
    )


def pending_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return papers that need a new embedding, with the reason for each."""
    export = Export(spark, sf_dir)
    papers = export.table("papers")
    embeddings = export.table("paper_embeddings")
    return enrichment.papers_to_embed(
        papers, embeddings, {STORED_MODEL: STORED_DIMENSION}
    )


def enrichment_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report inconsistencies in the output of previous enrichment runs."""
    export = Export(spark, sf_dir)
    tables = map(export.table, ("papers", "paper_embeddings", "paper_keywords"))
    return enrichment.audit_enrichment(*tables, STORED_DIMENSION)


def _union_with_table_name(export: Export, *table_names: str) -> DataFrame:
    return union_by_name(
        export.table(name).withColumn("table_name", lit(name)) for name in table_names
    )
