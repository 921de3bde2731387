"""Warehouse storage layout: the lake and all tables under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from paperlake import schemas
from paperlake.runtime import new_scratch_path
from paperlake.sources.exports import Export
from paperlake.sources.lake import Lake
from paperlake.sources.partitions import PartitionedDirectory
from paperlake.sources.tables import MonthlyTable, Table

_BY_CATEGORY = ("primary_category", "paper_id")
_BY_PAPER = ("paper_id",)


class Warehouse:
    """Access to the lake and warehouse tables. Pass ``lake`` to use a lake stored outside ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, lake: Lake | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.lake = lake or Lake(spark, f"{root}/raw/papers")
        self.rejected = PartitionedDirectory(
            spark,
            f"{root}/rejected_records",
            schemas.build_schema(
                schemas.PARTITIONED_LAKE_RECORD, reason=schemas.STRING
            ),
            tuple(schemas.LAKE_PARTITION.names),
        )
        self.papers = MonthlyTable(
            spark, f"{root}/papers", schemas.PAPER, "date_published", _BY_CATEGORY
        )
        self.taxonomy = Table(spark, f"{root}/category_taxonomy", schemas.TAXONOMY)
        self.facts = MonthlyTable(
            spark,
            f"{root}/fct_papers",
            schemas.PAPER_FACT,
            "date_published",
            _BY_CATEGORY,
        )
        self.encoder_input = Table(
            spark, f"{root}/fct_papers_embeddings", schemas.ENCODER_INPUT
        )
        self.keywords = MonthlyTable(
            spark,
            f"{root}/paper_keywords",
            schemas.PAPER_KEYWORD,
            "extracted_at",
            _BY_PAPER,
        )
        self.embeddings = MonthlyTable(
            spark,
            f"{root}/paper_embeddings",
            schemas.PAPER_EMBEDDING,
            "embedded_at",
            _BY_PAPER,
        )
        self.broken_responses = f"{root}/broken_responses"

    def create_tables(self) -> None:
        """Create empty papers, keywords and embeddings tables if they do not exist."""
        for table in (self.papers, self.keywords, self.embeddings):
            table.open_for_writing()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def restored(
        cls,
        export: Export,
        *,
        lake: bool = False,
        papers: bool = False,
        enrichment: bool = False,
    ) -> Warehouse:
        """Restore the selected datasets from an export into a scratch warehouse that a job can modify."""
        warehouse = cls.in_scratch(export.spark)
        if lake:
            warehouse.lake.append(export.tracked_records())
        if papers:
            warehouse.papers.overwrite(export.papers())
        if enrichment:
            warehouse.keywords.overwrite(export.table("paper_keywords"))
            warehouse.embeddings.overwrite(export.table("paper_embeddings"))
        return warehouse
