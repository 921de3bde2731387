"""Read an export: a directory with one ``<table>.parquet`` per table, used as input by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paperlake import schemas
from paperlake.operators.derive import with_derived_columns
from paperlake.runtime import new_scratch_path, spread
from paperlake.schemas import DATE, LONG, STRING, TIMESTAMP, VECTOR, build_schema
from paperlake.scope import ALL_MONTHS, TRACKED_CATEGORIES, MonthRange
from paperlake.sources import files
from paperlake.sources.lake import (
    CATEGORY_NAME_PATTERN,
    MONTH_FILE_PATTERN,
    extract_partition_columns,
)
from paperlake.sources.seeds import write_csv
from paperlake.sources.snapshot import parse_entries

# The built-in queries use fixed dates instead of the current time so that results are reproducible.
RUN_TIME = datetime(2026, 4, 15, 6, tzinfo=UTC)
AS_OF = RUN_TIME.date()
REFRESH_DATE = date(2026, 3, 15)
BACKFILL_PERIOD = MonthRange(202201, 202212)

# Model and dimension of the embeddings stored in an export.
STORED_MODEL = "encoder-base+adapter-2"
STORED_DIMENSION = 128

TABLE_SCHEMAS = {
    "snapshot_lines": build_schema(line_id=LONG, line=STRING),
    "feed_pages": build_schema(page_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    "feed_results": schemas.FEED_RESULT,
    "lake_records": build_schema(build_schema(file_path=STRING), schemas.LAKE_RECORD),
    "papers": schemas.BASE_PAPER,
    "paper_embeddings": schemas.PAPER_EMBEDDING,
    "paper_keywords": schemas.PAPER_KEYWORD,
    "category_taxonomy": schemas.TAXONOMY,
    "keyword_titles": build_schema(
        task_id=LONG, title=STRING, area=STRING, embedding=VECTOR
    ),
    "search_requests": build_schema(
        query_id=LONG,
        query_text=STRING,
        embedding=VECTOR,
        category_id=STRING,
        from_date=DATE,
    ),
}

_LAKE_FILE_PATTERN = rf"^raw/papers/({CATEGORY_NAME_PATTERN})/{MONTH_FILE_PATTERN}\z"
_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Export:
    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path_of(name))

    def size_in_bytes(self, name: str) -> int:
        return files.size_in_bytes(self.spark, self.path_of(name))

    def table_on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning only if it has fewer row groups than cores."""
        df = self.table(name)
        is_small = (
            self.size_in_bytes(name)
            < _ROW_GROUP_BYTES * self.spark.sparkContext.defaultParallelism
        )
        return spread(df, df.columns[0]) if is_small else df

    def papers(self) -> DataFrame:
        """Read the papers table and add the derived columns, which exports omit."""
        return with_derived_columns(self.table("papers"))

    def snapshot_entries(self) -> DataFrame:
        """Parse valid snapshot lines into typed entries, preserving ``line_id``."""
        return parse_entries(self.table_on_all_cores("snapshot_lines"))

    def snapshot_files(self) -> str:
        """Write the snapshot as JSON Lines and return the output directory."""
        output_dir = new_scratch_path(self.spark, "snapshot")
        self.table_on_all_cores("snapshot_lines").select("line").write.text(output_dir)
        return output_dir

    def csv_files(self, name: str) -> str:
        """Write the string columns of a seed table as CSV and return the output directory."""
        output_dir = new_scratch_path(self.spark, name)
        string_columns = [
            field.name for field in TABLE_SCHEMAS[name] if field.dataType == STRING
        ]
        write_csv(self.table(name).select(*string_columns), output_dir)
        return output_dir

    def filed_records(self) -> DataFrame:
        """Return records with a valid lake file path, deriving category and month from that path."""
        path = col("file_path")
        records_df = self.table("lake_records").filter(path.rlike(_LAKE_FILE_PATTERN))
        return records_df.select(
            *extract_partition_columns(path, _LAKE_FILE_PATTERN),
            *schemas.LAKE_RECORD.names,
        )

    def tracked_records(self) -> DataFrame:
        """Return the lake records in the tracked categories and the ``ALL_MONTHS`` range."""
        in_scope = col("lake_category").isin(*TRACKED_CATEGORIES) & ALL_MONTHS.covers(
            col("yyyymm")
        )
        return self.filed_records().filter(in_scope)
