"""Data lake of raw paper records, stored as JSON Lines and partitioned by category and month.

Spark writes ``lake_category=cs.CV/yyyymm=202203/part-*.json`` so that large partitions can be written in
parallel. The single-file layout used by single-machine tools, ``cs.CV/202203.ndjson``, is also read. If both
exist, the directory is newer and takes precedence. All other paths are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from paperlake.functions.json_lines import parse_object, extract_typed_fields
from paperlake.functions.text import strip
from paperlake.operators.frames import with_pushdown_barrier
from paperlake.runtime import materialised, create_local_dataframe
from paperlake.schemas import (
    PARTITIONED_LAKE_RECORD,
    LAKE_PARTITION,
    LAKE_RECORD,
    LONG,
    STRING,
    build_schema,
)
from paperlake.scope import ALL_MONTHS, TRACKED_CATEGORIES, MonthRange
from paperlake.sources import files
from paperlake.sources.partitions import PartitionedDirectory, load_paths

LANDING_REPORT = build_schema(LAKE_PARTITION, record_count=LONG, action=STRING)

CATEGORY_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"
MONTH_FILE_PATTERN = r"([0-9]{6})\.ndjson"
_MONTH_DIRECTORY_PATTERN = r"yyyymm=([0-9]+)"
_PARTITION_PATH_PATTERN = (
    rf"[/=]({CATEGORY_NAME_PATTERN})/(?:yyyymm=)?([0-9]+)(?:\.ndjson|/[^/]+)\z"
)


@dataclass(frozen=True)
class Lake:
    """Lake reader and writer. ``id_alias`` is a fallback JSON key for the paper id in files from other tools."""

    spark: SparkSession
    path: str
    id_alias: str | None = None

    @property
    def _folder(self) -> PartitionedDirectory:
        return PartitionedDirectory(
            self.spark,
            self.path,
            PARTITIONED_LAKE_RECORD,
            partition_by=tuple(LAKE_PARTITION.names),
            file_format="json",
            write_options={"ignoreNullFields": "false"},
        )

    def read(
        self,
        categories: Iterable[str] = TRACKED_CATEGORIES,
        period: MonthRange | None = ALL_MONTHS,
    ) -> DataFrame:
        """Read only the partitions for the given categories and months (all months if ``period`` is None).

        Pruning uses the file path, never a record's own category or date. Blank lines are skipped, and a
        malformed line fails the job with an error that names the file.
        """
        return self._scan(self._holdings(categories, period).values())

    def months(
        self,
        categories: Iterable[str] = TRACKED_CATEGORIES,
        period: MonthRange = ALL_MONTHS,
    ) -> list[int]:
        """Return the distinct months of the existing partitions in scope, in ascending order."""
        return sorted(
            {
                _parse_partition_path(name)[1]
                for name in self._holdings(categories, period)
            }
        )

    def partitions(
        self,
        categories: Iterable[str] = TRACKED_CATEGORIES,
        period: MonthRange = ALL_MONTHS,
    ) -> set[str]:
        """Return the names of the existing partitions in scope."""
        return set(self._holdings(categories, period))

    def write(self, df: DataFrame, *, force: bool = False) -> DataFrame:
        """Write each partition of ``df`` in full and report its record count and the action taken.

        Existing partitions are skipped, or overwritten if ``force`` is set. Partitions absent from ``df``
        are unchanged. Skipped records are only counted; their payload is never written.
        """
        self.recover()
        categories = {
            name.removeprefix("lake_category=")
            for name in files.list_directory(self.spark, self.path)
        }
        to_skip = (
            {}
            if force
            else self._holdings(
                name for name in categories if re.fullmatch(CATEGORY_NAME_PATTERN, name)
            )
        )
        payload = when(
            ~self._folder.lies_in(to_skip), struct(*LAKE_RECORD.names)
        ).alias("content")
        with materialised(df.select(*LAKE_PARTITION.names, payload)) as staged_df:
            row_counts = self._folder.sizes_of(staged_df)
            report = [
                (
                    *_parse_partition_path(name),
                    row_count,
                    "skipped" if name in to_skip else "written",
                )
                for name, row_count in sorted(row_counts.items())
            ]
            if row_counts.keys() - to_skip.keys():
                self._folder.replace(
                    staged_df.filter(isnotnull("content")).select(
                        *LAKE_PARTITION.names, "content.*"
                    )
                )
        return create_local_dataframe(self.spark, report, LANDING_REPORT)

    def append(self, df: DataFrame, *, skip_stored: bool = False) -> None:
        """Append records to their partitions, excluding those already stored if ``skip_stored`` is set.

        ``df`` is evaluated more than once, so it should be cheap to compute.
        """
        self.recover()
        df = df.select(*PARTITIONED_LAKE_RECORD.names)
        row_counts = self._folder.sizes_of(df)
        existing_paths = [
            path
            for name, path in self._holdings_beside(row_counts).items()
            if name in row_counts
        ]
        if single_files := [
            path for path in existing_paths if path.endswith(".ndjson")
        ]:
            self.write(self._scan(single_files), force=True)
        if skip_stored and existing_paths:
            df = df.subtract(self._scan(existing_paths))
        if row_counts:
            self._folder.append(df)

    def recover(self) -> None:
        """Complete an interrupted write so that no partition is left partially written."""
        self._folder.recover()

    def _holdings(
        self, categories: Iterable[str], period: MonthRange | None = None
    ) -> dict[str, str]:
        """Map the name of each existing partition in scope to its storage path."""
        paths = {}
        for category in categories:
            layouts = (
                (category, MONTH_FILE_PATTERN),
                (f"lake_category={category}", _MONTH_DIRECTORY_PATTERN),
            )
            for directory, pattern in layouts:
                for name in files.list_directory(
                    self.spark, f"{self.path}/{directory}"
                ):
                    match = re.fullmatch(pattern, name)
                    if match and (period is None or int(match[1]) in period):
                        paths[f"lake_category={category}/yyyymm={int(match[1])}"] = (
                            f"{self.path}/{directory}/{name}"
                        )
        return paths

    def _holdings_beside(self, partitions: Iterable[str]) -> dict[str, str]:
        return self._holdings({_parse_partition_path(name)[0] for name in partitions})

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], PARTITIONED_LAKE_RECORD)
        reader = self.spark.read.format("text").options(
            lineSep="\n", recursiveFileLookup="true"
        )
        lines_df = load_paths(self.spark, reader, sorted(paths)).filter(
            strip("value") != ""
        )
        file_path = col("_metadata.file_path")
        parse_error = raise_error(concat(lit("malformed lake record in "), file_path))
        aliases = {self.id_alias: STRING} if self.id_alias else {}
        schema = build_schema(LAKE_RECORD, **aliases)
        raw_df = lines_df.select(
            *extract_partition_columns(file_path, _PARTITION_PATH_PATTERN),
            "value",
            "_metadata",
        )
        parsed_df = with_pushdown_barrier(
            raw_df, "parsed", coalesce(parse_object("value", schema), parse_error)
        )
        records_df = parsed_df.select(
            *LAKE_PARTITION.names, *extract_typed_fields("parsed", schema)
        )
        return records_df.withColumn("paper_id", coalesce("paper_id", *aliases)).drop(
            *aliases
        )


def extract_partition_columns(path: Column, pattern: str) -> list[Column]:
    """Extract ``lake_category`` and ``yyyymm`` from a path using the pattern's two capture groups."""
    return [
        regexp_extract(path, pattern, 1).alias("lake_category"),
        regexp_extract(path, pattern, 2).try_cast("int").alias("yyyymm"),
    ]


def _parse_partition_path(partition: str) -> tuple[str, int]:
    match = re.fullmatch(
        f"lake_category=({CATEGORY_NAME_PATTERN})/{_MONTH_DIRECTORY_PATTERN}", partition
    )
    if not match:
        raise ValueError(f"records cannot be filed under {partition!r}")
    return match[1], int(match[2])
