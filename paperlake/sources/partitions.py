"""Hive-style partitioned directories with crash-safe partition overwrites.

Spark's dynamic partition overwrite writes new partitions to a hidden staging directory, then commits them
one at a time. A crash mid-commit can leave a mix of old and new partitions, with one missing. The next writer
finishes the commit by moving the staged files into place, leaving no extra copy. Concurrent writers are not supported.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from paperlake.runtime import session_defaults, create_local_dataframe
from paperlake.sources import files

# Row counts keyed by partition name, which is its relative path, such as "yyyymm=202203".
PartitionSizes = Mapping[str, int]

_STAGING_PREFIX = ".spark-staging-"
_SUCCESS_MARKER = "_SUCCESS"
_ADOPTED_MARKER = "_ADOPTED"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Opening a file has a fixed cost regardless of size, so avoid coalescing many small partitions into one task.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> DataFrame:
    """Load multiple paths, using one file listing task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.load(paths)


@dataclass(frozen=True)
class PartitionedDirectory:
    """A Hive-style partitioned dataset. Partition values must be non-null and need no path escaping."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return load_paths(self.spark, reader, [self.path])

    def partitions(self) -> list[str]:
        return self._partitions_in(self.path)

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        name = concat_ws(
            "/",
            *(concat(lit(f"{column}="), col(column)) for column in self.partition_by),
        )
        return dict(
            df.groupBy(*self.partition_by).count().select(name, "count").collect()
        )

    def lies_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches rows in the given partitions and supports partition pruning."""
        values_by_prefix = defaultdict(list)
        for name in sorted(partitions):
            *prefix, last_value = (
                f"'{part.partition('=')[2]}'" for part in name.split("/")
            )
            values_by_prefix[tuple(prefix)].append(last_value)
        *prefix_columns, last_column = self.partition_by
        data_type = self.schema[last_column].dataType.simpleString()
        predicates = []
        for prefix, values in values_by_prefix.items():
            in_clause = f"{last_column} IN ({', '.join(f'CAST({value} AS {data_type})' for value in values)})"
            predicates.append(
                " AND ".join([*map(" = ".join, zip(prefix_columns, prefix)), in_clause])
            )
        return expr(" OR ".join(predicates) or "false")

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions.

        Hadoop's committer publishes all completed task output under its attempt ID, including output
        left behind by a killed job. Each append therefore uses its own random attempt ID.
        """
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        self._save(self._gathered(df), "append", **attempt_options)

    def overwrite(self, df: DataFrame, *, already_grouped: bool = False) -> None:
        """Overwrite the entire directory with ``df``, which must not read from this directory.

        Set ``already_grouped`` to skip the shuffle when ``df`` comes from an identically partitioned directory.
        """
        self._save(
            df if already_grouped else self._gathered(df),
            "overwrite",
            partitionOverwriteMode="static",
        )

    def replace(
        self, df: DataFrame, partitions_to_truncate: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, then empty those in ``partitions_to_truncate``.

        ``df`` may read from this directory, provided that ``recover`` ran before its files were listed.
        """
        self._save(
            self._gathered(df),
            "overwrite",
            partitionOverwriteMode="dynamic",
            **_SUCCESS_MARKER_OPTIONS,
        )
        for partition in partitions_to_truncate:
            self.write_empty(partition)

    def write_empty(self, partition: str) -> None:
        """Overwrite a partition with an empty DataFrame, preserving the schema."""
        empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
            *self.partition_by
        )
        empty_df.write.save(f"{self.path}/{partition}", self.file_format, "overwrite")

    def recover(self) -> None:
        """Finish the commit of a job that was interrupted after staging all of its partitions."""
        for name in files.list_directory(self.spark, self.path):
            staging_dir = f"{self.path}/{name}"
            markers = (
                files.list_directory(self.spark, staging_dir)
                if name.startswith(_STAGING_PREFIX)
                else []
            )
            if _SUCCESS_MARKER in markers and _ADOPTED_MARKER not in markers:
                for partition in self._partitions_in(staging_dir):
                    self._adopt(
                        f"{staging_dir}/{partition}",
                        partition,
                        job=name.removeprefix(_STAGING_PREFIX),
                    )
                files.write_bytes(self.spark, f"{staging_dir}/{_ADOPTED_MARKER}")

    def _adopt(self, staged_dir: str, partition: str, job: str) -> None:
        """Move staged files into a partition, truncating it first unless its file names already contain the job ID."""
        target_dir = f"{self.path}/{partition}"
        if not any(
            job in name for name in files.list_directory(self.spark, target_dir)
        ):
            self.write_empty(partition)
        for name in files.list_directory(self.spark, staged_dir):
            files.move(self.spark, f"{staged_dir}/{name}", f"{target_dir}/{name}")

    def _partitions_in(self, root: str) -> list[str]:
        paths = [""]
        for column in self.partition_by:
            children = (
                (parent, name)
                for parent in paths
                for name in files.list_directory(self.spark, root + parent)
            )
            paths = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        return [name.removeprefix("/") for name in paths]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file each and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.sortWithinPartitions(*self.partition_by, *self.cluster_by).write
        with session_defaults(df.sparkSession, _MAX_PARALLELISM_CONF):
            writer.save(
                self.path,
                self.file_format,
                mode,
                self.partition_by,
                **self.write_options,
                **options,
            )
