"""Parquet tables with declared schemas. A table that was never written reads as empty."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    isnull,
    lit,
    rank,
    struct,
    to_json,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from paperlake.functions.dates import month_key, utc_date
from paperlake.runtime import (
    BROADCAST_BYTES,
    broadcast_if_small,
    cut_lineage,
    estimate_broadcast_row_bytes,
    create_local_dataframe,
)
from paperlake.schemas import INT, TIMESTAMP, build_schema
from paperlake.scope import MonthRange
from paperlake.sources import files
from paperlake.sources.changes import ChangeBatches
from paperlake.sources.partitions import PartitionedDirectory

BATCHES_PER_FOLD = 32

_MONTH_COLUMN = "yyyymm"
_SCHEMA_PARTITION = f"{_MONTH_COLUMN}=0"


@dataclass(frozen=True)
class Table:
    """An unpartitioned table that is always rebuilt in full."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def create(self, df: DataFrame) -> None:
        """Write the table to a path that must not exist yet."""
        df.select(*self.schema.names).write.parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(self.path)


class _BatchKeys(NamedTuple):
    """The keys of a batch of ``size`` rows, with a range filter for file skipping and a size estimate for joins."""

    rows: DataFrame
    size: int
    size_in_bytes: int
    in_range: Column

    def held_in(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(self.in_range).join(
            self.rows, self.rows.columns, "left_semi"
        )


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the UTC month of ``time_column`` and sorted by ``cluster_by`` within files.

    ``merge``, ``amend`` and ``put`` all upsert a batch, replacing every row with a matching ``key``, at different
    costs. They read the batch several times, so it should be materialised, and are safe to retry after a
    failure. If ``combine`` is set, a change batch is instead aggregated with the existing rows for each key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ("paper_id",)
    combine: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def _folder(self) -> PartitionedDirectory:
        schema = build_schema(self.schema, **{_MONTH_COLUMN: INT})
        return PartitionedDirectory(
            self.spark, self.path, schema, (_MONTH_COLUMN,), self.cluster_by
        )

    @cached_property
    def amendments(self) -> ChangeBatches:
        return ChangeBatches(self.spark, f"{self.path}/_changes", self.schema)

    def read(self, period: MonthRange | None = None) -> DataFrame:
        """Read all rows, or only those in ``period`` using partition pruning."""
        df = self.read_with_month()
        return (
            df if period is None else df.filter(period.covers(col(_MONTH_COLUMN)))
        ).drop(_MONTH_COLUMN)

    def read_with_month(self) -> DataFrame:
        """Read all rows, including the ``yyyymm`` partition column."""
        stored_df = self._folder.read()
        changes_df = self.amendments.read()
        if changes_df is None:
            return stored_df
        unchanged_df = stored_df.join(changes_df, list(self.key), "left_anti")
        return self._with_month(self._amended(changes_df, stored_df)).unionByName(
            unchanged_df
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the given keys, skipping files outside the key range."""
        return self._keys_of(keys_df).held_in(self.read())

    def open_for_writing(self) -> None:
        """Complete any interrupted write, and create the table if it does not exist.

        A new table contains a zero-row file so that any Parquet reader can infer its schema.
        """
        self._folder.recover()
        if not self._folder.partitions():
            self._folder.write_empty(_SCHEMA_PARTITION)

    def overwrite(self, df: DataFrame, *, already_grouped: bool = False) -> None:
        """Overwrite the table from another source. Set ``already_grouped`` if that source is a monthly table."""
        if not already_grouped:
            self._refuse_undated(df)
        self._folder.overwrite(self._with_month(df), already_grouped=already_grouped)
        self.open_for_writing()

    def rewrite(self, select_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table in place, retaining only the rows returned by ``select_rows``."""
        self.fold()
        retained_df = self._with_month(select_rows(self.read()))
        self._folder.replace(
            retained_df,
            set(self._folder.partitions()) - self._folder.sizes_of(retained_df).keys(),
        )

    def merge(self, batch: DataFrame) -> int:
        """Upsert the batch directly into the partitions (copy-on-write) and return its row count.

        A partition is rewritten at most once, and only if an existing row must be removed or replaced. Unchanged
        rows trigger no write, and other new rows are appended. The append runs first, so a failure in between
        duplicates a row that moved partitions rather than losing it. Retrying the merge removes the duplicate.
        """
        self._refuse_undated(batch)
        self.fold()
        return self._merge_into_months(batch)

    def amend(self, batch: DataFrame) -> None:
        """Atomically append the batch to the change log without reading existing rows (merge-on-read).

        The changes are visible to ``read`` immediately. Other Parquet readers see them after the next
        compaction (``fold``), which runs automatically every ``BATCHES_PER_FOLD`` batches.
        """
        self.amendments.add(batch)
        if len(self.amendments.pending()) >= BATCHES_PER_FOLD:
            self.fold()

    def put(self, batch: DataFrame) -> int:
        """Append new keys and ``amend`` existing ones to avoid partition rewrites. Return the batch's row count.

        If the matched keys are too large to broadcast, the whole batch goes to ``amend``, as splitting would shuffle it twice.
        """
        self._refuse_undated(batch)
        self.open_for_writing()
        batch_keys = self._keys_of(batch)
        matched_keys = self._keys_of(
            cut_lineage(batch_keys.held_in(self.read()).select(*self.key).distinct())
        )
        if matched_keys.size_in_bytes > BROADCAST_BYTES:
            self.amend(batch)
            return batch_keys.size
        if matched_keys.size:
            self.amend(batch.join(matched_keys.rows, list(self.key), "left_semi"))
            batch = batch.join(matched_keys.rows, list(self.key), "left_anti")
        self._folder.append(self._with_month(batch))
        return batch_keys.size

    def fold(self) -> None:
        """Compact the pending change batches into the partitions, leaving a plain Parquet table."""
        self.open_for_writing()
        if (changes_df := self.amendments.read()) is None:
            return
        if self.combine or self._amends_a_key_twice(changes_df):
            self._merge_into_months(
                cut_lineage(self._amended(changes_df, self._folder.read()))
            )
        else:
            self._merge_into_months(changes_df.drop("batch"))
        self.amendments.mark_folded()

    def _amends_a_key_twice(self, changes_df: DataFrame) -> bool:
        in_multiple_batches = (F.min("batch") < F.max("batch")).alias("twice")
        return (
            not changes_df.groupBy(*self.key)
            .agg(in_multiple_batches)
            .filter("twice")
            .isEmpty()
        )

    def _amended(self, changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the current rows for keys with pending changes."""
        if self.combine:
            existing_df = stored_df.join(changes_df, list(self.key), "left_semi").drop(
                _MONTH_COLUMN
            )
            return self.combine(existing_df.unionByName(changes_df.drop("batch")))
        batch_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("batch")))
        return (
            changes_df.withColumn("batch", batch_rank)
            .filter(col("batch") == 1)
            .drop("batch")
        )

    def _merge_into_months(self, batch: DataFrame) -> int:
        directory, batch_keys, batch = (
            self._folder,
            self._keys_of(batch),
            self._with_month(batch),
        )
        if not batch_keys.size:
            return 0
        stored_df = directory.read()
        fingerprint = self._content(batch, batch_keys.held_in(stored_df))
        match_columns = [*self.key, _MONTH_COLUMN, "content"]
        source_df, target_df = (
            df.withColumn("content", fingerprint)
            for df in (batch, batch_keys.held_in(stored_df))
        )

        combined_df = source_df.select(*match_columns, lit(True).alias("comes")).union(
            target_df.select(*match_columns, lit(False))
        )
        count_exprs = count_if("comes").alias("wanted"), count_if(~col("comes")).alias(
            "held"
        )
        counts_df = combined_df.groupBy(*match_columns).agg(*count_exprs)
        source_count = col("wanted")
        in_target = col("held") > 0
        predicates = (
            in_target & (source_count != col("held")),
            ~in_target,
            in_target,
            source_count > 0,
        )
        month_sets = counts_df.agg(
            *(
                collect_set(when(predicate, col(_MONTH_COLUMN)))
                for predicate in predicates
            )
        ).first()
        stale_partitions, insert_partitions, target_partitions, source_partitions = (
            {f"{_MONTH_COLUMN}={month}" for month in months} for months in month_sets
        )

        retained_df = self._without(
            stored_df.filter(directory.lies_in(stale_partitions)), batch_keys
        )
        if append_partitions := insert_partitions - stale_partitions:
            inserts_df = (
                source_df.join(target_df, match_columns, "left_anti")
                if append_partitions & target_partitions
                else source_df
            )
            directory.append(
                inserts_df.filter(directory.lies_in(append_partitions)).select(
                    *batch.columns
                )
            )
        if empty_partitions := stale_partitions - source_partitions:
            empty_partitions -= directory.sizes_of(
                retained_df.filter(directory.lies_in(empty_partitions))
            ).keys()
        if stale_partitions:
            directory.replace(
                batch.unionByName(retained_df).filter(
                    directory.lies_in(stale_partitions)
                ),
                empty_partitions,
            )
        return batch_keys.size

    def _content(self, source_df: DataFrame, target_df: DataFrame) -> Column:
        """Build a row fingerprint: an expensive hash where the two time ranges overlap, otherwise the time value."""
        is_timestamp = self.schema[self.time_column].dataType == TIMESTAMP
        epoch_time = (unix_micros if is_timestamp else unix_date)(self.time_column)
        min_times, max_times = zip(
            *(
                df.agg(F.min(epoch_time), F.max(epoch_time)).first()
                for df in (source_df, target_df)
            )
        )
        if None in min_times or max(min_times) > min(max_times):
            return epoch_time
        # Also hash the JSON form to distinguish rows that differ only in the position of their nulls.
        row_hash = xxhash64(*self.schema.names, to_json(struct(*self.schema.names)))
        return when(
            epoch_time.between(max(min_times), min(max_times)), row_hash
        ).otherwise(epoch_time)

    def _keys_of(self, batch: DataFrame) -> _BatchKeys:
        stats_exprs = (
            count("*"),
            zeroifnull(F.sum(estimate_broadcast_row_bytes(*self.key))),
            F.min(self.key[0]),
            F.max(self.key[0]),
        )
        row_count, size_in_bytes, min_key, max_key = batch.agg(*stats_exprs).first()
        keys_df = broadcast_if_small(batch.select(*self.key), size_in_bytes)
        return _BatchKeys(
            keys_df,
            row_count,
            size_in_bytes,
            col(self.key[0]).between(lit(min_key), lit(max_key)),
        )

    def _without(self, stored_df: DataFrame, excluded_keys: _BatchKeys) -> DataFrame:
        """Drop rows with the given keys, shuffling rows only if neither the excluded nor the retained keys can be broadcast."""
        retained_df = stored_df.join(excluded_keys.rows, list(self.key), "left_anti")
        if excluded_keys.size_in_bytes <= BROADCAST_BYTES:
            return retained_df
        retained_keys = self._keys_of(
            cut_lineage(retained_df.select(*self.key).distinct())
        )
        if retained_keys.size_in_bytes > BROADCAST_BYTES:
            return retained_df
        join_condition = [
            col(f"stored.{name}").eqNullSafe(col(f"staying.{name}"))
            for name in self.key
        ]
        return stored_df.alias("stored").join(
            retained_keys.rows.alias("staying"), join_condition, "left_semi"
        )

    def _refuse_undated(self, df: DataFrame) -> None:
        """Raise if ``time_column`` contains nulls. For Parquet input, file statistics avoid a full scan."""
        if df.filter(isnull(self.time_column)).count():
            raise ValueError(
                f"rows for {self.path} lack a {_MONTH_COLUMN}, since their {self.time_column} is null"
            )

    def _with_month(self, df: DataFrame) -> DataFrame:
        is_timestamp = self.schema[self.time_column].dataType == TIMESTAMP
        partition_date = (
            utc_date(self.time_column) if is_timestamp else col(self.time_column)
        )
        return df.select(
            *self.schema.names, month_key(partition_date).alias(_MONTH_COLUMN)
        )
