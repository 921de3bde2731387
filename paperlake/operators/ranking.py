"""Ranking and deduplication within groups, without requiring any group to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from paperlake.runtime import cut_lineage

# Number of low bits in which monotonically_increasing_id stores the row offset within a partition.
_ROW_OFFSET_BITS = 33


def greatest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. This uses an aggregation, so each map task shuffles one row per key regardless of
    the number of duplicates, and streaming DataFrames are supported.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    max_rows = df.groupBy(key).agg(F.max(struct(*sort_cols)).alias("winner"))
    return max_rows.select(key, "winner.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Below ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so a task receives at
    most ``limit`` rows per group from each map task. Larger limits fall back to ``with_row_number``.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_row_number(df, group_cols, order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, or a global one if ``group_cols`` is empty.

    The sort range-partitions the rows, so a large group spans many partitions. The window runs only over
    each group's per-partition row counts, to compute the starting offsets.
    """
    sorted_df = cut_lineage(
        df.orderBy(*group_cols, *order_by).withColumn(
            "_place", monotonically_increasing_id()
        )
    ).withColumns(
        {
            "_group": struct(lit(0), *group_cols),
            "_slice": shiftright("_place", _ROW_OFFSET_BITS),
        }
    )
    partition_stats = sorted_df.groupBy("_group", "_slice").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - col("_size")
    offsets = partition_stats.select(
        "_group", "_slice", (rows_before - col("_first") + 1).alias("_shift")
    )
    return sorted_df.join(offsets, ["_group", "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col)
    )


def previous_year_value(value: Column | str, *group_cols: str) -> Column:
    """Return the group's value for the previous calendar year. Assumes one row per group and year."""
    return first(value).over(
        Window.partitionBy(*group_cols).orderBy("year").rangeBetween(-1, -1)
    )
