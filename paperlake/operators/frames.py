"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown, so that downstream filters don't recompute it.

    The optimizer inlines a projected expression into every filter that it pushes down, but it does not
    push a filter through the generator that produces the column.
    """
    return df.withColumn(col_name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
