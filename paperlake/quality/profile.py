"""Schema, row count and partition profiling for warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct
from pyspark.sql.types import ArrayType, StructField

from paperlake.operators.frames import union_by_name
from paperlake.sources.tables import MonthlyTable

# Profiles use SQL warehouse type names. Unmapped types keep their Spark name.
_WAREHOUSE_TYPES = {"LONG": "INTEGER", "DOUBLE": "FLOAT", "STRUCT": "RECORD"}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its type, its mode and the table's row count."""
    return union_by_name(
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"),
            inline(array(*map(_describe_field, df.schema))),
            "row_count",
        )
        for name, df in tables.items()
    )


def partition_layout(table: MonthlyTable) -> DataFrame:
    """Return each monthly partition's row count, time range and leading cluster key cardinality, to detect skew."""
    cluster_column = table.cluster_by[0]
    return (
        table.read_with_month()
        .groupBy("yyyymm")
        .agg(
            count("*").alias("row_count"),
            F.min(table.time_column).alias("earliest"),
            F.max(table.time_column).alias("latest"),
            count_distinct(cluster_column).alias("cluster_count"),
        )
    )


def _describe_field(field: StructField) -> Column:
    is_array = isinstance(field.dataType, ArrayType)
    type_name = (
        (field.dataType.elementType if is_array else field.dataType).typeName().upper()
    )
    return struct(
        lit(field.name).alias("column_name"),
        lit(_WAREHOUSE_TYPES.get(type_name, type_name)).alias("field_type"),
        lit("REPEATED" if is_array else "NULLABLE").alias("field_mode"),
    )
