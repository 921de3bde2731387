"""Manually maintained CSV seed files: the category taxonomy and the list of keyword titles."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.functions.text import null_if_empty
from paperlake.schemas import TAXONOMY

# RFC 4180: header row, embedded quotes doubled, and whitespace preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads a quoted empty string as null unless nullValue is set to something else.
_SENTINEL_CHAR = "\uffff"

# Short header aliases accepted in taxonomy files.
_TAXONOMY_HEADERS = {"group": "category_group", "name": "category_name"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns to a new directory as CSV that round-trips through ``read_csv``."""
    df.write.options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking names from the header. Quoted values may span multiple lines."""
    reader = spark.read.options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, nullValue=_SENTINEL_CHAR
    )


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read the taxonomy, resolving columns by name. Empty strings in non-key columns become null."""
    df = read_csv(spark, path).withColumnsRenamed(_TAXONOMY_HEADERS)
    key_column, *attribute_columns = TAXONOMY.names
    return df.select(
        key_column, *(null_if_empty(name).alias(name) for name in attribute_columns)
    )


def read_keyword_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``title`` column of a task list, ignoring other columns."""
    return read_csv(spark, path).select("title")
