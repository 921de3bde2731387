"""Column expressions shared by the corpus operators."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def is_finite(vector: Column | str) -> Column:
    """Return whether an ``array<double>`` is non-null and contains no null, NaN or infinity. Never returns null."""
    non_finite = array(lit(math.nan), lit(math.inf), lit(-math.inf))
    return coalesce(~arrays_overlap(vector, non_finite), lit(False))


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a ``document`` join key from the id and a hash of the content columns.

    Unlike the id alone, it is safe to join on: it is never null, and it distinguishes
    different documents with duplicate or null ids.
    """
    return struct(
        col(id_column).alias("id"), xxhash64(*content_columns).alias("content")
    ).alias("document")


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return documents.select(key, struct("*").alias("row"))


def unpack_rows(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding ``fields`` or replacing columns of the same name."""
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
