"""Read the bulk snapshot: plain or zipped JSON Lines with one object per paper."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paperlake.functions.json_lines import parse_object, extract_typed_fields
from paperlake.operators.frames import with_pushdown_barrier
from paperlake.schemas import SNAPSHOT_ENTRY, build_schema
from paperlake.scope import MonthRange
from paperlake.sources.archives import read_zipped_lines

# Source JSON keys for the columns that are renamed on read.
_JSON_KEYS = {"paper_id": "id", "journal_ref": "journal-ref", "report_no": "report-no"}
_JSON_ENTRY_SCHEMA = build_schema(
    **{
        _JSON_KEYS.get(field.name, field.name): field.dataType
        for field in SNAPSHOT_ENTRY
    }
)

_MAX_PREFILTER_YEARS = 5


def read_snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``line`` values from a file, directory or glob. Paths ending in ``.zip`` are read as archives."""
    if path.endswith(".zip"):
        return read_zipped_lines(spark, path)
    return spark.read.text(path, lineSep="\n").toDF("line")


def prefilter_lines(
    lines_df: DataFrame, categories: Sequence[str], period: MonthRange
) -> DataFrame:
    """Drop raw lines that contain none of the categories or, for short periods, none of the years.

    A substring search is much cheaper than parsing. Lines with Unicode-escaped ASCII characters are
    always kept, because the escapes could hide a match.
    """

    def contains_any(substrings: Iterable[str]) -> Column:
        return reduce(
            or_,
            (col("line").contains(substring) for substring in substrings),
            lit(False),
        )

    may_match = contains_any(categories)
    years = range(period.first // 100, period.last // 100 + 1)
    if len(years) <= _MAX_PREFILTER_YEARS:
        may_match &= contains_any(f" {year:04d} " for year in years)
    return lines_df.filter(may_match | col("line").rlike(r"\\u00[2-7]"))


def with_entry_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each line and add its fields as typed columns. ``paper_id`` is null for invalid lines."""
    parsed_df = with_pushdown_barrier(
        lines_df, "parsed", parse_object("line", _JSON_ENTRY_SCHEMA)
    )
    typed_df = parsed_df.select(
        *lines_df.columns, *extract_typed_fields("parsed", _JSON_ENTRY_SCHEMA)
    )
    return typed_df.toDF(*lines_df.columns, *SNAPSHOT_ENTRY.names)


def parse_entries(lines_df: DataFrame) -> DataFrame:
    """Parse each valid line into a typed entry, preserving all input columns except ``line``.

    A line is skipped if it is blank, is not a single JSON object, has no id or has a field of the wrong type.
    """
    return with_entry_fields(lines_df).filter(col("paper_id").isNotNull()).drop("line")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot entries, skipping invalid lines instead of failing the job."""
    return parse_entries(read_snapshot_lines(spark, path))
