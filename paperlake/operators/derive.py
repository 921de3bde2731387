"""Conform lake records to the paper schema."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, month, when

from paperlake.functions.dates import parse_date_prefix, year_of
from paperlake.functions.papers import has_code, is_survey
from paperlake.functions.text import empty_if_null
from paperlake.schemas import PAPER


def reject_reason() -> Column:
    """Return the reason a lake record fails validation, or null if it is valid."""
    is_unparseable = (empty_if_null("published") != "") & parse_date_prefix(
        col("published")
    ).isNull()
    return when(col("paper_id").isNull(), "no_paper_id").when(
        is_unparseable, "unreadable_published"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``derive_papers`` rejects, unchanged except for an added ``reason`` column."""
    return records.withColumn("reason", reject_reason()).filter(
        col("reason").isNotNull()
    )


def derive_papers(
    records: DataFrame, as_of: date | None = None, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each valid record to the paper schema, followed by the ``keep`` columns.

    Dates are parsed without time zone conversion. A missing publication date defaults to ``as_of``,
    or to today in UTC if that is not given; a missing or unparseable update date becomes null.
    """
    return with_paper_columns(records.filter(reject_reason().isNull()), as_of).select(
        *PAPER.names, *keep
    )


def with_paper_columns(records: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the columns that ``derive_papers`` computes, without filtering out invalid records."""
    date_columns = {
        "date_published": coalesce(
            parse_date_prefix(col("published")), lit(as_of or datetime.now(UTC).date())
        ),
        "date_updated": parse_date_prefix(col("updated")),
    }
    return with_derived_columns(records.withColumns(date_columns))


def with_derived_columns(papers: DataFrame) -> DataFrame:
    """Add the submission year and month and the ``has_code`` and ``is_survey`` flags."""
    return papers.withColumns(
        {
            "submission_year": year_of("date_published"),
            "submission_month": month("date_published").cast("long"),
            "has_code": has_code(),
            "is_survey": is_survey(),
        }
    )
