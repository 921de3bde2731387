"""Normalize snapshot entries and feed results into lake records, and assign them to lake partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    substring,
    transform,
)

from paperlake.functions.dates import (
    parse_date_prefix,
    rfc2822_to_iso,
    month_key,
    utc_date,
    format_utc_timestamp,
)
from paperlake.functions.papers import (
    format_author_name,
    parse_paper_id,
    parse_entry_version,
    intersect_categories,
)
from paperlake.functions.text import null_if_empty, unwrap_lines, words
from paperlake.operators.frames import with_pushdown_barrier
from paperlake.operators.ranking import with_row_number, top_per_group
from paperlake.schemas import PARTITIONED_LAKE_RECORD
from paperlake.scope import MonthRange, SubmissionWindow, to_yyyymm


def first_category(categories: Column) -> Column:
    """Return the primary category: the first in a snapshot entry's space-separated list."""
    return get(words(categories), 0)


def version_time(versions: Column, index: int) -> Column:
    """Return the unparsed creation timestamp of the version at a zero-based index."""
    return get(versions, index)["created"]


def normalize_snapshot_entries(
    entries: DataFrame, *, keep: Sequence[str] = (), given_name_first: bool = False
) -> DataFrame:
    """Convert entries with a category and a parseable first version to lake records, ``keep`` columns first.

    Author names use the snapshot's "Family Given" order unless ``given_name_first`` is set.
    """
    primary_category = first_category(col("categories"))
    with_published = with_pushdown_barrier(
        entries.filter(primary_category.isNotNull()),
        "published",
        rfc2822_to_iso(version_time(col("versions"), 0)),
    )
    author_names = transform(
        "authors_parsed", lambda parts: format_author_name(parts, given_name_first)
    )
    return with_published.filter(col("published").isNotNull()).select(
        *keep,
        "paper_id",
        unwrap_lines("title").alias("title"),
        unwrap_lines("abstract").alias("abstract"),
        coalesce(author_names, array()).alias("authors"),
        primary_category.alias("primary_category"),
        words("categories").alias("all_categories"),
        "published",
        coalesce(null_if_empty("update_date"), substring("published", 1, 10)).alias(
            "updated"
        ),
        size("versions").cast("long").alias("version"),
        "doi",
        "journal_ref",
        col("comments").alias("comment"),
    )


def normalize_feed_results(
    results: DataFrame, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert feed results to lake records, ``keep`` columns first. Text is passed through unchanged."""
    return results.select(
        *keep,
        parse_paper_id().alias("paper_id"),
        "title",
        col("summary").alias("abstract"),
        col("authors.name").alias("authors"),
        "primary_category",
        col("categories").alias("all_categories"),
        format_utc_timestamp("published").alias("published"),
        utc_date("updated").cast("string").alias("updated"),
        parse_entry_version().alias("version"),
        "doi",
        "journal_ref",
        "comment",
    )


def assign_snapshot_partitions(
    records: DataFrame, categories: Sequence[str], period: MonthRange | None = None
) -> DataFrame:
    """Assign partitions by primary category and publication month (no UTC conversion), ignoring cross-listings."""
    partitioned = records.filter(
        col("primary_category").isin(list(categories))
    ).withColumns(
        {
            "lake_category": col("primary_category"),
            "yyyymm": month_key(parse_date_prefix(col("published"))),
        }
    )
    if period is not None:
        partitioned = partitioned.filter(period.covers(col("yyyymm")))
    return partitioned.select(*PARTITIONED_LAKE_RECORD.names)


def explode_listed_categories(
    results: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Explode each feed result into one row per matching category in ``categories``, as ``lake_category``."""
    return results.withColumn(
        "lake_category", explode(intersect_categories(categories))
    )


def earliest_submissions(
    results: DataFrame,
    window: SubmissionWindow,
    categories: Sequence[str],
    limit: int = 0,
) -> DataFrame:
    """Return the first ``limit`` papers submitted to each category within the window; 0 means no limit."""
    if limit < 0:
        raise ValueError("the result limit must not be negative")
    selected = explode_listed_categories(
        results.filter(window.covers(col("published"))), categories
    )
    papers = selected.groupBy("lake_category", parse_paper_id().alias("paper_id")).agg(
        F.min("published").alias("published")
    )
    order_by = ["published", "paper_id"]
    if limit:
        ranked = top_per_group(
            papers, ["lake_category"], order_by, limit, "submission_rank"
        )
    else:
        ranked = with_row_number(papers, ["lake_category"], order_by, "submission_rank")
    return ranked.select("lake_category", "submission_rank", "paper_id", "published")


def assign_feed_partitions(
    results: DataFrame,
    window: SubmissionWindow,
    categories: Sequence[str],
    limit: int = 0,
) -> DataFrame:
    """Return a window's feed records, assigned to partitions by queried category and window start month.

    A paper appears once per queried category that lists it, regardless of its own category and month. With a
    ``limit``, each category keeps only the results for its earliest papers.
    """
    selected = explode_listed_categories(
        results.filter(window.covers(col("published"))), categories
    )
    records = normalize_feed_results(selected, keep=["lake_category"])
    if limit:
        earliest = earliest_submissions(results, window, categories, limit)
        records = records.join(earliest, ["lake_category", "paper_id"], "left_semi")
    return records.withColumn("yyyymm", lit(to_yyyymm(window.start))).select(
        *PARTITIONED_LAKE_RECORD.names
    )
