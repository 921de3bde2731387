"""Deduplication and version comparison of paper records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from paperlake.functions.dates import month_key
from paperlake.operators.derive import derive_papers, reject_reason, with_paper_columns
from paperlake.operators.ranking import greatest_per_key
from paperlake.schemas import BASE_PAPER, PAPER

# Deduplication precedence: the greatest row by these columns is kept. Nulls sort lowest.
FRESHNESS_COLUMNS = ("date_updated", "version")
LATEST_UPDATE_ORDER = (*FRESHNESS_COLUMNS, "yyyymm", "lake_category")
LATEST_FILE_MONTH_ORDER = ("yyyymm", *FRESHNESS_COLUMNS, "lake_category")
LATEST_FETCH_ORDER = ("fetched_at", *FRESHNESS_COLUMNS)

# Break remaining ties on content, so the result does not depend on input row order.
CONTENT_COLUMNS = (
    "title",
    "abstract",
    "authors",
    "primary_category",
    "all_categories",
    "doi",
    "journal_ref",
    "comment",
    "date_published",
)


def latest_papers(
    records: DataFrame,
    precedence: Sequence[str] = LATEST_UPDATE_ORDER,
    as_of: date | None = None,
) -> DataFrame:
    """Derive paper rows from records and deduplicate them by ``paper_id``."""
    source_cols = [name for name in precedence if name not in PAPER.names]
    papers = derive_papers(records, as_of, keep=source_cols)
    return greatest_per_key(papers, "paper_id", [*precedence, *CONTENT_COLUMNS]).select(
        *PAPER.names
    )


def latest_papers_and_rejects(
    records: DataFrame, precedence: Sequence[str], as_of: date | None = None
) -> DataFrame:
    """Return a row per ``paper`` of ``latest_papers`` and per ``reject`` with its reason, in a single pass."""
    derived = with_paper_columns(records, as_of).withColumn("reason", reject_reason())
    sort_cols = dict.fromkeys([*precedence, *CONTENT_COLUMNS, *PAPER.names])
    is_rejected = isnotnull("reason")
    classified = derived.select(
        when(~is_rejected, struct(*sort_cols)).alias("paper"),
        when(is_rejected, struct(*records.columns, "reason")).alias("reject"),
        when(is_rejected, monotonically_increasing_id()).alias("copy"),
    )
    deduplicated = classified.groupBy("paper.paper_id", "reject", "copy").agg(
        F.max("paper").alias("paper")
    )
    return deduplicated.select("paper", "reject")


def _join_stored(
    batch: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return batch.join(
        stored.select("paper_id", struct(*columns).alias("stored")), "paper_id", "left"
    )


def _is_older() -> Column:
    """Check if the incoming row is older than the stored one. False for new papers, whose stored columns are null."""
    return struct(*FRESHNESS_COLUMNS) < struct(
        *(col("stored")[name].alias(name) for name in FRESHNESS_COLUMNS)
    )


def find_stale_ids(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ids of incoming papers that are older than their latest stored row.

    An interrupted merge can leave duplicate papers, so the stored side is deduplicated first.
    """
    latest_stored = greatest_per_key(
        stored.select("paper_id", *FRESHNESS_COLUMNS), "paper_id", FRESHNESS_COLUMNS
    )
    return (
        _join_stored(batch, latest_stored, FRESHNESS_COLUMNS)
        .filter(_is_older())
        .select("paper_id")
    )


def preview_merge(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run a merge and return the action for each paper in ``batch``. Nothing is written."""
    compare_cols = sorted(name for name in BASE_PAPER.names if name != "paper_id")
    stored_row = col("stored")
    diff_exprs = [
        when(stored_row.isNotNull() & ~col(name).eqNullSafe(stored_row[name]), name)
        for name in compare_cols
    ]
    joined = _join_stored(batch, stored, compare_cols)
    joined = joined.withColumn("changed_columns", array_compact(array(*diff_exprs)))
    action = when(stored_row.isNull(), "insert").when(
        size("changed_columns") > 0, "update"
    )
    month_changed = month_key("date_published") != month_key(
        stored_row["date_published"]
    )
    return joined.select(
        "paper_id",
        action.otherwise("unchanged").alias("action"),
        "changed_columns",
        _is_older().alias("is_older"),
        coalesce(month_changed, lit(False)).alias("moves_month"),
    )
