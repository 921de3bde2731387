"""Ingestion metrics and reconciliation across the sources, the lake and the papers table.

Sources are compared with a union followed by a group-by on ID. Partial aggregation then collapses
duplicates before the shuffle, which a join on a skewed key would not do.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    greatest,
    isnull,
    lit,
    size,
    struct,
    when,
)

from paperlake.functions.dates import parse_rfc2822_date, month_key, utc_date
from paperlake.functions.papers import (
    parse_paper_id,
    parse_entry_version,
    has_any_category,
)
from paperlake.functions.text import empty_if_null, strip
from paperlake.operators.derive import reject_reason
from paperlake.operators.frames import union_by_name
from paperlake.operators.normalize import first_category, version_time
from paperlake.schemas import LAKE_PARTITION
from paperlake.scope import TRACKED_CATEGORIES, MonthRange
from paperlake.sources.snapshot import with_entry_fields


def count_line_outcomes(
    lines: DataFrame, period: MonthRange, categories: Sequence[str] = TRACKED_CATEGORIES
) -> DataFrame:
    """Count the snapshot lines a backfill keeps, and the lines it drops for each reason."""
    published_date = parse_rfc2822_date(version_time(col("versions"), 0))
    ordered_conditions = {
        "blank": strip("line") == "",
        "malformed": col("paper_id").isNull(),
        "other_category": ~empty_if_null(first_category(col("categories"))).isin(
            list(categories)
        ),
        "no_date": published_date.isNull(),
        "outside_period": ~period.covers(month_key(published_date)),
        "kept": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in ordered_conditions.items())
    )
    counts = (
        with_entry_fields(lines)
        .select(outcome.alias("outcome"))
        .agg(
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ordered_conditions
            )
        )
    )
    return counts.unpivot([], list(ordered_conditions), "outcome", "line_count")


def load_counts(records: DataFrame) -> DataFrame:
    """Count input partitions and rows read, rejected and staged for each monthly load and the bulk load."""
    counts_by_id = records.groupBy(
        *LAKE_PARTITION.names,
        when(reject_reason().isNull(), col("paper_id")).alias("staged_id")
    ).agg(count("*").alias("rows"))
    metrics = [
        size(collect_set(struct(*LAKE_PARTITION.names)))
        .cast("long")
        .alias("file_count"),
        coalesce(F.sum("rows"), lit(0)).alias("rows_read"),
        coalesce(F.sum(when(isnull("staged_id"), col("rows"))), lit(0)).alias(
            "rows_rejected"
        ),
        count_distinct("staged_id").alias("rows_staged"),
    ]
    monthly_counts = counts_by_id.groupBy(
        format_string("%06d", "yyyymm").alias("batch")
    ).agg(*metrics)
    return monthly_counts.unionByName(
        counts_by_id.agg(lit("bulk").alias("batch"), *metrics)
    )


def lake_gaps(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count the papers in ``expected`` that are missing from each category-month partition of the lake.

    A backfill skips existing partitions, so it only repairs a partial one when forced.
    """
    keys = [*LAKE_PARTITION.names, "paper_id"]
    combined = union_by_name(
        [
            expected.select(*keys, lit(False).alias("in_lake")),
            actual.select(*keys, lit(True).alias("in_lake")),
        ]
    )
    presence_flags = combined.groupBy(*keys).agg(
        bool_or(~col("in_lake")).alias("expected"), bool_or("in_lake").alias("present")
    )
    missing_count = count_if(col("expected") & ~col("present"))
    status = (
        when(~bool_or("present"), "absent")
        .when(missing_count > 0, "partial")
        .otherwise("complete")
    )
    return presence_flags.groupBy(*LAKE_PARTITION.names).agg(
        count_if("expected").alias("snapshot_papers"),
        count_if(col("present") & col("paper_id").isNotNull()).alias("lake_papers"),
        missing_count.alias("missing_papers"),
        status.alias("status"),
    )


def reconcile_sources(
    snapshot: DataFrame,
    feed_results: DataFrame,
    papers: DataFrame,
    categories: Sequence[str] = TRACKED_CATEGORIES,
) -> DataFrame:
    """Compare each paper's highest version across the snapshot, the feed and the papers table."""
    snapshot_records = snapshot.filter(col("primary_category").isin(list(categories)))
    feed_records = feed_results.filter(has_any_category(categories))
    combined = union_by_name(
        [
            snapshot_records.select(
                "paper_id", col("version").alias("snapshot_version")
            ),
            feed_records.select(
                parse_paper_id().alias("paper_id"),
                parse_entry_version().alias("feed_version"),
            ),
            papers.select(
                "paper_id",
                col("version").alias("stored_version"),
                lit(True).alias("stored"),
            ),
        ]
    )
    versions = combined.groupBy("paper_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    latest_source_version = greatest("snapshot_version", "feed_version")
    status = (
        when(isnull("stored"), "missing")
        .when(latest_source_version.isNull(), "stored_only")
        .when(latest_source_version > coalesce("stored_version", lit(0)), "behind")
        .otherwise("current")
    )
    return versions.withColumn("status", status).drop("stored")


def late_arrivals(
    feed_results: DataFrame,
    papers: DataFrame,
    categories: Sequence[str] = TRACKED_CATEGORIES,
) -> DataFrame:
    """Return papers first fetched after their publication month ended, which month-to-date runs miss."""
    arrivals = (
        feed_results.filter(has_any_category(categories))
        .groupBy(parse_paper_id().alias("paper_id"))
        .agg(
            F.min("published").alias("published"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    published_date = utc_date("published")
    fetched_date = utc_date("first_fetched_at")
    late_papers = arrivals.filter(month_key(fetched_date) > month_key(published_date))
    return (
        late_papers.withColumn("days_late", datediff(fetched_date, published_date))
        .join(
            papers.select("paper_id", lit(True).alias("is_stored")), "paper_id", "left"
        )
        .fillna({"is_stored": False})
    )
