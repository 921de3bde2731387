"""Reports computed directly from raw snapshot entries, without ingesting them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, datediff, median

from paperlake.functions.dates import parse_date_prefix, parse_rfc2822_date, year_of
from paperlake.operators.derive import derive_papers
from paperlake.operators.models import with_categories
from paperlake.operators.normalize import (
    assign_snapshot_partitions,
    normalize_snapshot_entries,
    version_time,
)
from paperlake.operators.ranking import greatest_per_key
from paperlake.operators.versions import LATEST_UPDATE_ORDER
from paperlake.reports.dashboard import TREND_YEARS, yearly_counts
from paperlake.schemas import LAKE_PARTITION
from paperlake.scope import TRACKED_CATEGORIES, MonthRange


def snapshot_trend(
    entries: DataFrame,
    taxonomy: DataFrame,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    years: tuple[int, int] = TREND_YEARS,
) -> DataFrame:
    """Count papers per year and category, matching what the dashboard would show after ingesting the snapshot.

    Only date, version, month and category affect how a paper is counted, so deduplication shuffles just those.
    """
    month_range = MonthRange(years[0] * 100 + 1, years[1] * 100 + 12)
    partitioned_records = assign_snapshot_partitions(
        normalize_snapshot_entries(entries), categories, month_range
    )
    papers = derive_papers(partitioned_records, keep=LAKE_PARTITION.names).select(
        "paper_id",
        *LATEST_UPDATE_ORDER,
        "primary_category",
        col("submission_year").alias("year")
    )
    latest_papers = with_categories(
        greatest_per_key(papers, "paper_id", LATEST_UPDATE_ORDER), taxonomy
    )
    return yearly_counts(latest_papers.withColumnRenamed("category_name", "category"))


def revision_stats(entries: DataFrame) -> DataFrame:
    """Compute the number of revised papers and the median days to first revision per category and year.

    Papers are deduplicated to the entry with the most versions, breaking ties by highest ``line_id``. The
    median is exact; Spark keeps one counter per distinct number of days, regardless of group size.
    """
    published_date = parse_date_prefix(col("published"))
    version_histories = normalize_snapshot_entries(
        entries, keep=["line_id", "versions"]
    ).select(
        "paper_id",
        "version",
        "line_id",
        "primary_category",
        year_of(published_date).alias("year"),
        datediff(
            parse_rfc2822_date(version_time(col("versions"), 1)), published_date
        ).alias("days"),
    )
    return (
        greatest_per_key(version_histories, "paper_id", ["version", "line_id"])
        .groupBy("primary_category", "year")
        .agg(
            count("*").alias("paper_count"),
            count_if(col("version") > 1).alias("revised_papers"),
            avg("version").alias("mean_versions"),
            median("days").alias("median_days"),
        )
    )
