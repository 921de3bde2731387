"""Live feed metrics. Each job updates its table after every micro-batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    sort_array,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from paperlake.functions.dates import utc_date
from paperlake.functions.papers import (
    parse_paper_id,
    parse_entry_version,
    has_code,
    is_published,
)
from paperlake.runtime import create_local_dataframe
from paperlake.schemas import DATE, DOUBLE, LONG, PAPER, STRING, TIMESTAMP, build_schema
from paperlake.scope import TRACKED_CATEGORIES
from paperlake.sources.tables import MonthlyTable
from paperlake.streaming.latest_fetch import (
    build_stateful_updates,
    upsert_latest,
    get_affected_months,
)
from paperlake.streaming.micro_batches import StreamRunner

_DAILY_COUNT_KEY = ("submission_date", "listed_category")
_DAILY_COUNT_SCHEMA = build_schema(
    submission_date=DATE, listed_category=STRING, paper_count=LONG
)
_MONTHLY_COUNT_SCHEMA = build_schema(
    month=DATE, primary_category=STRING, papers=LONG, with_code=LONG, published=LONG
)
_REVISION_SCHEMA = build_schema(
    paper_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    versions=ArrayType(LONG),
    code_seen=TIMESTAMP,
    journal_seen=TIMESTAMP,
)
_ALERT_KEY = ("paper_id", "query_id")
_ALERT_SCHEMA = build_schema(
    query_id=LONG, paper_id=STRING, first_matched_at=TIMESTAMP, best_similarity=DOUBLE
)


class LiveTables:
    """Output tables of the monitoring streams, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.daily_counts = MonthlyTable(
            spark,
            f"{root}/daily_submissions",
            _DAILY_COUNT_SCHEMA,
            "submission_date",
            key=_DAILY_COUNT_KEY,
        )
        self.feed_papers = MonthlyTable(
            spark, f"{root}/feed_papers", PAPER, "date_published", ("paper_id",)
        )
        self.month_counts = MonthlyTable(
            spark,
            f"{root}/scorecard_counts",
            _MONTHLY_COUNT_SCHEMA,
            "month",
            key=("month",),
        )
        self.revisions = MonthlyTable(
            spark, f"{root}/paper_revisions", _REVISION_SCHEMA, "first_seen"
        )
        self.alerts = MonthlyTable(
            spark,
            f"{root}/search_alerts",
            _ALERT_SCHEMA,
            "first_matched_at",
            key=_ALERT_KEY,
            combine=fold_alerts,
        )

    def scorecards(self) -> DataFrame:
        """Aggregate the stored monthly counts into a current scorecard per primary category."""
        counts_df = self.month_counts.read().filter(col("papers") > 0)
        return counts_df.groupBy("primary_category").agg(
            F.sum("papers").alias("total_papers"),
            (F.sum("with_code") / F.sum("papers")).alias("code_adoption_rate"),
            (F.sum("published") / F.sum("papers")).alias("published_rate"),
        )


def fold_alerts(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one alert per search and paper. Min and max are unaffected by duplicate matches."""
    return matches.groupBy("query_id", "paper_id").agg(
        F.min("first_matched_at").alias("first_matched_at"),
        F.max("best_similarity").alias("best_similarity"),
    )


def start_daily_counts(
    feed_df: DataFrame, tables: LiveTables, runner: StreamRunner
) -> StreamingQuery:
    """Count distinct papers per UTC submission date and listed category, without double-counting refetches."""
    submissions_df = feed_df.select(
        utc_date("published").alias("submission_date"),
        explode(array_compact("categories")).alias("listed_category"),
        parse_paper_id().alias("paper_id"),
    )
    counts_df = (
        submissions_df.dropDuplicates()
        .groupBy(*_DAILY_COUNT_KEY)
        .agg(count("*").alias("paper_count"))
    )
    tables.daily_counts.open_for_writing()
    return runner.start(counts_df, tables.daily_counts.amend)


def start_scorecards(
    feed_df: DataFrame,
    tables: LiveTables,
    runner: StreamRunner,
    categories: Sequence[str] = TRACKED_CATEGORIES,
) -> StreamingQuery:
    """Maintain scorecards per primary category, counting only the latest record for each paper.

    A revision can move a paper out of a category, and a streaming sum does not support retractions. Counts are
    therefore stored per month, and each batch recomputes only its papers' current and previous months.
    """

    def process_batch(batch_df: DataFrame) -> None:
        upsert_latest(batch_df, tables.feed_papers)
        affected_months = get_affected_months(batch_df)
        papers_df = tables.feed_papers.read_with_month().filter(
            col("yyyymm").isin(affected_months)
        )
        counts_df = papers_df.groupBy(
            trunc("date_published", "month"), "primary_category"
        ).agg(count("*"), count_if("has_code"), count_if(is_published()))
        # A zero-count row overwrites the stale counts of a month that no longer has any papers.
        zero_count_rows = [
            (date(*divmod(month, 100), 1), None, 0, 0, 0) for month in affected_months
        ]
        tables.month_counts.amend(
            create_local_dataframe(
                papers_df.sparkSession, zero_count_rows, _MONTHLY_COUNT_SCHEMA
            )
            .union(counts_df)
            .repartition(1)
        )

    tables.feed_papers.open_for_writing()
    return runner.start(build_stateful_updates(feed_df, categories), process_batch)


def start_revision_tracking(
    feed_df: DataFrame, tables: LiveTables, runner: StreamRunner
) -> StreamingQuery:
    """Track each paper's first and last fetch times, its versions, and when code or a journal record first appeared."""
    fetched_at = col("fetched_at")
    revisions_df = feed_df.groupBy(parse_paper_id().alias("paper_id")).agg(
        F.min(fetched_at).alias("first_seen"),
        F.max(fetched_at).alias("last_seen"),
        sort_array(collect_set(parse_entry_version())).alias("versions"),
        F.min(when(has_code(abstract="summary"), fetched_at)).alias("code_seen"),
        F.min(when(is_published(), fetched_at)).alias("journal_seen"),
    )
    tables.revisions.open_for_writing()
    return runner.start(revisions_df, tables.revisions.amend)
