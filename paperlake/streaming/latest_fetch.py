"""Track the latest fetched record for each paper, even when feed rows arrive out of order.

The streaming state holds only each paper's latest fetch time, the first batch containing that fetch and its
publication months. Full records bypass the state store and are joined to the state rows in each micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    isnotnull,
    struct,
    unix_micros,
)

from paperlake.functions.dates import month_key
from paperlake.functions.papers import has_any_category
from paperlake.operators.derive import derive_papers
from paperlake.operators.frames import union_by_name
from paperlake.operators.normalize import normalize_feed_results
from paperlake.operators.ranking import greatest_per_key
from paperlake.operators.versions import (
    CONTENT_COLUMNS,
    FRESHNESS_COLUMNS,
    LATEST_FETCH_ORDER,
)
from paperlake.schemas import PAPER
from paperlake.sources.tables import MonthlyTable


def build_stateful_updates(feed_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return a stream of incoming papers, unioned with one state row per paper."""
    papers_df = derive_papers(
        normalize_feed_results(
            feed_df.filter(has_any_category(categories)), keep=["fetched_at"]
        ),
        keep=["fetched_at"],
    )
    batch_marker = -unix_micros(current_timestamp())
    state_df = (
        papers_df.withColumn("first_batch", batch_marker)
        .groupBy("paper_id")
        .agg(
            F.max(struct("fetched_at", "first_batch")).alias("latest"),
            collect_set(month_key("date_published")).alias("months"),
        )
    )
    is_from_earlier_batch = (col("latest.first_batch") != batch_marker).alias(
        "came_earlier"
    )
    return union_by_name(
        [
            papers_df,
            state_df.select(
                "paper_id", "latest.fetched_at", "months", is_from_earlier_batch
            ),
        ]
    )


def upsert_latest(batch_df: DataFrame, table: MonthlyTable) -> None:
    """Upsert a micro-batch from ``build_stateful_updates``, skipping records superseded by a later fetch.

    The table is read only when a fetch time ties with an earlier batch, so that row content can break the tie.
    """
    is_state_row = isnotnull("months")
    incoming_df = batch_df.filter(~is_state_row).select(*PAPER.names, "fetched_at")
    state_df = batch_df.filter(is_state_row).select(
        "paper_id", "fetched_at", "came_earlier"
    )
    latest_df = greatest_per_key(
        incoming_df, "paper_id", [*LATEST_FETCH_ORDER, *CONTENT_COLUMNS]
    ).join(state_df, ["paper_id", "fetched_at"])
    updates_df = latest_df.select(*PAPER.names)
    tied_df = latest_df.filter("came_earlier")
    if not tied_df.isEmpty():
        updates_df = greatest_per_key(
            updates_df.unionByName(table.read_keys(tied_df)),
            "paper_id",
            [*FRESHNESS_COLUMNS, *CONTENT_COLUMNS],
        )
    table.amend(updates_df)


def get_affected_months(batch_df: DataFrame) -> list[int]:
    """Return all current and previous publication months of the papers in the batch."""
    return (
        batch_df.select(explode("months").alias("month"))
        .agg(collect_set("month"))
        .first()[0]
    )
