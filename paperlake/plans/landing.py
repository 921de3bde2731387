"""Jobs that land the snapshot and the feed in the lake. Both return each partition's size and write status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paperlake.operators.normalize import (
    assign_snapshot_partitions,
    assign_feed_partitions,
    normalize_snapshot_entries,
)
from paperlake.scope import TRACKED_CATEGORIES, MonthRange, SubmissionWindow
from paperlake.sources.lake import Lake
from paperlake.sources.snapshot import (
    prefilter_lines,
    parse_entries,
    read_snapshot_lines,
)


def land_snapshot(
    lake: Lake,
    snapshot_path: str,
    period: MonthRange,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    force: bool = False,
    given_name_first: bool = False,
) -> DataFrame:
    """Write a period's snapshot records to the lake, partitioned by primary category and month.

    Existing partitions are skipped, even if incomplete, unless ``force`` is set.
    """
    lines = prefilter_lines(
        read_snapshot_lines(lake.spark, snapshot_path), categories, period
    )
    records = normalize_snapshot_entries(
        parse_entries(lines), given_name_first=given_name_first
    )
    return lake.write(
        assign_snapshot_partitions(records, categories, period), force=force
    )


def land_feed(
    lake: Lake,
    results: DataFrame,
    window: SubmissionWindow,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    limit: int = 0,
    force: bool = False,
    output_path: str | None = None,
) -> DataFrame:
    """Write a window's feed results to the lake, partitioned by queried category and the window's start month.

    Existing partitions are skipped unless ``force`` is set, and nothing is written if no results match.
    If ``output_path`` is given, records are written there instead and always overwrite existing partitions.
    """
    records = assign_feed_partitions(results, window, categories, limit)
    if output_path is not None:
        return Lake(lake.spark, output_path).write(records, force=True)
    return lake.write(records, force=force)
