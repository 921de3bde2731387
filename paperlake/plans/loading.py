"""Jobs that load lake records into the paper table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from paperlake.operators.versions import (
    LATEST_FILE_MONTH_ORDER,
    LATEST_UPDATE_ORDER,
    find_stale_ids,
    latest_papers_and_rejects,
)
from paperlake.plans.warehouse import Warehouse
from paperlake.runtime import materialised
from paperlake.scope import ALL_MONTHS, TRACKED_CATEGORIES, MonthRange
from paperlake.sources.tables import MonthlyTable


def upsert_papers(
    table: MonthlyTable, batch: DataFrame, *, only_if_newer: bool = False
) -> int:
    """Upsert a batch with one row per paper and return the number of rows merged.

    An incoming row overwrites every column of the stored row, including with nulls. Older rows also
    overwrite unless ``only_if_newer`` is set. No rows are deleted.
    """
    with materialised(batch) as staged:
        return _merge_staged(table, staged, only_if_newer)


def load_lake(
    warehouse: Warehouse,
    period: MonthRange = ALL_MONTHS,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    monthly: bool = False,
    only_if_newer: bool = False,
    as_of: date | None = None,
) -> int:
    """Merge a period's lake partitions into the paper table and return the number of papers merged.

    Keeps the most recently updated record per paper. With ``monthly``, the latest partition month takes
    precedence, so a single merge is equivalent to loading month by month. Invalid records are quarantined
    in ``warehouse.rejected``, replacing earlier rejects from the same partitions.
    """
    warehouse.lake.recover()
    warehouse.rejected.recover()
    warehouse.papers.open_for_writing()
    if not (partitions := warehouse.lake.partitions(categories, period)):
        return 0
    precedence = LATEST_FILE_MONTH_ORDER if monthly else LATEST_UPDATE_ORDER
    with materialised(
        latest_papers_and_rejects(
            warehouse.lake.read(categories, period), precedence, as_of
        )
    ) as staged:
        papers, rejects = (
            staged.filter(isnotnull(name)).select(f"{name}.*")
            for name in ("paper", "reject")
        )
        stale_partitions = partitions.intersection(
            warehouse.rejected.sizes_of(warehouse.rejected.read())
        )
        warehouse.rejected.replace(
            rejects,
            stale_partitions
            and stale_partitions - warehouse.rejected.sizes_of(rejects).keys(),
        )
        return _merge_staged(warehouse.papers, papers, only_if_newer)


def load_month(
    warehouse: Warehouse,
    start_date: date,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    as_of: date | None = None,
) -> int:
    """Merge the lake partitions for the month containing ``start_date``. No-op if there are none."""
    return load_lake(
        warehouse, MonthRange.month_of(start_date), categories, as_of=as_of
    )


def _merge_staged(table: MonthlyTable, batch: DataFrame, only_if_newer: bool) -> int:
    if not only_if_newer:
        return table.merge(batch)
    table.open_for_writing()
    with materialised(find_stale_ids(batch, table.read())) as stale_ids:
        return table.merge(batch.join(stale_ids, "paper_id", "left_anti"))
