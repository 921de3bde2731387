"""End-to-end flows from a source to the marts. Rerun an interrupted flow to recover."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from paperlake.functions.dates import month_key, utc_date
from paperlake.operators.normalize import explode_listed_categories
from paperlake.plans.landing import land_feed, land_snapshot
from paperlake.plans.loading import load_lake, load_month
from paperlake.plans.marts import build_marts, update_facts
from paperlake.plans.progress import Attempt
from paperlake.plans.warehouse import Warehouse
from paperlake.scope import TRACKED_CATEGORIES, MonthRange, SubmissionWindow

_ONE_DAY = timedelta(days=1)


def backfill(
    warehouse: Warehouse,
    snapshot_path: str,
    taxonomy: DataFrame,
    period: MonthRange,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    monthly: bool = False,
    force: bool = False,
    as_of: date | None = None,
) -> None:
    """Land a period of the snapshot, load that period's lake partitions and rebuild the marts."""
    land_snapshot(warehouse.lake, snapshot_path, period, categories, force=force)
    load_lake(warehouse, period, categories, monthly=monthly, as_of=as_of)
    build_marts(warehouse, taxonomy)


def refresh(
    warehouse: Warehouse,
    results: DataFrame,
    taxonomy: DataFrame,
    run_date: date,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    limit: int = 0,
    as_of: date | None = None,
) -> None:
    """Run the daily refresh: overwrite month-to-date lake data from the feed, load it and rebuild the marts.

    ``limit`` keeps only the earliest N papers per category; 0 means no limit.
    """
    _refresh_month(warehouse, results, run_date, categories, limit, as_of)
    build_marts(warehouse, taxonomy)


def refresh_facts(
    warehouse: Warehouse,
    results: DataFrame,
    run_date: date,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    limit: int = 0,
    as_of: date | None = None,
) -> None:
    """Run an incremental ``refresh`` of existing marts, rewriting only the changed monthly fact partitions.

    The taxonomy and the encoder input mart are unchanged from the last full build.
    """
    _refresh_month(warehouse, results, run_date, categories, limit, as_of)
    update_facts(
        warehouse, warehouse.lake.read(categories, MonthRange.month_of(run_date))
    )


def catch_up(
    warehouse: Warehouse,
    results: DataFrame,
    taxonomy: DataFrame,
    first: date,
    last: date,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    limit: int = 0,
    as_of: date | None = None,
) -> None:
    """Replay the daily runs from ``first`` to ``last``, each using only the results fetched by its run date.

    Runs that do not affect the final state are skipped, and the marts are built once. Completed runs are
    checkpointed in the warehouse, so a restart resumes with the remaining ones. Rerunning a completed
    catch-up reprocesses the whole range.
    """
    job_id = f"{first}_{last}_{limit}_{'_'.join(sorted(categories))}"
    attempt = Attempt(warehouse.spark, f"{warehouse.root}/_catch_up/{job_id}")
    for run_date in effective_run_dates(results, first, last, categories, limit):
        if str(run_date) not in attempt.notes():
            fetched_results = results.filter(utc_date("fetched_at") <= run_date)
            _refresh_month(
                warehouse, fetched_results, run_date, categories, limit, as_of
            )
            attempt.note(str(run_date))
    build_marts(warehouse, taxonomy)
    attempt.finish()


def bootstrap(
    warehouse: Warehouse,
    snapshot_path: str,
    results: DataFrame,
    taxonomy: DataFrame,
    period: MonthRange,
    run_dates: Sequence[date],
    categories: Sequence[str] = TRACKED_CATEGORIES,
    *,
    limit: int = 0,
    as_of: date | None = None,
) -> None:
    """Set up a new installation: create the tables, ``backfill`` a period and ``refresh`` each run date.

    The marts are built once, at the end.
    """
    warehouse.create_tables()
    land_snapshot(warehouse.lake, snapshot_path, period, categories)
    load_lake(warehouse, period, categories, as_of=as_of)
    for run_date in run_dates:
        _refresh_month(warehouse, results, run_date, categories, limit, as_of)
    build_marts(warehouse, taxonomy)


def effective_run_dates(
    results: DataFrame,
    first: date,
    last: date,
    categories: Sequence[str],
    limit: int = 0,
) -> list[date]:
    """Return the run dates whose output is not superseded by the next day's run.

    Within a month a category's results only grow, so the next run reloads every paper. The exceptions
    are the last run of a month and the run before a category's first result, which loads the old lake
    partition before it is overwritten. With a ``limit``, a late-arriving result can displace another,
    so no run can be skipped.
    """
    if first > last:
        raise ValueError(f"the first run date ({first}) is after the last ({last})")
    window = SubmissionWindow(
        SubmissionWindow.month_to_date(first).start,
        SubmissionWindow.month_to_date(last).end,
    )
    first_arrivals = (
        explode_listed_categories(
            results.filter(window.covers(col("published"))), categories
        )
        .groupBy("lake_category", month_key(utc_date("published")).alias("month"))
        .agg(F.min(utc_date(greatest("published", "fetched_at"))).alias("day"))
        .filter(month_key("day") == col("month"))
    )
    pre_arrival_days = {row.day - _ONE_DAY for row in first_arrivals.collect()}
    days = (first + offset * _ONE_DAY for offset in range((last - first).days + 1))
    return [
        day
        for day in days
        if limit or day == last or day in pre_arrival_days or (day + _ONE_DAY).day == 1
    ]


def _refresh_month(
    warehouse: Warehouse,
    results: DataFrame,
    run_date: date,
    categories: Sequence[str],
    limit: int,
    as_of: date | None,
) -> None:
    land_feed(
        warehouse.lake,
        results,
        SubmissionWindow.month_to_date(run_date),
        categories,
        limit=limit,
        force=True,
    )
    load_month(warehouse, run_date, categories, as_of=as_of)
