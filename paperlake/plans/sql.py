"""DuckDB reference queries for the expected batch job outputs, run against an export's tables."""

from paperlake.functions.sql import to_utc
from paperlake.operators.sql import (
    FEED_RECORDS_PER_CATEGORY,
    PARTITIONED_SNAPSHOT_RECORDS,
    IS_OLDER,
    LATEST_LAKE_PAPERS,
    MONTH_TO_DATE_RECORDS,
    RECORD_COLUMNS,
    SNAPSHOT_RECORDS_OF_2022,
    STAGED_PAPERS,
    STORED_PAPERS,
    facts,
    fetched_records_sql,
    latest_papers_sql,
)
from paperlake.sources.sql import TRACKED_LAKE_RECORDS


def overlay_sql(
    preferred_sql: str, fallback_sql: str, join_keys: str = "lake_category, yyyymm"
) -> str:
    """Build SQL for all ``preferred_sql`` rows plus the ``fallback_sql`` rows with no matching join key."""
    return f"""
    WITH upper_rows AS ({preferred_sql})
    SELECT * FROM upper_rows UNION ALL SELECT * FROM ({fallback_sql}) ANTI JOIN upper_rows USING ({join_keys})"""


def upsert_papers_sql(batch_sql: str) -> str:
    return overlay_sql(batch_sql, STORED_PAPERS, "paper_id")


def _filter_months(records_sql: str, start_month: int, end_month: int) -> str:
    return f"SELECT * FROM ({records_sql}) WHERE yyyymm BETWEEN {start_month} AND {end_month}"


LOADED_TAXONOMY = """
SELECT category_id, nullif(category_group, '') AS category_group, nullif(category_name, '') AS category_name,
    nullif(description, '') AS description
FROM category_taxonomy
"""

LAKE_AFTER_SNAPSHOT = overlay_sql(TRACKED_LAKE_RECORDS, SNAPSHOT_RECORDS_OF_2022)

LAKE_AFTER_FORCED_SNAPSHOT = overlay_sql(
    _filter_months(PARTITIONED_SNAPSHOT_RECORDS, 200701, 202612), TRACKED_LAKE_RECORDS
)

LAKE_MONTH_AFTER_FETCH = _filter_months(
    overlay_sql(TRACKED_LAKE_RECORDS, fetched_records_sql("2026-02-01", "2026-03-15")),
    202602,
    202602,
)

PAPERS_AFTER_BULK_LOAD = upsert_papers_sql(LATEST_LAKE_PAPERS)

PAPERS_AFTER_MONTHLY_LOAD = upsert_papers_sql(
    latest_papers_sql(TRACKED_LAKE_RECORDS, "yyyymm date_updated version lake_category")
)

PAPERS_AFTER_MARCH_LOAD = upsert_papers_sql(
    latest_papers_sql(_filter_months(TRACKED_LAKE_RECORDS, 202603, 202603))
)

PAPERS_AFTER_UPSERT_IF_NEWER = upsert_papers_sql(f"""
SELECT incoming.* FROM ({LATEST_LAKE_PAPERS}) incoming LEFT JOIN papers kept USING (paper_id)
WHERE NOT ({IS_OLDER})
""")

CATEGORISED_PAPERS = f"""
SELECT staged.*, category_group, category_name
FROM ({STAGED_PAPERS}) staged LEFT JOIN category_taxonomy ON primary_category = category_id
"""

ENCODER_INPUT_ROWS = f"""
SELECT paper_id, title, abstract, primary_category, category_name AS category, date_published,
    submission_year AS year, submission_month AS month
FROM ({CATEGORISED_PAPERS})
"""

FACTS_AFTER_BACKFILL = facts(
    upsert_papers_sql(
        latest_papers_sql(_filter_months(LAKE_AFTER_SNAPSHOT, 202201, 202212))
    )
)

PAPERS_AFTER_REFRESH = upsert_papers_sql(
    latest_papers_sql(
        _filter_months(
            overlay_sql(MONTH_TO_DATE_RECORDS, TRACKED_LAKE_RECORDS), 202603, 202603
        )
    )
)

FACTS_AFTER_REFRESH = facts(PAPERS_AFTER_REFRESH)

_MISSED_RUNS = """
SELECT DATE '2026-02-26' + CAST(range AS INTEGER) AS run_date, year(run_date) * 100 + month(run_date) AS yyyymm
FROM range(6)
"""

_RECORDS_LOADED_PER_RUN = overlay_sql(
    f"""SELECT run_date, lake_category, yyyymm, {RECORD_COLUMNS}
    FROM ({FEED_RECORDS_PER_CATEGORY}) JOIN ({_MISSED_RUNS}) USING (yyyymm)
    WHERE CAST({to_utc("greatest(published_at, fetched_at)")} AS DATE) <= run_date""",
    f"SELECT run_date, lake.* FROM ({TRACKED_LAKE_RECORDS}) lake JOIN ({_MISSED_RUNS}) USING (yyyymm)",
    "run_date, lake_category",
)

FACTS_AFTER_CATCH_UP = facts(
    upsert_papers_sql(
        latest_papers_sql(
            _RECORDS_LOADED_PER_RUN, "run_date date_updated version lake_category"
        )
    )
)

_INITIAL_LAKE_RECORDS = _filter_months(PARTITIONED_SNAPSHOT_RECORDS, 200701, 202612)
_FETCHED_IN_2026 = (
    f"SELECT lake_category, yyyymm, {RECORD_COLUMNS} FROM ({FEED_RECORDS_PER_CATEGORY})"
)

# DuckDB cannot read XML, so ``feed_results`` must be replaced with the parsed ``feed_pages`` responses.
FACTS_AFTER_BOOTSTRAP = facts(
    latest_papers_sql(
        f"""SELECT 0 AS run, * FROM ({_INITIAL_LAKE_RECORDS})
        UNION ALL SELECT yyyymm, * FROM ({_filter_months(overlay_sql(_FETCHED_IN_2026, _INITIAL_LAKE_RECORDS), 202601, 202603)})""",
        "run date_updated version yyyymm lake_category",
    )
)
