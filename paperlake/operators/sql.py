"""DuckDB SQL equivalents of the ingestion and modelling steps, run against exported tables."""

from paperlake.functions.sql import (
    IS_PUBLISHED,
    IS_SURVEY,
    TRACKED_CATEGORIES_SQL,
    has_code,
    parse_date_prefix,
    parse_rfc2822_timestamp,
    strip,
    to_utc,
    utc_midnight,
    words,
)
from paperlake.sources.sql import SNAPSHOT_ENTRIES_BY_LINE, TRACKED_LAKE_RECORDS

RECORD_COLUMNS = """paper_id, title, abstract, authors, primary_category, all_categories, published, updated,
    version, doi, journal_ref, comment"""
_STORED_COLUMNS = """paper_id, title, abstract, authors, primary_category, all_categories, version, doi,
    journal_ref, comment, date_published, date_updated"""
PAPER_COLUMNS = (
    f"{_STORED_COLUMNS}, submission_year, submission_month, has_code, is_survey"
)
_CONTENT_COLUMNS = "title abstract authors primary_category all_categories doi journal_ref comment date_published"


def with_derived_columns(papers_sql: str) -> str:
    return f"""
    SELECT *, year(date_published) AS submission_year, month(date_published) AS submission_month,
        {has_code()} AS has_code, {IS_SURVEY} AS is_survey
    FROM ({papers_sql})"""


def derive_papers_sql(records_sql: str) -> str:
    return with_derived_columns(f"""
    SELECT *, if(coalesce(published, '') = '', DATE '2026-04-15', {parse_date_prefix("published")}) AS date_published,
        {parse_date_prefix("updated")} AS date_updated
    FROM ({records_sql}) WHERE paper_id IS NOT NULL AND date_published IS NOT NULL""")


def latest_papers_sql(
    records_sql: str, precedence: str = "date_updated version yyyymm lake_category"
) -> str:
    """Build a query that deduplicates papers by id. List sort keys are encoded, as DuckDB sorts null items highest."""
    sort_keys = [
        (
            f"[coalesce('+' || item, '') FOR item IN {name}]"
            if name in ("authors", "all_categories")
            else name
        )
        for name in f"{precedence} {_CONTENT_COLUMNS}".split()
    ]
    order_by = ", ".join(f"{key} DESC NULLS LAST" for key in sort_keys)
    return f"""
    SELECT {PAPER_COLUMNS} FROM ({derive_papers_sql(records_sql)})
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY {order_by}) = 1"""


def facts(papers_sql: str) -> str:
    return f"""
    SELECT paper_id, title, authors, primary_category, all_categories, category_name AS category,
        category_group AS subject_group, version, doi, journal_ref, {IS_PUBLISHED} AS is_published, comment,
        {utc_midnight("date_published")} AS date_published, date_updated, submission_year AS year,
        submission_month AS month, has_code, is_survey
    FROM ({papers_sql}) LEFT JOIN category_taxonomy ON primary_category = category_id"""


SNAPSHOT_RECORDS_BY_LINE = f"""
SELECT line_id, versions, paper_id,
    {strip("replace(coalesce(title, ''), chr(10), ' ')")} AS title,
    {strip("replace(coalesce(abstract, ''), chr(10), ' ')")} AS abstract,
    coalesce([{strip("concat(parts[1], ' ', parts[2])")} FOR parts IN authors_parsed], []) AS authors,
    listed[1] AS primary_category, listed AS all_categories,
    strftime(moment, '%Y-%m-%dT%H:%M:%S')
        || if(created LIKE '%GMT', '+00:00', replace(created[-5:-3] || ':' || created[-2:], '-00:00', '')) AS published,
    coalesce(nullif(update_date, ''), strftime(moment, '%Y-%m-%d')) AS updated,
    len(versions) AS version, doi, journal_ref, comments AS comment
FROM (
    SELECT *, {words("categories")} AS listed, versions[1].created AS created, {parse_rfc2822_timestamp("created")} AS moment
    FROM ({SNAPSHOT_ENTRIES_BY_LINE})
) WHERE len(listed) > 0 AND moment IS NOT NULL
"""

SNAPSHOT_RECORDS = f"SELECT {RECORD_COLUMNS} FROM ({SNAPSHOT_RECORDS_BY_LINE})"

PARTITIONED_SNAPSHOT_RECORDS = f"""
SELECT primary_category AS lake_category, CAST(published[:4] || published[6:7] AS INTEGER) AS yyyymm, *
FROM ({SNAPSHOT_RECORDS}) WHERE primary_category IN {TRACKED_CATEGORIES_SQL}
"""

SNAPSHOT_RECORDS_OF_2022 = (
    f"SELECT * FROM ({PARTITIONED_SNAPSHOT_RECORDS}) WHERE yyyymm // 100 = 2022"
)

CATEGORY_MONTH_COUNTS = f"""
SELECT lake_category, yyyymm, count(*) AS record_count FROM ({PARTITIONED_SNAPSHOT_RECORDS}) GROUP BY ALL
"""

TIMED_FEED_RECORDS = rf"""
SELECT published AS published_at, fetched_at, regexp_replace(short_id, 'v\d+$', '') AS paper_id, title,
    summary AS abstract, [author.name FOR author IN authors] AS authors, primary_category,
    categories AS all_categories, strftime({to_utc("published")}, '%Y-%m-%dT%H:%M:%S+00:00') AS published,
    strftime({to_utc("updated")}, '%Y-%m-%d') AS updated,
    coalesce(TRY_CAST(regexp_extract(short_id, 'v(\d+)$', 1) AS BIGINT), 1) AS version, doi, journal_ref, comment
FROM (SELECT *, regexp_replace(entry_id, '(?s)^.*/abs/', '') AS short_id FROM feed_results)
"""

FEED_RECORDS = f"SELECT {RECORD_COLUMNS} FROM ({TIMED_FEED_RECORDS})"

TRACKED_FEED_RECORDS = f"SELECT * FROM ({TIMED_FEED_RECORDS}) WHERE list_has_any(all_categories, {TRACKED_CATEGORIES_SQL})"

FEED_RECORDS_PER_CATEGORY = f"""
SELECT unnest(list_intersect(all_categories, {TRACKED_CATEGORIES_SQL})) AS lake_category,
    CAST(published[:4] || published[6:7] AS INTEGER) AS yyyymm, *
FROM ({TIMED_FEED_RECORDS})
"""


def fetched_records_sql(start_date: str, end_date: str) -> str:
    return f"""
    SELECT lake_category, {start_date[:4]}{start_date[5:7]} AS yyyymm, {RECORD_COLUMNS}
    FROM ({FEED_RECORDS_PER_CATEGORY}) WHERE published[:10] BETWEEN '{start_date}' AND '{end_date}'"""


MONTH_TO_DATE_RECORDS = fetched_records_sql("2026-03-01", "2026-03-15")

EARLIEST_SUBMISSIONS = f"""
SELECT lake_category,
    CAST(row_number() OVER (PARTITION BY lake_category ORDER BY min(published_at), paper_id) AS INTEGER)
        AS submission_rank,
    paper_id, min(published_at) AS published
FROM ({FEED_RECORDS_PER_CATEGORY}) WHERE yyyymm BETWEEN 202601 AND 202603
GROUP BY lake_category, paper_id QUALIFY submission_rank <= 50
"""

DERIVED_LAKE_PAPERS = (
    f"SELECT {PAPER_COLUMNS} FROM ({derive_papers_sql('SELECT * FROM lake_records')})"
)

REJECTED_RECORDS = f"""
SELECT *, if(paper_id IS NULL, 'no_paper_id', 'unreadable_published') AS reason
FROM ({TRACKED_LAKE_RECORDS})
WHERE paper_id IS NULL OR (published <> '' AND {parse_date_prefix("published")} IS NULL)
"""

LATEST_LAKE_PAPERS = latest_papers_sql(TRACKED_LAKE_RECORDS)

STORED_PAPERS = with_derived_columns("SELECT * FROM papers")

IS_OLDER = """(coalesce(incoming.date_updated, '-infinity'), coalesce(incoming.version, -1e300))
    < (coalesce(kept.date_updated, '-infinity'), coalesce(kept.version, -1e300))"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(incoming.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in sorted(f"{_CONTENT_COLUMNS} version date_updated".split())
)

MERGE_ACTIONS = f"""
SELECT paper_id, CASE WHEN is_new THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS action,
    if(is_new, [], changed) AS changed_columns, is_older, moves_month
FROM (
    SELECT incoming.paper_id, kept.paper_id IS NULL AS is_new,
        [name FOR name IN [{_COLUMN_DIFF_EXPRS}] IF name IS NOT NULL] AS changed, {IS_OLDER} AS is_older,
        coalesce(date_diff('month', kept.date_published, incoming.date_published) <> 0, false) AS moves_month
    FROM ({LATEST_LAKE_PAPERS}) incoming LEFT JOIN papers kept ON incoming.paper_id = kept.paper_id
)
"""

STAGED_PAPERS = f"""
SELECT paper_id, title, abstract, authors, primary_category, all_categories, version, doi, journal_ref,
    {IS_PUBLISHED} AS is_published, comment, date_published, date_updated, submission_year, submission_month,
    has_code, is_survey
FROM ({STORED_PAPERS})
"""

PAPER_FACTS = facts(STORED_PAPERS)
