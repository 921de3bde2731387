"""DuckDB batch queries that compute the expected output of the streaming jobs from exported tables."""

from paperlake.functions.sql import IS_PUBLISHED, has_code, is_valid_vector
from paperlake.operators.sql import (
    FEED_RECORDS_PER_CATEGORY,
    RECORD_COLUMNS,
    TIMED_FEED_RECORDS,
    TRACKED_FEED_RECORDS,
    latest_papers_sql,
)
from paperlake.plans.sql import upsert_papers_sql

_LATEST_FEED_RECORDS = latest_papers_sql(
    TRACKED_FEED_RECORDS, "fetched_at date_updated version"
)

PAPERS_AFTER_STREAM = upsert_papers_sql(_LATEST_FEED_RECORDS)

STREAMED_LAKE = f"SELECT DISTINCT lake_category, yyyymm, {RECORD_COLUMNS} FROM ({FEED_RECORDS_PER_CATEGORY})"

DAILY_SUBMISSIONS = f"""
SELECT CAST(published[:10] AS DATE) AS submission_date, listed_category, count(DISTINCT paper_id) AS paper_count
FROM (SELECT *, unnest(all_categories) AS listed_category FROM ({TIMED_FEED_RECORDS}))
WHERE listed_category IS NOT NULL GROUP BY ALL
"""

LIVE_SCORECARDS = f"""
SELECT primary_category, count(*) AS total_papers, avg(has_code::INTEGER) AS code_adoption_rate,
    avg({IS_PUBLISHED}::INTEGER) AS published_rate
FROM ({_LATEST_FEED_RECORDS}) GROUP BY ALL
"""

PAPER_REVISIONS = f"""
SELECT paper_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    list_sort(list(DISTINCT version)) AS versions, min(fetched_at) FILTER ({has_code()}) AS code_seen,
    min(fetched_at) FILTER ({IS_PUBLISHED}) AS journal_seen
FROM ({TIMED_FEED_RECORDS}) GROUP BY paper_id
"""

SEARCH_ALERTS = f"""
WITH requests AS MATERIALIZED (SELECT * FROM search_requests WHERE {is_valid_vector("embedding")}),
    runs AS MATERIALIZED (SELECT * FROM paper_embeddings WHERE {is_valid_vector("embedding")})
SELECT query_id, paper_id, min(embedded_at) AS first_matched_at, max(cosine) AS best_similarity
FROM (
    SELECT query_id, paper_id, embedded_at, list_cosine_similarity(requests.embedding, runs.embedding) AS cosine
    FROM requests, runs
) WHERE round(cosine, 9) >= 0.85 GROUP BY ALL
"""
