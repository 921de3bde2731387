"""Brute-force DuckDB reference queries for the exact searches, run over an export's tables."""

from paperlake.enrichment.sql import (
    LATEST_VECTORS,
    TAGGED_AND_EMBEDDED_PAPERS,
    hash_encode,
)
from paperlake.functions.sql import is_valid_vector, tokenize, utc_midnight

_VALID_REQUESTS = f"SELECT * FROM search_requests WHERE {is_valid_vector('embedding')}"


def _build_hits_sql(
    requests_sql: str, vectors_sql: str, condition: str = "true", count: int = 10
) -> str:
    is_nonzero = "len([x FOR x IN embedding IF x <> 0]) > 0"
    return f"""
    WITH r AS MATERIALIZED (SELECT * FROM ({requests_sql}) WHERE {is_nonzero}),
        v AS MATERIALIZED (SELECT * FROM ({vectors_sql}) WHERE {is_nonzero})
    SELECT query_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 9) DESC, paper_id) AS INTEGER)
            AS hit_rank,
        paper_id, cosine
    FROM (
        SELECT query_id, paper_id, list_cosine_similarity(r.embedding, v.embedding) AS cosine
        FROM r, v WHERE {condition}
    ) QUALIFY hit_rank <= {count}"""


def _with_metadata(hits_sql: str) -> str:
    return f"""
    SELECT query_id, hit_rank, paper_id, title,
        if(authors IS NULL, NULL, coalesce(array_to_string(authors, ', '), '')) AS authors,
        {utc_midnight("date_published")} AS date_published, primary_category, abstract,
        round(cosine, 4) AS similarity
    FROM ({hits_sql}) JOIN papers USING (paper_id)"""


TEXT_SEARCH_HITS = _with_metadata(
    _build_hits_sql(
        hash_encode("SELECT query_id, query_text FROM search_requests", "query_text"),
        TAGGED_AND_EMBEDDED_PAPERS,
    )
)

VECTOR_SEARCH_HITS = _with_metadata(_build_hits_sql(_VALID_REQUESTS, LATEST_VECTORS))

_FILTER_CONDITION = """(category_id IS NULL OR list_contains(all_categories, category_id))
    AND (from_date IS NULL OR date_published >= from_date)"""

FILTERED_SEARCH_HITS = f"""
SELECT query_id, hit_rank, paper_id, title, cosine AS similarity
FROM ({_build_hits_sql(_VALID_REQUESTS, f"SELECT * FROM ({LATEST_VECTORS}) JOIN papers USING (paper_id)", _FILTER_CONDITION)})
JOIN papers USING (paper_id)
"""

CITED_CONTEXTS = f"""
SELECT query_id, list(paper_id ORDER BY hit_rank) AS paper_ids,
    string_agg(passage, chr(10) || chr(10) ORDER BY hit_rank) AS context
FROM (
    SELECT *, concat('[', paper_id, '] ', title, chr(10), abstract) AS passage FROM ({VECTOR_SEARCH_HITS})
    WINDOW leading_hits AS (PARTITION BY query_id ORDER BY hit_rank)
    QUALIFY sum(length(passage)) OVER leading_hits <= 4000 OR count(*) OVER leading_hits = 1
) GROUP BY query_id
"""

HYBRID_SEARCH_HITS = f"""
WITH worded AS MATERIALIZED (
    SELECT paper_id, {tokenize("title")} || {tokenize("abstract")} AS words, len(words) AS length FROM papers
), postings AS (
    SELECT paper_id, length, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT paper_id, length, unnest(words) AS token FROM worded) GROUP BY paper_id, length, token
), scored AS (
    SELECT query_id, paper_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS bm25
    FROM (SELECT query_id, unnest(list_distinct({tokenize("query_text")})) AS token FROM search_requests)
    JOIN postings USING (token), (SELECT count(*) AS n, avg(length) AS mean FROM worded) GROUP BY ALL
), by_text AS (
    SELECT query_id, paper_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(bm25, 9) DESC, paper_id) AS INTEGER) AS text_rank
    FROM scored QUALIFY text_rank <= 100
), fused AS (
    SELECT query_id, paper_id, text_rank, hit_rank AS vector_rank,
        coalesce(1 / (60 + text_rank), 0) + coalesce(1 / (60 + hit_rank), 0) AS score
    FROM by_text FULL JOIN (
        {_build_hits_sql(_VALID_REQUESTS, f"SELECT * FROM ({LATEST_VECTORS}) SEMI JOIN papers USING (paper_id)", count=100)}
    ) USING (query_id, paper_id)
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, paper_id) AS INTEGER) AS hit_rank,
    paper_id, title, text_rank, vector_rank, score
FROM fused JOIN papers USING (paper_id) QUALIFY hit_rank <= 10
"""
