"""DuckDB reference queries for tagging and embedding, run against the tables of an export.

Keywords are found by brute force, scoring every paper against every term, so these queries only suit small exports.
"""

from paperlake.functions.sql import is_valid_vector, lower, strip, tokenize
from paperlake.plans.sql import PAPERS_AFTER_REFRESH, overlay_sql
from paperlake.quality.sql import PAPERS_TO_EMBED

_RUN_TIME = "TIMESTAMPTZ '2026-04-15 06:00:00+00'"
_NORM = "sqrt(list_dot_product(embedding, embedding)) + 1e-10 AS norm"
_SCORE = "list_dot_product(p.embedding, t.embedding) / (p.norm * t.norm) AS score"

_TITLES_WITH_KEYWORD = f"""
SELECT *, {lower(strip("title"))} AS keyword FROM keyword_titles
WHERE title NOT IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN',
    'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
"""

VOCABULARY = f"""
SELECT keyword, CAST(row_number() OVER (ORDER BY keyword) - 1 AS INTEGER) AS keyword_index
FROM ({_TITLES_WITH_KEYWORD}) GROUP BY keyword
"""

LATEST_VECTORS = f"""
SELECT paper_id, arg_max(embedding, embedded_at) AS embedding
FROM paper_embeddings WHERE {is_valid_vector("embedding")} GROUP BY paper_id
"""

PAPER_TAGS = """
SELECT DISTINCT paper_id, keyword FROM paper_keywords
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY paper_id)
"""


def hash_encode(source_sql: str, text_expr: str) -> str:
    """Build SQL that adds the hashing encoder's ``token_count`` and ``embedding`` of ``text_expr`` to ``source_sql``."""
    return f"""
    WITH texts AS MATERIALIZED (
        SELECT *, row_number() OVER () AS text_id, {tokenize(text_expr)}[:512] AS pieces FROM ({source_sql})
    ), weights AS (
        SELECT text_id, CAST('0x' || digest[:8] AS BIGINT) % 768 AS slot,
            CAST(sum(if(digest[9] < '8', 1, -1)) AS DOUBLE) AS weight
        FROM (SELECT text_id, md5(unnest(pieces)) AS digest FROM texts) GROUP BY ALL
    ), sparse AS (
        SELECT text_id, list(slot) AS slots, list(weight) AS weights FROM weights GROUP BY text_id
    )
    SELECT texts.* EXCLUDE (text_id, pieces), CAST(len(pieces) AS INTEGER) AS token_count,
        [coalesce(weights[list_position(slots, slot)], 0) FOR slot IN range(768)] AS embedding
    FROM texts LEFT JOIN sparse USING (text_id)"""


def _top_keywords(papers_sql: str, terms_sql: str) -> str:
    return f"""
    WITH scored AS MATERIALIZED (
        SELECT paper_id, keyword, {_SCORE}
        FROM (SELECT *, {_NORM} FROM ({papers_sql})) p, (SELECT *, {_NORM} FROM ({terms_sql})) t
    )
    SELECT paper_id,
        CAST(row_number() OVER (PARTITION BY paper_id ORDER BY round(score, 9) DESC, keyword) AS INTEGER)
            AS keyword_rank,
        keyword, score
    FROM scored QUALIFY keyword_rank <= 8"""


def _encode_papers(papers_sql: str) -> str:
    return hash_encode(
        f"SELECT paper_id, concat(title, '[SEP]', abstract) AS encoder_text FROM ({papers_sql})",
        "encoder_text",
    )


ENCODED_PAPERS = _encode_papers("SELECT * FROM papers")

ENCODED_TERMS = f"SELECT keyword, embedding FROM ({hash_encode(VOCABULARY, 'keyword')})"


def _tag_papers(papers_sql: str) -> str:
    return f"""
    SELECT * FROM ({papers_sql}) JOIN (
        SELECT paper_id, list(keyword ORDER BY keyword_rank) AS keywords, list(score ORDER BY keyword_rank) AS scores
        FROM ({_top_keywords(_encode_papers(papers_sql), ENCODED_TERMS)}) GROUP BY paper_id
    ) USING (paper_id)"""


def _tag_and_embed(papers_sql: str) -> str:
    text_expr = (
        "concat(title, '[SEP]', abstract, '[SEP]', array_to_string(keywords, ' '))"
    )
    return f"SELECT paper_id, keywords, scores, embedding FROM ({hash_encode(_tag_papers(papers_sql), text_expr)})"


def _build_embedding_rows(papers_sql: str) -> str:
    return f"""
    SELECT paper_id, keywords, embedding, 'hash768+none' AS model_version, {_RUN_TIME} AS embedded_at
    FROM ({_tag_and_embed(papers_sql)})"""


def _filter_unembedded(papers_sql: str = "SELECT * FROM papers") -> str:
    return f"SELECT * FROM ({papers_sql}) ANTI JOIN paper_embeddings USING (paper_id)"


TEXT_KEYWORDS = _top_keywords(ENCODED_PAPERS, ENCODED_TERMS)

TAGGED_AND_EMBEDDED_PAPERS = _tag_and_embed("SELECT * FROM papers")

_STORED_TERM_VECTORS = f"""
SELECT keyword, arg_min(embedding, task_id) AS embedding
FROM ({_TITLES_WITH_KEYWORD}) WHERE {is_valid_vector("embedding")} GROUP BY keyword
"""

STORED_VECTOR_KEYWORDS = _top_keywords(LATEST_VECTORS, _STORED_TERM_VECTORS)

RESCORED_TAGS = f"""
SELECT paper_id, keyword, {_SCORE} FROM ({PAPER_TAGS})
JOIN (SELECT *, {_NORM} FROM ({LATEST_VECTORS})) p USING (paper_id)
JOIN (SELECT *, {_NORM} FROM ({_STORED_TERM_VECTORS})) t USING (keyword)
"""

ADDED_EMBEDDINGS = _build_embedding_rows(_filter_unembedded())

EMBEDDINGS_AFTER_BACKFILL = overlay_sql(
    _build_embedding_rows("SELECT * FROM papers"),
    "SELECT * FROM paper_embeddings",
    "paper_id",
)

EMBEDDINGS_AFTER_STALE_REFRESH = overlay_sql(
    _build_embedding_rows(
        f"SELECT paper_id, title, abstract FROM ({PAPERS_TO_EMBED}) WHERE reason <> 'missing'"
    ),
    "SELECT * FROM paper_embeddings",
    "paper_id",
)

KEYWORDS_AFTER_ENRICHMENT = overlay_sql(
    f"""SELECT paper_id, keyword, score, {_RUN_TIME} AS extracted_at
    FROM ({_top_keywords(_encode_papers(_filter_unembedded()), ENCODED_TERMS)})""",
    "SELECT * FROM paper_keywords",
    "paper_id",
)

PAPERS_ENRICHED_AFTER_REFRESH = f"""
SELECT paper_id, title, category_name AS category, keywords, paper_id NOT IN (SELECT paper_id FROM papers) AS is_new
FROM ({_tag_papers(_filter_unembedded(PAPERS_AFTER_REFRESH))}) LEFT JOIN category_taxonomy ON primary_category = category_id
"""

COMPACTED_KEYWORDS = """
SELECT DISTINCT * FROM paper_keywords
SEMI JOIN (SELECT paper_id, max(embedded_at) AS extracted_at FROM paper_embeddings GROUP BY paper_id)
    USING (paper_id, extracted_at)
"""

PAPERS_WITH_ENRICHMENT = f"""
SELECT DISTINCT ON (paper_id) paper_id, title, category_name AS category, date_published, run.keywords, scores,
    embedding, model_version, embedded_at
FROM (
    SELECT paper_id, extracted_at AS embedded_at, list(keyword ORDER BY score DESC NULLS LAST, keyword) AS keywords,
        list(score ORDER BY score DESC NULLS LAST, keyword) AS scores
    FROM ({COMPACTED_KEYWORDS}) GROUP BY ALL
) run JOIN paper_embeddings USING (paper_id, embedded_at) JOIN papers USING (paper_id)
LEFT JOIN category_taxonomy ON primary_category = category_id
"""
