"""DuckDB reference queries for the data quality checks and reconciliations, run against an export's tables."""

from paperlake.functions.sql import (
    TRACKED_CATEGORIES_SQL,
    is_valid_vector,
    parse_date_prefix,
    parse_rfc2822_timestamp,
    strip,
    to_utc,
    words,
)
from paperlake.operators.sql import (
    PARTITIONED_SNAPSHOT_RECORDS,
    PAPER_FACTS,
    STORED_PAPERS,
    TRACKED_FEED_RECORDS,
)
from paperlake.plans.sql import ENCODER_INPUT_ROWS
from paperlake.sources.sql import SNAPSHOT_ENTRIES_BY_LINE, TRACKED_LAKE_RECORDS

MODEL_TEST_RESULTS = """
WITH tested AS (
    SELECT 'category_id' AS column_name, category_id AS value FROM category_taxonomy
    UNION ALL SELECT 'paper_id', paper_id FROM papers
    UNION ALL SELECT 'primary_category', primary_category FROM papers
), counted AS (
    SELECT column_name, value, count(*) AS copies FROM tested GROUP BY ALL
), declared AS (
    SELECT * FROM (VALUES ('category_taxonomy', 'category_id')) keyed(model_name, column_name),
        (VALUES ('not_null'), ('unique')) kinds(test_name)
    UNION ALL
    SELECT * FROM (VALUES ('stg_papers'), ('int_papers_categories'), ('fct_papers'), ('fct_papers_embeddings')),
        (VALUES ('paper_id', 'not_null'), ('paper_id', 'unique'), ('primary_category', 'not_null'))
    EXCEPT SELECT 'fct_papers_embeddings', 'primary_category', 'not_null'
)
SELECT *, failures = 0 AS passed FROM (
    SELECT model_name, column_name, test_name, CASE test_name
        WHEN 'unique' THEN count(value) FILTER (copies > 1)
        ELSE coalesce(max(copies) FILTER (value IS NULL), 0) END AS failures
    FROM declared LEFT JOIN counted USING (column_name) GROUP BY model_name, column_name, test_name
)
"""

NULL_FAILURES = """
WITH tested AS (
    SELECT 'lake_records' AS table_name, paper_id, primary_category, title, file_path FROM lake_records
    UNION ALL SELECT 'papers', paper_id, primary_category, title, NULL FROM papers
)
SELECT table_name, 'paper_id' AS column_name, paper_id, title, file_path FROM tested WHERE paper_id IS NULL
UNION ALL
SELECT table_name, 'primary_category', paper_id, title, file_path FROM tested WHERE primary_category IS NULL
"""

DUPLICATE_IDS = """
SELECT table_name, paper_id, count(*) AS row_count FROM (
    SELECT 'lake_records' AS table_name, paper_id FROM lake_records
    UNION ALL SELECT 'papers', paper_id FROM papers
    UNION ALL SELECT 'paper_embeddings', paper_id FROM paper_embeddings
) WHERE paper_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

TABLE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name,
        CASE regexp_extract(column_type, '[A-Z]+') WHEN 'VARCHAR' THEN 'STRING' WHEN 'BIGINT' THEN 'INTEGER'
            WHEN 'DOUBLE' THEN 'FLOAT' ELSE regexp_extract(column_type, '[A-Z]+') END AS field_type,
        if(column_type LIKE '%[]', 'REPEATED', 'NULLABLE') AS field_mode,
        (SELECT count(*) FROM ({query})) AS row_count
    FROM (DESCRIBE {query})"""
    for name, query in {
        "papers": STORED_PAPERS,
        "fct_papers": PAPER_FACTS,
        "fct_papers_embeddings": ENCODER_INPUT_ROWS,
        "paper_embeddings": "SELECT * FROM paper_embeddings",
        "paper_keywords": "SELECT * FROM paper_keywords",
    }.items()
)

MONTH_PARTITIONS = """
SELECT CAST(strftime(date_published, '%Y%m') AS INTEGER) AS yyyymm, count(*) AS row_count,
    min(date_published) AS earliest, max(date_published) AS latest,
    count(DISTINCT primary_category) AS cluster_count
FROM papers GROUP BY ALL
"""

LINE_OUTCOME_COUNTS = f"""
SELECT outcome, count(line_id) AS line_count
FROM (SELECT unnest(['blank', 'malformed', 'other_category', 'no_date', 'outside_period', 'kept']) AS outcome)
LEFT JOIN (
    SELECT line_id, {parse_rfc2822_timestamp("versions[1].created")} AS moment, CASE
        WHEN {strip("line")} = '' THEN 'blank'
        WHEN paper_id IS NULL THEN 'malformed'
        WHEN coalesce({words("categories")}[1], '') NOT IN {TRACKED_CATEGORIES_SQL} THEN 'other_category'
        WHEN moment IS NULL THEN 'no_date'
        WHEN year(moment) <> 2022 THEN 'outside_period'
        ELSE 'kept' END AS outcome
    FROM snapshot_lines LEFT JOIN ({SNAPSHOT_ENTRIES_BY_LINE}) USING (line_id)
) USING (outcome) GROUP BY outcome
"""

LOAD_COUNTS = f"""
SELECT coalesce(CAST(yyyymm AS VARCHAR), 'bulk') AS batch, count(DISTINCT file) AS file_count,
    count(*) AS rows_read, count(*) FILTER (is_rejected) AS rows_rejected,
    count(DISTINCT paper_id) FILTER (NOT is_rejected) AS rows_staged
FROM (
    SELECT *, (lake_category, yyyymm) AS file,
        paper_id IS NULL OR (coalesce(published, '') <> '' AND {parse_date_prefix("published")} IS NULL) AS is_rejected
    FROM ({TRACKED_LAKE_RECORDS})
) GROUP BY ROLLUP (yyyymm)
"""

LAKE_GAPS = f"""
WITH expected AS (
    SELECT lake_category, yyyymm, list_distinct(list(paper_id)) AS wanted FROM ({PARTITIONED_SNAPSHOT_RECORDS}) GROUP BY ALL
), present AS (
    SELECT lake_category, yyyymm, list_distinct(list(paper_id)) AS held FROM ({TRACKED_LAKE_RECORDS}) GROUP BY ALL
)
SELECT lake_category, yyyymm, coalesce(len(wanted), 0) AS snapshot_papers, coalesce(len(held), 0) AS lake_papers,
    snapshot_papers - coalesce(len(list_intersect(wanted, held)), 0) AS missing_papers,
    CASE WHEN held IS NULL THEN 'absent' WHEN missing_papers > 0 THEN 'partial' ELSE 'complete' END AS status
FROM expected FULL JOIN present USING (lake_category, yyyymm)
"""

SOURCE_VERSIONS = f"""
SELECT paper_id, snapshot_version, feed_version, version AS stored_version, CASE
    WHEN date_published IS NULL THEN 'missing'
    WHEN snapshot_version IS NULL AND feed_version IS NULL THEN 'stored_only'
    WHEN snapshot_version > coalesce(version, 0) OR feed_version > coalesce(version, 0) THEN 'behind'
    ELSE 'current' END AS status
FROM (SELECT paper_id, max(version) AS snapshot_version FROM ({PARTITIONED_SNAPSHOT_RECORDS}) GROUP BY ALL)
FULL JOIN (SELECT paper_id, max(version) AS feed_version FROM ({TRACKED_FEED_RECORDS}) GROUP BY ALL) USING (paper_id)
FULL JOIN papers USING (paper_id)
"""

LATE_ARRIVALS = f"""
SELECT *, CAST(date_diff('day', {to_utc("published")}, {to_utc("first_fetched_at")}) AS INTEGER) AS days_late,
    paper_id IN (SELECT paper_id FROM papers) AS is_stored
FROM (
    SELECT paper_id, min(published_at) AS published, min(fetched_at) AS first_fetched_at
    FROM ({TRACKED_FEED_RECORDS}) GROUP BY ALL
) WHERE date_trunc('month', {to_utc("first_fetched_at")}) > {to_utc("published")}
"""

EMBEDDING_COVERAGE = """
SELECT count(*) AS total_papers, (SELECT count(*) FROM paper_embeddings) AS total_embedded,
    count(*) FILTER (paper_id IN (SELECT paper_id FROM paper_embeddings)) AS papers_embedded
FROM papers
"""

EMBEDDING_PREVIEW = """
SELECT paper_id, keywords, len(embedding) AS embedding_dim, embedded_at
FROM paper_embeddings ORDER BY paper_id, embedded_at LIMIT 5
"""

PAPERS_TO_EMBED = f"""
SELECT paper_id, CASE
        WHEN embedded_at IS NULL THEN 'missing'
        WHEN NOT {is_valid_vector("embedding")} THEN 'bad_vector'
        WHEN model_version <> 'encoder-base+adapter-2' THEN 'old_model'
        WHEN date_updated > CAST({to_utc("embedded_at")} AS DATE) THEN 'revised' END AS reason,
    embedded_at, title, abstract
FROM papers LEFT JOIN (
    SELECT DISTINCT ON (paper_id) * FROM paper_embeddings ORDER BY embedded_at DESC
) USING (paper_id) WHERE reason IS NOT NULL
"""

ENRICHMENT_PROBLEMS = f"""
WITH runs AS (
    SELECT paper_id, extracted_at AS embedded_at, list_sort(list(DISTINCT keyword)) AS tagged
    FROM paper_keywords GROUP BY ALL
)
SELECT paper_id, problem, count(*) AS row_count FROM (
    SELECT paper_id, 'unknown_paper' AS problem FROM paper_embeddings ANTI JOIN papers USING (paper_id)
    UNION ALL SELECT paper_id, 'unknown_paper' FROM paper_keywords ANTI JOIN papers USING (paper_id)
    UNION ALL SELECT k.paper_id, 'keywords_without_embedding'
    FROM paper_keywords k ANTI JOIN paper_embeddings e ON k.paper_id = e.paper_id AND extracted_at = embedded_at
    UNION ALL SELECT paper_id, 'keyword_mismatch' FROM paper_embeddings LEFT JOIN runs USING (paper_id, embedded_at)
    WHERE coalesce(list_sort(list_distinct(keywords)), []) <> coalesce(tagged, [])
    UNION ALL SELECT paper_id, 'bad_vector' FROM paper_embeddings WHERE NOT {is_valid_vector("embedding")}
    UNION ALL SELECT paper_id, 'repeated_embedding' FROM paper_embeddings
    QUALIFY count(*) OVER (PARTITION BY paper_id) > 1
) GROUP BY ALL
"""
