"""DuckDB SQL equivalents of the reports, written against the tables of an export."""

from paperlake.enrichment.sql import LATEST_VECTORS, PAPER_TAGS, VOCABULARY
from paperlake.functions.sql import parse_rfc2822_timestamp, tokenize, words
from paperlake.operators.sql import (
    PARTITIONED_SNAPSHOT_RECORDS,
    PAPER_FACTS,
    SNAPSHOT_RECORDS_BY_LINE,
    STAGED_PAPERS,
    facts,
    latest_papers_sql,
)
from paperlake.plans.sql import ENCODER_INPUT_ROWS

_RATES = "avg(has_code::INTEGER) AS code_adoption_rate, avg(is_published::INTEGER) AS published_rate"
_TAGGED_PAPERS = f"SELECT * FROM ({PAPER_TAGS}) JOIN ({STAGED_PAPERS}) USING (paper_id)"
_AUTHORSHIPS = "SELECT DISTINCT * FROM (SELECT paper_id, unnest(authors) AS author FROM papers) WHERE author <> ''"

CATEGORY_SHARES = f"""
SELECT category, count(*) AS paper_count, count(*) / sum(count(*)) OVER () AS share
FROM ({ENCODER_INPUT_ROWS}) WHERE date_published BETWEEN '2018-03-15' AND '2026-02-14' GROUP BY category
"""

YEARLY_COUNTS = f"""
SELECT year, category, count(*) AS paper_count FROM ({PAPER_FACTS}) WHERE year BETWEEN 2015 AND 2026 GROUP BY ALL
"""

SCORECARDS = f"SELECT count(*) AS total_papers, {_RATES} FROM ({STAGED_PAPERS})"

CODE_ADOPTION = f"""
WITH yearly AS (
    SELECT category, year, count(*) AS paper_count, count(*) FILTER (has_code) AS code_papers,
        avg(has_code::INTEGER) AS code_adoption_rate
    FROM ({PAPER_FACTS}) GROUP BY ALL
)
SELECT this.*, earlier.code_adoption_rate AS previous_rate
FROM yearly this
LEFT JOIN yearly earlier ON this.category IS NOT DISTINCT FROM earlier.category AND this.year = earlier.year + 1
"""

SCORECARD_ROLLUP = f"""
SELECT CASE grouping(subject_group, category, year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'category' WHEN 3 THEN 'group' ELSE 'total' END AS level,
    subject_group, category, year, count(*) AS paper_count, {_RATES}, avg(is_survey::INTEGER) AS survey_rate
FROM ({PAPER_FACTS}) GROUP BY ROLLUP (subject_group, category, year) HAVING count(*) > 0
"""

SNAPSHOT_YEARLY_COUNTS = f"""
SELECT year, category, count(*) AS paper_count
FROM ({facts(latest_papers_sql(f"SELECT * FROM ({PARTITIONED_SNAPSHOT_RECORDS}) WHERE yyyymm BETWEEN 201501 AND 202612"))})
GROUP BY ALL
"""

REVISION_STATS = f"""
SELECT primary_category, CAST(published[:4] AS BIGINT) AS year, count(*) AS paper_count,
    count(*) FILTER (version > 1) AS revised_papers, avg(version) AS mean_versions,
    median(CAST({parse_rfc2822_timestamp("versions[2].created")} AS DATE) - CAST(published[:10] AS DATE)) AS median_days
FROM (SELECT DISTINCT ON (paper_id) * FROM ({SNAPSHOT_RECORDS_BY_LINE}) ORDER BY version DESC, line_id DESC)
GROUP BY ALL
"""

MONTHLY_GROWTH = """
WITH monthly AS (
    SELECT primary_category, CAST(date_trunc('month', date_published) AS DATE) AS month_start, count(*) AS papers
    FROM papers WHERE primary_category IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT primary_category,
        CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM monthly GROUP BY primary_category
), history AS (
    SELECT calendar.*, papers, date_diff('month', monthly.month_start, calendar.month_start) AS age
    FROM calendar JOIN monthly USING (primary_category) WHERE age >= 0
)
SELECT primary_category, month_start, CAST(sum(if(age = 0, papers, 0)) AS BIGINT) AS paper_count,
    CAST(sum(if(age < 12, papers, 0)) AS BIGINT) AS trailing_count, CAST(sum(papers) AS BIGINT) AS cumulative_count,
    trailing_count / sum(papers) FILTER (age BETWEEN 12 AND 23) AS growth_ratio
FROM history GROUP BY primary_category, month_start
"""

CROSS_LISTINGS = """
SELECT primary_category, listed_category, count(*) AS paper_count, count(*) / any_value(all_papers) AS share
FROM (
    SELECT primary_category, count(*) OVER (PARTITION BY primary_category) AS all_papers,
        unnest(list_distinct(all_categories)) AS listed_category
    FROM papers
) WHERE listed_category <> primary_category GROUP BY ALL
"""

CATEGORY_DRIFT = f"""
WITH coordinates AS (
    SELECT primary_category, year(date_published) AS year, unnest(range(128)) AS axis,
        unnest(embedding) / sqrt(list_dot_product(embedding, embedding)) AS value
    FROM ({LATEST_VECTORS}) JOIN papers USING (paper_id) WHERE primary_category IS NOT NULL
), centres AS (
    SELECT primary_category, year, max(papers) AS paper_count, list(mean ORDER BY axis) AS centre,
        sqrt(sum(mean * mean)) AS cohesion
    FROM (SELECT primary_category, year, axis, count(*) AS papers, avg(value) AS mean FROM coordinates GROUP BY ALL)
    GROUP BY ALL
)
SELECT this.* EXCLUDE (centre),
    list_dot_product(this.centre, earlier.centre) / nullif(this.cohesion * earlier.cohesion, 0) AS previous_similarity
FROM centres this
LEFT JOIN centres earlier ON this.primary_category = earlier.primary_category AND this.year = earlier.year + 1
"""

TOPIC_GROWTH = f"""
WITH tagged AS (
    SELECT keyword, submission_year AS year, count(DISTINCT paper_id) OVER (PARTITION BY submission_year) AS population
    FROM ({_TAGGED_PAPERS})
), yearly AS (
    SELECT keyword, year, count(*) AS paper_count, count(*) / any_value(population) AS share FROM tagged GROUP BY ALL
)
SELECT this.*, coalesce(earlier.paper_count, 0) AS previous_count, this.share / earlier.share AS growth_ratio,
    CAST(row_number() OVER (PARTITION BY this.year ORDER BY this.paper_count - previous_count DESC, this.keyword)
        AS INTEGER) AS gain_rank
FROM yearly this LEFT JOIN yearly earlier ON this.keyword = earlier.keyword AND this.year = earlier.year + 1
"""

TOPIC_SCORECARDS = f"""
SELECT keyword, count(*) AS paper_count, {_RATES}, count(*) FILTER (is_survey) AS survey_count,
    last(paper_id ORDER BY date_published, paper_id) FILTER (is_survey) AS latest_survey_id
FROM ({_TAGGED_PAPERS}) GROUP BY keyword
"""

TOP_KEYWORDS = f"""
WITH tagged AS (
    SELECT primary_category, keyword, count(DISTINCT paper_id) OVER (PARTITION BY primary_category) AS population,
        count(*) OVER (PARTITION BY keyword) / count(DISTINCT paper_id) OVER () AS overall_share
    FROM ({_TAGGED_PAPERS}) WHERE primary_category IS NOT NULL
)
SELECT primary_category,
    CAST(row_number() OVER (PARTITION BY primary_category ORDER BY count(*) DESC, keyword) AS INTEGER) AS keyword_rank,
    keyword, count(*) AS paper_count, count(*) / any_value(population) / any_value(overall_share) AS lift
FROM tagged GROUP BY primary_category, keyword QUALIFY keyword_rank <= 10
"""

TOPIC_FORECASTS = f"""
WITH counts AS (
    SELECT keyword, date_diff('month', DATE '2023-01-01', date_published) AS step, count(*) AS papers
    FROM ({_TAGGED_PAPERS}) GROUP BY ALL
), series AS (
    SELECT keyword, step, coalesce(papers, 0) AS papers
    FROM (SELECT DISTINCT keyword FROM counts WHERE step BETWEEN 0 AND 35) JOIN range(48) months(step) ON true
    LEFT JOIN counts USING (keyword, step)
), lines AS (
    SELECT keyword, regr_slope(papers, step) AS slope, regr_intercept(papers, step) AS intercept
    FROM series WHERE step < 36 GROUP BY keyword
)
SELECT keyword, make_date(2026, step - 35, 1) AS month_start,
    round(greatest(intercept + slope * step, 0), 9) AS forecast, papers AS actual_count
FROM series JOIN lines USING (keyword) WHERE step >= 36
"""

KEYWORD_OVERLAPS = f"""
WITH tags AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS total FROM ({PAPER_TAGS}))
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS paper_count,
    count(*) / (any_value(a.total + b.total) - count(*)) AS jaccard
FROM tags a JOIN tags b ON a.paper_id = b.paper_id AND a.keyword < b.keyword GROUP BY ALL HAVING count(*) >= 2
"""


def _bigrams_sql(source_query: str, text_col: str) -> str:
    return f"""
    SELECT unnest(list_distinct([pieces[i] || ' ' || pieces[i + 1] FOR i IN range(1, len(pieces))])) AS phrase
    FROM (SELECT {tokenize(text_col)} AS pieces FROM ({source_query}))"""


TITLE_PHRASES = f"""
SELECT phrase, count(*) AS paper_estimate, phrase IN ({_bigrams_sql(VOCABULARY, "keyword")}) AS in_vocabulary
FROM ({_bigrams_sql("SELECT * FROM papers", "title")})
GROUP BY phrase HAVING count(*) >= 0.002 * (SELECT count(*) FROM papers)
"""

TOP_TFIDF_TERMS = f"""
WITH scored AS (
    SELECT paper_id, token, count(*) * ln((SELECT count(*) FROM papers) / count(*) OVER (PARTITION BY token)) AS score
    FROM (SELECT paper_id, unnest({tokenize("title")} || {tokenize("abstract")}) AS token FROM papers)
    GROUP BY paper_id, token
)
SELECT paper_id,
    CAST(row_number() OVER (PARTITION BY paper_id ORDER BY round(score, 9) DESC, token) AS INTEGER) AS keyword_rank,
    token, score
FROM scored QUALIFY keyword_rank <= 8
"""

AUTHOR_STATS = f"""
SELECT author, count(*) AS paper_count, count(*) FILTER (has_code) AS code_papers,
    min(date_published) AS first_published, max(date_published) AS last_published,
    first(primary_category ORDER BY in_category DESC, primary_category) AS main_category
FROM (
    SELECT *, count(primary_category) OVER (PARTITION BY author, primary_category) AS in_category
    FROM ({_AUTHORSHIPS}) JOIN ({STAGED_PAPERS}) USING (paper_id)
) GROUP BY author
"""

AUTHOR_NAME_VARIANTS = f"""
WITH listed AS MATERIALIZED ({_AUTHORSHIPS}), spellings AS MATERIALIZED (
    SELECT author, paper_count,
        if(len(parts) >= 3 AND regexp_full_match(parts[-1], '(Jr|Sr|II|III|IV)[.]?'), parts[:-2], parts) AS bare
    FROM (SELECT author, count(*) AS paper_count, {words("author")} AS parts FROM listed GROUP BY author)
), turned AS (
    SELECT author, unnest([bare[moved + 1:] || bare[:moved] FOR moved IN range(1, len(bare) + 1)]) AS bare
    FROM spellings
), variants AS (
    SELECT turned.author, spellings.author AS variant FROM turned JOIN spellings USING (bare)
    UNION SELECT author, author FROM spellings
)
SELECT own.author, first(variant ORDER BY other.paper_count DESC, variant) AS canonical_author,
    count(DISTINCT variant) AS variant_count, own.paper_count, count(DISTINCT paper_id) AS merged_paper_count
FROM spellings own JOIN variants USING (author) JOIN spellings other ON other.author = variant
JOIN listed ON listed.author = variant GROUP BY own.author, own.paper_count
"""

AUTHOR_CENTRALITY = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY author) AS papers, 1 / count(DISTINCT author) OVER () AS even_share
    FROM ({_AUTHORSHIPS})
), walk(step, author, score, paper_count) AS (
    SELECT DISTINCT 0, author, even_share, papers FROM links
    UNION ALL
    SELECT step + 1, author, 0.15 * any_value(even_share) + 0.85 * sum(received), count(*)
    FROM (
        SELECT *, sum(score / papers) OVER paper / count(*) OVER paper AS received
        FROM walk JOIN links USING (author) WHERE step < 20 WINDOW paper AS (PARTITION BY paper_id)
    ) GROUP BY step, author
)
SELECT author, score, paper_count FROM walk WHERE step = 20
"""

_REPOSITORY_URL_PATTERN = (
    r"'(?i:github\.com(?:\.example)?)/([A-Za-z0-9-]+/[\w.-]*[\w-])'"
)

REPOSITORY_OWNERS = f"""
SELECT split_part(link, '/', 1) AS owner, count(DISTINCT paper_id) AS paper_count,
    count(DISTINCT link) AS repository_count, min(date_published) AS first_published
FROM (
    SELECT paper_id, date_published,
        lower(unnest(regexp_extract_all(concat(comment, ' ', abstract), {_REPOSITORY_URL_PATTERN}, 1))) AS link
    FROM papers
) GROUP BY ALL
"""
