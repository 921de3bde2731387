"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

LINES_KEPT_PER_DOCUMENT = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed),
common AS (SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10),
marked AS (SELECT *, line_key IN (SELECT line_key FROM common) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id"""

_FINITE_VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

TOP_INNER_PRODUCTS = f"""
WITH steps AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_FINITE_VECTORS})),
scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_inner_product(asked.vector, stored.vector)::BIGINT AS score
    FROM steps asked JOIN steps stored ON asked.vec_id <> stored.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE usable AS (SELECT * FROM ({_FINITE_VECTORS}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id"""
