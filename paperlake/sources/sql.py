"""DuckDB reference queries that define the readers' expected output for the export tables."""

from paperlake.functions.sql import TRACKED_CATEGORIES_SQL, strip

SNAPSHOT_ENTRIES_BY_LINE = f"""
SELECT line_id, o->>'id' AS paper_id, o->>'submitter' AS submitter, o->>'authors' AS authors,
    from_json(o->'authors_parsed', '[["VARCHAR"]]') AS authors_parsed, o->>'title' AS title,
    o->>'abstract' AS abstract, o->>'categories' AS categories, o->>'comments' AS comments,
    o->>'journal-ref' AS journal_ref, o->>'doi' AS doi, o->>'report-no' AS report_no,
    o->>'license' AS license,
    from_json(o->'versions', '[{{"version": "VARCHAR", "created": "VARCHAR"}}]') AS versions,
    o->>'update_date' AS update_date
FROM (SELECT line_id, TRY_CAST({strip("line")} AS JSON) AS o FROM snapshot_lines)
WHERE json_type(o, '$.id') = 'VARCHAR'
    AND list_has_all(['VARCHAR', 'NULL'],
        json_type(o, ['/submitter', '/authors', '/title', '/abstract', '/categories', '/comments',
            '/journal-ref', '/doi', '/report-no', '/license', '/update_date'])
        || json_type(o, '$.authors_parsed[*][*]')
        || json_type(o, '$.versions[*].version') || json_type(o, '$.versions[*].created'))
    AND list_has_all(['ARRAY', 'NULL'],
        json_type(o, ['/authors_parsed', '/versions']) || json_type(o, '$.authors_parsed[*]'))
    AND list_has_all(['OBJECT', 'NULL'], json_type(o, '$.versions[*]'))
"""

SNAPSHOT_ENTRIES = f"SELECT * EXCLUDE (line_id) FROM ({SNAPSHOT_ENTRIES_BY_LINE})"

TRACKED_LAKE_RECORDS = rf"""
SELECT * FROM (
    SELECT split_part(file_path, '/', 3) AS lake_category,
        TRY_CAST(split_part(file_path, '/', 4)[:6] AS INTEGER) AS yyyymm, * EXCLUDE (file_path)
    FROM lake_records WHERE regexp_full_match(file_path, 'raw/papers/[^/]+/\d{{6}}\.ndjson')
) WHERE lake_category IN {TRACKED_CATEGORIES_SQL} AND yyyymm BETWEEN 200001 AND 210012
"""

PRUNED_LAKE_RECORDS = f"""
SELECT * FROM ({TRACKED_LAKE_RECORDS})
WHERE lake_category IN ('cs.CV', 'cs.RO') AND yyyymm BETWEEN 201911 AND 202602
"""
