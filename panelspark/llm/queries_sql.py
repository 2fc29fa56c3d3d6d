"""DuckDB equivalents of the :mod:`panelspark.llm.queries` queries that can be expressed in SQL."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda place: array_to_string(words[place : place + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingled GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingled AS a JOIN shingled AS b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
           payload_bytes >= 1000 AND page_id < last_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN last_id END AS refers_to
FROM payloads
"""
