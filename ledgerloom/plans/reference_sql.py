"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views named after them; tests compare the
Spark query with it.
"""

DETECT_DELIMITERS = r"""
WITH h AS (
  SELECT export_id, arg_min(raw_line, line_no) AS raw FROM sales_export_lines GROUP BY export_id
), o AS (
  SELECT export_id,
         CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END AS header
  FROM h
), c AS (
  SELECT export_id, header, regexp_replace(header, '"[^"]*"', '', 'g') AS outside FROM o
), n AS (
  SELECT export_id, header,
         length(outside) - length(replace(outside, ',', '')) AS c1,
         length(outside) - length(replace(outside, ';', '')) AS c2,
         length(outside) - length(replace(outside, chr(9), '')) AS c3,
         length(outside) - length(replace(outside, '|', '')) AS c4
  FROM c
)
SELECT export_id, header,
       CASE WHEN c1 >= c2 AND c1 >= c3 AND c1 >= c4 THEN ','
            WHEN c2 >= c3 AND c2 >= c4 THEN ';'
            WHEN c3 >= c4 THEN chr(9)
            ELSE '|' END AS delimiter
FROM n
"""

CLASSIFY_URLS = r"""
WITH s AS (
  SELECT target_id, url,
         nullif(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)), '') AS scheme,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS authority
  FROM crawl_targets
), l AS (
  SELECT *, (scheme IS NULL OR scheme = 'file' OR length(scheme) = 1) AS is_local FROM s
)
SELECT target_id, is_local,
       CASE WHEN NOT is_local THEN scheme || '://' || lower(authority) END AS origin,
       CASE WHEN NOT is_local THEN scheme || '://' || lower(authority) || '/robots.txt' END AS robots_url
FROM l
"""

DUPLICATE_DOCUMENTS = r"""
SELECT doc_id, original_doc_id FROM (
  SELECT doc_id,
         first_value(doc_id) OVER (PARTITION BY text ORDER BY received_at, doc_id) AS original_doc_id
  FROM inbox_documents
) WHERE doc_id <> original_doc_id
"""

QUERIES = {
    "detect_delimiters": DETECT_DELIMITERS,
    "classify_urls": CLASSIFY_URLS,
    "duplicate_documents": DUPLICATE_DOCUMENTS,
}
