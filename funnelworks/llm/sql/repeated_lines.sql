-- uses: lowered_documents
WITH lines AS (
    SELECT doc_id,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number,
           regexp_replace(unnest(string_split(lowered, chr(10))), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lowered_documents
), keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM lines LEFT JOIN keepers USING (key)
GROUP BY doc_id
