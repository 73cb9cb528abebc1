-- Each document's characters with their counts.
WITH counts AS (
    SELECT doc_id, symbol, count(*) AS occurrences
    FROM (SELECT doc_id, unnest(string_split(text, '')) AS symbol FROM documents WHERE text <> '')
    GROUP BY ALL
),
signatures AS (
    SELECT doc_id, string_agg(symbol || occurrences, '' ORDER BY unicode(symbol)) AS signature
    FROM counts
    GROUP BY doc_id
)
SELECT doc_id, coalesce(signature, text) AS signature FROM documents LEFT JOIN signatures USING (doc_id)
