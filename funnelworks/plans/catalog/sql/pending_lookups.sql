-- The listed titles without a usable response.
-- uses: listed_titles, parse_responses
WITH wanted AS (SELECT replace(key, ' ', '+') AS request_key, min(key) AS title FROM listed_titles GROUP BY 1)
SELECT request_key, title, count(seq) AS attempts, last(outcome ORDER BY seq) AS last_outcome
FROM wanted LEFT JOIN parse_responses USING (request_key)
GROUP BY request_key, title
HAVING count(*) FILTER (outcome = 'ok') = 0
