-- The catalog after two batches, with what the second did to each title.
-- uses: parse_responses
WITH lookups AS (
    SELECT *, seq IN (SELECT seq FROM catalog_feed WHERE landed_at >= DATE '2025-01-01') AS is_second
    FROM parse_responses
    WHERE outcome = 'ok'
)
SELECT movie_name, last(release_date ORDER BY is_second, seq) AS release_date,
       last(movie_rating ORDER BY is_second, seq) AS movie_rating,
       CASE WHEN bool_and(is_second) THEN 'inserted' WHEN bool_or(is_second) THEN 'replaced' ELSE 'kept' END
           AS effect
FROM lookups
GROUP BY movie_name
