-- The titles whose date or rating the second batch sets or changes, with their values before and after.
-- uses: parse_responses
WITH winners AS (
    SELECT DISTINCT ON (movie_name, is_second) *,
           seq IN (SELECT seq FROM catalog_feed WHERE landed_at >= DATE '2025-01-01') AS is_second
    FROM parse_responses
    WHERE outcome = 'ok'
    ORDER BY seq DESC
)
SELECT later.movie_name, if(earlier.seq IS NULL, 'inserted', 'replaced') AS effect,
       earlier.release_date AS previous_release_date, later.release_date,
       earlier.movie_rating AS previous_movie_rating, later.movie_rating, later.seq
FROM winners later LEFT JOIN winners earlier ON earlier.movie_name = later.movie_name AND NOT earlier.is_second
WHERE later.is_second
  AND (earlier.release_date, earlier.movie_rating) IS DISTINCT FROM (later.release_date, later.movie_rating)
