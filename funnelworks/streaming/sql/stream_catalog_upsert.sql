-- The newest valid response per title.
-- uses: parse_responses
SELECT DISTINCT ON (movie_name) movie_name, release_date, movie_rating, seq
FROM parse_responses
WHERE outcome = 'ok'
ORDER BY seq DESC
