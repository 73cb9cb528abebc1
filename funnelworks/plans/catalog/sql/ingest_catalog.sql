-- The newest valid response per returned title, among those asked for.
-- uses: parse_responses, listed_titles
SELECT DISTINCT ON (movie_name) movie_name, release_date, movie_rating, seq
FROM parse_responses
WHERE outcome = 'ok' AND request_key IN (SELECT replace(key, ' ', '+') FROM listed_titles)
ORDER BY seq DESC
