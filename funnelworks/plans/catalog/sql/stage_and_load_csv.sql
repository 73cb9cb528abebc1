-- The valid responses, which a trip through CSV must leave unchanged.
-- uses: parse_responses
SELECT seq, movie_name, release_date, movie_rating FROM parse_responses WHERE outcome = 'ok'
