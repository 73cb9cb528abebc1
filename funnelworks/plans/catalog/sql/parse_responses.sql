-- Each response as a typed movie, or with the reason why it is none.
WITH bodies AS (
    SELECT DISTINCT seq, request_key, if(json_valid(body), body, NULL) AS body
    FROM catalog_feed
    WHERE kind = 'response'
),
fields AS (
    SELECT *, body ->> '$.Title' AS title, body ->> '$.Released' AS released, body ->> '$.imdbRating' AS rating,
           if(regexp_full_match(released, '\d\d? [a-zA-Z]{3} \d{4}') AND NOT suffix(released, '0000'),
              try_strptime(released, '%d %b %Y')::DATE, NULL) AS day,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (body ->> '$.Response') IS DISTINCT FROM 'True' THEN 'not_found'
                WHEN title IS NULL THEN 'bad_title'
                WHEN day IS NULL THEN 'bad_date'
                WHEN regexp_full_match(rating, '\d+(\.\d+)?') THEN 'ok'
                ELSE 'bad_rating'
           END AS outcome
    FROM bodies
)
SELECT seq, request_key, outcome, if(outcome = 'ok', title, NULL) AS movie_name,
       if(outcome = 'ok', day, NULL) AS release_date, if(outcome = 'ok', rating, NULL)::DOUBLE AS movie_rating
FROM fields
