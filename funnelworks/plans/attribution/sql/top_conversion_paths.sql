-- The 50 journeys that most often end in an enrollment.
-- uses: journey_steps
WITH turns AS (
    FROM journey_steps
    WHERE kind = 'account'
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY entity_id ORDER BY step)
),
journeys AS (SELECT string_agg(channel, ' > ' ORDER BY step) AS journey, won FROM turns GROUP BY entity_id, won),
tally AS (SELECT journey, count(*) AS accounts, count(*) FILTER (won) AS enrolled FROM journeys GROUP BY journey)
SELECT (row_number() OVER (ORDER BY enrolled DESC, accounts DESC, journey))::INT AS position, *,
       enrolled / accounts AS conversion_rate
FROM tally
WHERE enrolled > 0
QUALIFY position <= 50
