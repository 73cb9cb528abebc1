-- Moves between the states of account journeys.
-- uses: journey_steps
SELECT source, target, count(*) AS moves
FROM (
    SELECT channel AS source,
           lead(channel, 1, if(won, 'WON', 'LOST')) OVER (PARTITION BY entity_id ORDER BY step) AS target
    FROM journey_steps
    WHERE kind = 'account'
    UNION ALL
    SELECT 'START', channel FROM journey_steps WHERE kind = 'account' AND step = 1
)
GROUP BY ALL
