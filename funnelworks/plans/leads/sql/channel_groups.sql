-- The category of each mapped channel.
SELECT lower(channel) AS channel, min(super_group) AS category
FROM channels
WHERE super_group IS NOT NULL
GROUP BY 1
