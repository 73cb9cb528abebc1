-- The time grains, each with its truncation unit and length.
SELECT * FROM (VALUES
    ('daily', 'day', INTERVAL 1 DAY),
    ('weekly', 'week', INTERVAL 7 DAY),
    ('monthly', 'month', INTERVAL 1 MONTH),
    ('quarterly', 'quarter', INTERVAL 3 MONTH),
    ('annually', 'year', INTERVAL 1 YEAR)
) AS grains(grain, unit, length)
