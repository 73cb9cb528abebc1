-- For each calendar day and grain, the first and last calendar day that its period covers.
-- uses: calendar_days, grain_units
SELECT date, grain,
       greatest(date_trunc(unit, date)::DATE, DATE '2023-01-01') AS first_day,
       least((date_trunc(unit, date) + length)::DATE - 1, DATE '2025-05-15') AS last_day
FROM calendar_days, grain_units
UNION ALL
SELECT date, 'total', DATE '2023-01-01', date FROM calendar_days
