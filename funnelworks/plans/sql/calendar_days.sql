-- Every day of the reporting calendar.
SELECT day::DATE AS date
FROM generate_series(DATE '2023-01-01', DATE '2025-05-15', INTERVAL 1 DAY) AS days(day)
