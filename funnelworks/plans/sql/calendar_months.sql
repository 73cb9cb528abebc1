-- Every month of the reporting calendar, by its first day.
-- uses: calendar_days
SELECT DISTINCT date_trunc('month', date)::DATE AS month FROM calendar_days
