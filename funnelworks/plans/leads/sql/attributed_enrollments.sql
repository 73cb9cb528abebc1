-- Enrollments per credited category, by period and to date.
-- uses: calendar_periods, enrollment_last_touch
WITH categories AS (
    SELECT super_group AS category FROM channels WHERE super_group IS NOT NULL UNION SELECT 'Organic Other'
)
SELECT p.date, c.category, p.grain,
       (SELECT count(*) FROM enrollment_last_touch e
        WHERE e.category = c.category AND e.date BETWEEN p.first_day AND p.last_day) AS enrollments
FROM calendar_periods p, categories c
