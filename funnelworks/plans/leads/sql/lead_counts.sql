-- Last-touch leads per category and period.
-- uses: calendar_periods, lead_categories, last_touch
SELECT p.date, c.category, p.grain,
       (SELECT count(*) FROM last_touch l
        WHERE l.category = c.category AND l.date BETWEEN p.first_day AND p.last_day) AS lead_count
FROM calendar_periods p, lead_categories c
WHERE p.grain <> 'total'
