-- Rounded spend per category and period.
-- uses: calendar_periods, lead_categories, category_spend
SELECT p.date, c.category, p.grain,
       (SELECT coalesce(round(sum(spend)), 0)::BIGINT FROM category_spend s
        WHERE s.category = c.category AND s.date BETWEEN p.first_day AND p.last_day) AS lead_spend
FROM calendar_periods p, lead_categories c
WHERE p.grain <> 'total'
