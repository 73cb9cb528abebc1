-- Cost per lead and enrollments per hundred leads.
-- uses: lead_counts, lead_spend, attributed_enrollments
SELECT date, category, grain,
       coalesce(round(s.lead_spend / nullif(lead_count, 0)), 0)::BIGINT AS lead_cpl,
       coalesce(round(1000 * enrollments / nullif(lead_count, 0)) / 10, 0)::DECIMAL(9, 1) AS ffc
FROM lead_counts
JOIN lead_spend s USING (date, category, grain)
JOIN attributed_enrollments USING (date, category, grain)
