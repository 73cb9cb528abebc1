-- The monthly bridge of recurring revenue.
-- uses: month_end_states, calendar_months
WITH steps AS (
    SELECT month, greatest(revenue, 0) AS closing,
           greatest(lag(revenue, 1, 0) OVER by_month, 0) AS opening,
           count(*) FILTER (revenue > 0) OVER by_month > 1 AS returned
    FROM month_end_states
    WINDOW by_month AS (PARTITION BY org_id ORDER BY month)
),
totals AS (
    SELECT month,
           sum(opening) AS opening_mrr,
           sum(closing) FILTER (opening = 0 AND NOT returned) AS new_mrr,
           sum(closing) FILTER (opening = 0 AND returned) AS returning_mrr,
           sum(closing - opening) FILTER (opening > 0 AND closing > opening) AS expansion_mrr,
           sum(opening - closing) FILTER (closing > 0 AND closing < opening) AS contraction_mrr,
           sum(opening) FILTER (closing = 0) AS lost_mrr,
           sum(closing) AS closing_mrr
    FROM calendar_months LEFT JOIN steps USING (month)
    GROUP BY month
)
SELECT month, coalesce(COLUMNS('.*_mrr'), 0)::DECIMAL(18, 2) FROM totals
