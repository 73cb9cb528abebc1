-- Each enrollment with the exits that end it.
-- uses: clean_enrollments, subscription_exits
SELECT e.history_id AS enrollment_id, x.history_id AS exit_id, e.org_id, e.enrollment_ts, e.tier, e.asp,
       x.last_exit_ts AS exit_ts, x.previous_saas, x.previous_asp,
       (x.history_id IS NOT NULL)::INT AS movetofree, ifnull(x.lit, 0) AS lit, ifnull(x.churn, 0) AS churn
FROM clean_enrollments e
LEFT JOIN subscription_exits x ON x.org_id = e.org_id AND x.last_enrollment_ts = e.enrollment_ts
