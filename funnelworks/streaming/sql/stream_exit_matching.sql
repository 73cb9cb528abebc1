-- Every start paired with the exits that name it.
SELECT s.history_id AS enrollment_id, x.history_id AS exit_id, s.org_id, s.enrollment_ts,
       x.last_exit_ts AS exit_ts, (x.last_exit_ts::DATE - s.enrollment_ts::DATE)::INT AS days_subscribed
FROM plan_history s JOIN plan_history x ON x.org_id = s.org_id AND x.last_enrollment_ts = s.enrollment_ts
WHERE s.enrollment = 1 AND x.movetofree = 1
