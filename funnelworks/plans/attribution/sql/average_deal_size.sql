-- The mean enrollment deal per pod and period.
-- uses: latest_enrollment, grain_units
WITH deals AS (
    SELECT enrollment_date AS date, coalesce(lower(pod), 'unknown') AS pod, round(amount)::BIGINT AS amount
    FROM latest_enrollment
),
means AS (
    SELECT date, pod, grain, avg(amount) OVER (PARTITION BY pod, grain, date_trunc(unit, date)) AS mean
    FROM deals, grain_units
    UNION
    SELECT date, pod, 'total', avg(amount) OVER (PARTITION BY pod ORDER BY date) FROM deals
)
SELECT date, pod, grain, coalesce(round(mean), 0)::BIGINT AS deal_size FROM means
