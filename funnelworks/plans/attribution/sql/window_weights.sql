-- Each distinct touch with its entity's touches in the 30 days before and after.
-- uses: dedup_bursts
SELECT t.touch_id, t.entity_id, t.ts,
       count(*) FILTER (near.ts < t.ts) AS prior_30, count(*) FILTER (near.ts >= t.ts) AS next_30,
       1 / count(*) AS window_weight
FROM dedup_bursts t
JOIN dedup_bursts near
  ON near.entity_id = t.entity_id AND near.ts BETWEEN t.ts - INTERVAL 720 HOUR AND t.ts + INTERVAL 720 HOUR
GROUP BY t.touch_id, t.entity_id, t.ts
