-- Each journey written out, with the equal weight of its steps.
-- uses: journey_steps
SELECT entity_id, kind, org_id, vertical,
       string_agg(channel, ' > ' ORDER BY step) AS path,
       string_agg(channel || strftime(ts, ' : %Y-%m-%d'), ' > ' ORDER BY step) AS dated_path,
       count(*) AS touch_count, 1 / count(*) AS path_weight
FROM journey_steps
GROUP BY entity_id, kind, org_id, vertical
