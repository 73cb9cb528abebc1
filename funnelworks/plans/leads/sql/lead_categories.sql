-- The categories that lead reports list.
-- uses: channel_groups
SELECT category FROM channel_groups WHERE channel IN (SELECT coalesce(lower(channel), 'null') FROM touches)
UNION
SELECT 'Organic Other'
