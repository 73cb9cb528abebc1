-- One row per history row and feature, with its flag.
-- uses: feature_catalog
WITH entries AS (
    SELECT history_id, unnest(json_extract(if(json_valid(features), features, '[]'), '$[*]')) AS entry
    FROM plan_history
),
listed AS (
    SELECT history_id, entry ->> '$.name' AS feature,
           bool_or(json_type(entry, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND TRY_CAST(entry ->> '$.price' AS DOUBLE) = 0) AS is_free
    FROM entries
    GROUP BY ALL
)
SELECT h.history_id, c.feature, c.place,
       CASE WHEN l.is_free THEN 'free' WHEN l.feature IS NULL THEN '0' ELSE '1' END AS flag
FROM (SELECT history_id FROM plan_history) h
JOIN feature_catalog c ON true
LEFT JOIN listed l ON l.history_id = h.history_id AND l.feature = c.feature
