-- Every non-empty line of the landed title lists.
SELECT key
FROM (SELECT unnest(regexp_split_to_array(body, '[\r\n]')) AS key FROM catalog_feed WHERE kind = 'keys')
WHERE key <> ''
