-- What becomes of every touch, demo and deal under the proposed attribution rules.
WITH records AS (
    SELECT DISTINCT 'touch' AS source, touch_id AS record_id, lead_id, account_id, is_deleted, ts,
           timezone('America/Los_Angeles', timezone('UTC', ts))::DATE AS date,
           lower(channel) AS channel, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           if(ts IS NULL, 'undated', NULL) AS flaw
    FROM touches
    UNION ALL
    SELECT 'demo', activity_id, lead_id, account_id, is_deleted, ts,
           timezone('America/Los_Angeles', timezone('UTC', ts))::DATE, NULL, NULL,
           if(record_type IN ('Sales Demo', 'Training Demo'), NULL, 'other_type')
    FROM crm_activities WHERE kind = 'demo'
    UNION ALL
    SELECT 'deal', opportunity_id, NULL, account_id, is_deleted, close_date, close_date, NULL, NULL,
           CASE WHEN (record_type IN ('Enrollment', 'Renewal')) IS NOT TRUE THEN 'other_type'
                WHEN close_date IS NULL THEN 'undated'
                WHEN is_closed IS NOT TRUE THEN 'open'
                WHEN list_bool_or([NOT item.is_deleted AND NOT item.product_deleted
                                   AND lower(item.family) NOT IN ('hardware', 'fees') FOR item IN line_items])
                     IS NOT TRUE THEN 'no_product'
           END
    FROM opportunities
),
tested AS (
    SELECT *, coalesce(account_id, lead_id) AS entity_id,
           CASE WHEN is_deleted IS NOT FALSE THEN 'deleted' WHEN entity_id IS NULL THEN 'no_entity' ELSE flaw END
               AS failure
    FROM records
),
ranked AS (
    SELECT *, if(account_id IS NULL, first(record_id) OVER of_lead, first(record_id) OVER of_account) AS latest_id
    FROM tested
    WINDOW of_lead AS (PARTITION BY source, failure, channel, bucket, lead_id ORDER BY ts DESC, record_id DESC),
           of_account AS (PARTITION BY source, failure, channel, bucket, account_id ORDER BY ts DESC, record_id DESC)
)
SELECT source, record_id, entity_id, date,
       coalesce(failure, if(latest_id = record_id, 'kept', 'superseded')) AS verdict,
       if(verdict = 'superseded', latest_id, NULL) AS superseded_by
FROM ranked
