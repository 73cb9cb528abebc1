-- Every journey as one row per step.
-- uses: journey_steps
SELECT entity_id, kind, step, touch_id, ts::DATE AS date, channel FROM journey_steps
