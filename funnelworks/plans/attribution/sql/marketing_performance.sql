-- The attribution report, one row per distinct touch with a channel.
-- uses: dedup_bursts, window_weights, entity_funnel, daily_spend, average_eltv
SELECT touch_id, date, entity_id, channel, subchannel, channel || ' : ' || subchannel AS for_filter,
       org_id, vertical, touch_count, path_weight, window_weight,
       ((date <= booked_date) IS TRUE)::INT AS demo_booked,
       ((date <= attended_date) IS TRUE)::INT AS demo_attended,
       ((date <= enrollment_date) IS TRUE)::INT AS enrolled,
       booked_date, attended_date, enrollment_date, amount, pod, loss_1, loss_2, spend,
       (SELECT spend FROM daily_spend earlier
        WHERE earlier.channel = t.channel AND earlier.date = t.date - INTERVAL 1 MONTH) AS prior_spend,
       click_count, impression_count, prospect_eltv, account_eltv
FROM (SELECT *, ts::DATE AS date FROM dedup_bursts WHERE channel IS NOT NULL) t
JOIN window_weights USING (touch_id, entity_id)
LEFT JOIN entity_funnel USING (entity_id)
LEFT JOIN daily_spend USING (date, channel)
LEFT JOIN average_eltv USING (date, channel)
