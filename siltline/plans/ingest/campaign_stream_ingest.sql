-- The newest image of each campaign per day of creation.
SELECT strftime(epoch_ms(image.created_on), '%Y-%m-%d') AS created_date, image.*, op, source.ts_ms AS _event_origin_ts_ms
FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM campaign_changes)
WHERE image.campaign_id IS NOT NULL AND image.created_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY created_date, image.campaign_id ORDER BY source.ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
