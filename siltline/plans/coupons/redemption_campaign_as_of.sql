-- Each redemption with the last change of its campaign at or before it.
WITH redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
), versions AS (
    SELECT campaign_key, source.ts_ms AS at_ms, seq, op, after FROM campaign_changes WHERE op = 'd' OR after IS NOT NULL
)
SELECT _id, campaign_id, createdAt,
    CASE WHEN v.seq IS NULL THEN 'unknown' WHEN v.op = 'd' THEN 'deleted' ELSE 'found' END AS campaign_state,
    v.at_ms AS version_ts_ms, CASE WHEN campaign_state = 'found' THEN v.after.status END AS campaign_status,
    CASE WHEN campaign_state = 'found' THEN v.after.discount_pct END AS discount_pct
FROM redemptions LEFT JOIN versions v ON v.campaign_key = campaign_id AND v.at_ms <= createdAt
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY v.at_ms DESC NULLS LAST, v.seq DESC NULLS LAST) = 1
