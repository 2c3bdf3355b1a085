-- The newest version of each redemption with its campaign.
WITH redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
), campaigns AS (
    SELECT * FROM campaign_changes
    QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY source.ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT _id, campaign_id, status, amount, c.campaign_key IS NOT NULL AS campaign_found, c.after.name AS campaign_name,
    c.after.merchant AS merchant, c.after.discount_pct AS discount_pct
FROM redemptions
LEFT JOIN (SELECT * FROM campaigns WHERE op IS DISTINCT FROM 'd' AND after IS NOT NULL) c ON c.campaign_key = campaign_id
