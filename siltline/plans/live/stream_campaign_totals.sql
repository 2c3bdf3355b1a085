-- The redeemed coupons per campaign and day, from each redemption's newest version.
WITH redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT campaign_id, epoch_ms(createdAt)::DATE AS redeem_date, count(*) AS redemptions, coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM redemptions
WHERE status = 'redeemed'
GROUP BY ALL
