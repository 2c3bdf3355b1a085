-- The last updated row of each redemption.
WITH redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (seq, arrived_at) FROM redemptions
