-- The redeemed coupons that fail one of three checks.
WITH redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
), codes AS (
    SELECT CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS code,
        min(CASE WHEN json_type(doc, '$.createdAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.createdAt."$date"' AS BIGINT) END) AS released_ms
    FROM (SELECT TRY_CAST(after AS JSON) AS doc FROM release_changes)
    GROUP BY code
), checked AS (
    SELECT _id, coupon_code, released_ms, code IS NULL AS unknown_code,
        coalesce(createdAt < released_ms, false) AS before_release,
        coupon_code IS NOT NULL AND row_number() OVER (PARTITION BY coupon_code ORDER BY createdAt NULLS LAST, _id) > 1 AS repeated_use
    FROM redemptions LEFT JOIN codes ON code = coupon_code
    WHERE status = 'redeemed'
)
SELECT * FROM checked WHERE unknown_code OR before_release OR repeated_use
