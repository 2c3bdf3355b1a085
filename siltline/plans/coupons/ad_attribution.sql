-- The current releases per ad, and the redemptions of their codes.
WITH latest AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
), releases AS (
    SELECT CASE WHEN json_type(referral, '$.source_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN referral ->> '$.source_id' END AS ad,
    CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS code,
    CASE
        WHEN json_type(doc, '$.phone_number') = 'DOUBLE' THEN TRY_CAST(trunc((doc ->> '$.phone_number')::DOUBLE) AS BIGINT)
        WHEN json_type(doc, '$.phone_number') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.phone_number', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.phone_number' AS BIGINT)
    END AS person
    FROM (SELECT *, doc -> '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral' AS referral FROM latest)
    WHERE op IS DISTINCT FROM 'd' AND json_type(doc) = 'OBJECT'
), reach AS (
    SELECT ad, count(*) AS releases, count(DISTINCT person) AS people FROM releases GROUP BY ad
), revenue AS (
    SELECT ad, count(*) AS redemptions, sum(amount) AS amount
    FROM (SELECT DISTINCT ad, code FROM releases) JOIN redemptions ON coupon_code = code AND status = 'redeemed'
    GROUP BY ad
)
SELECT reach.ad AS meta_ads_id, releases, people, coalesce(redemptions, 0) AS redemptions,
    coalesce(amount, 0)::BIGINT AS redeemed_amount
FROM reach LEFT JOIN revenue ON reach.ad IS NOT DISTINCT FROM revenue.ad
