-- The current requests per campaign, and how far they got.
WITH last_requests AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM request_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), last_releases AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
), campaigns AS (
    SELECT * FROM campaign_changes
    QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY source.ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), requests AS (
    SELECT CASE WHEN json_type(doc, '$.campaign_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.campaign_id' AS BIGINT) END AS campaign_id,
        CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS ref
    FROM last_requests WHERE op IS DISTINCT FROM 'd' AND json_type(doc) = 'OBJECT'
), releases AS (
    SELECT CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS ref,
        CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS code
    FROM last_releases WHERE op IS DISTINCT FROM 'd'
), used AS (
    SELECT ref FROM releases WHERE code IN (SELECT coupon_code FROM redemptions WHERE status = 'redeemed')
), funnel AS (
    SELECT campaign_id, count(*) AS requests, count(*) FILTER (ref IN (SELECT ref FROM releases)) AS released,
        count(*) FILTER (ref IN (SELECT ref FROM used)) AS redeemed
    FROM requests GROUP BY campaign_id
)
SELECT campaign_id, c.after.name AS campaign_name, requests, released, redeemed
FROM funnel LEFT JOIN (SELECT * FROM campaigns WHERE op IS DISTINCT FROM 'd') c ON c.campaign_key = campaign_id
