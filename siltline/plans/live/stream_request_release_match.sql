-- Each request with the releases created within ten minutes of it.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), creations AS (
    SELECT feed, CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS ref,
        CASE WHEN json_type(doc, '$.createdAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.createdAt."$date"' AS BIGINT) END AS at_ms,
        CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS code
    FROM (SELECT feed, TRY_CAST(after AS JSON) AS doc FROM feeds WHERE op = 'c')
    WHERE ref IS NOT NULL AND at_ms IS NOT NULL
)
SELECT q.ref AS request_ref, q.at_ms AS requested_ms, a.at_ms AS released_ms, a.code AS coupon_code, a.at_ms - q.at_ms AS wait_ms
FROM (SELECT DISTINCT ref, at_ms FROM creations WHERE feed = 'request') q
LEFT JOIN (SELECT DISTINCT ref, at_ms, code FROM creations WHERE feed = 'release') a
    ON a.ref = q.ref AND a.at_ms - q.at_ms BETWEEN 0 AND 600000
