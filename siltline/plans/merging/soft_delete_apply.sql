-- Each release's newest change, with its newest readable content.
WITH latest AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), content AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes WHERE op IS DISTINCT FROM 'd' AND json_type(TRY_CAST(after AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT msg_key, latest.ts_ms, latest.op IS NOT DISTINCT FROM 'd' AS deleted, c.seq AS content_seq,
    CASE WHEN json_type(c.doc, '$.coupon_code') = 'VARCHAR' THEN c.doc ->> '$.coupon_code' END AS coupon_code,
    CASE WHEN json_type(c.doc, '$.status') = 'VARCHAR' THEN c.doc ->> '$.status' END AS status
FROM latest LEFT JOIN content c USING (msg_key)
