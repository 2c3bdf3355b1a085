-- The releases that existed when 2025-03-08 began.
WITH latest AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes WHERE ts_ms < epoch_ms(TIMESTAMP '2025-03-08')
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT msg_key, seq, ts_ms,
    CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS coupon_code,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
    arrived_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00' AS arrived_later
FROM latest
WHERE op IS DISTINCT FROM 'd'
